"""Each corpus operation against a plain version on small made-up documents.

All texts, addresses and numbers here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venturelens.llm import (exact_dedup, hosts, katz, line_dedup, minhash, mixing, packing,
                             personal_data, quality, tokens)
from venturelens.llm.tagger import Tagger

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, id string"


def _lower(text: str) -> str:
    return text.translate(line_dedup.LOWER)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["the", "of", "é,", "ABC."]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 14))] for _ in range(40)]
    out: dict[int, str | None] = {}
    for i in range(160):
        lines = []
        for _ in range(rng.randint(0, 9)):
            line = list(rng.choice(base))
            if rng.random() < 0.4:
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                line.insert(rng.randrange(len(line)), rng.choice(vocabulary))
            lines.append(rng.choice([" ", "  "]).join(line))
        out[i] = "\n".join(lines)
    out |= {200: None, 201: "", 202: " \n\t ", 203: out[7], 204: out[7].upper(), 205: "long word " * 9000}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows too: nulls in every column, and other columns with names that the operations use."""
    rows = [(i, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x", None, "y")
            for i, text in texts.items()]
    return spark.createDataFrame([*rows, (None,) * 7], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_every_operation_takes_an_empty_table(empty):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    for result in (exact_dedup.find_copies(empty), quality.judge(empty, quality.language_references(empty)),
                   line_dedup.drop_repeats(empty), minhash.near_duplicates(empty), mixing.mix(empty),
                   packing.pack(packing.cut(empty, vocabulary)), katz.score_documents(empty),
                   personal_data.find(empty, personal_data.fit(personal_data.training_windows(empty)))):
        assert result.count() == 0


def test_exact_copies(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(_lower(text or ""), []).append(i)
    rows = {r["doc_id"]: r for r in exact_dedup.find_copies(docs).collect()}
    assert len(rows) == len(texts) + 1
    for text, ids in groups.items():
        for i in ids:
            assert rows[i]["keep_id"] == max(ids) and rows[i]["kept"] == (i == max(ids))
            assert rows[i]["group_size"] == len(ids) + (text == "")     # the row without an id has no text
            assert rows[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert not rows[None]["kept"]


def test_lines_one_word_apart_are_dropped(docs, texts):
    seen, gone = [], {}
    for i, text in sorted(texts.items()):
        for number, line in enumerate((text or "").split("\n")):
            words = WORD.findall(_lower(line))
            if words:
                parts = words if len(words) >= 5 else list("".join(words))
                editable = len(words) >= 5 or len(parts) >= 20
                if any(words == other or editable and also and line_dedup.one_edit_apart(parts, others)
                       for other, others, also in seen):
                    gone.setdefault(i, set()).add(number)
                seen.append((words, parts, editable))
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeats(docs).collect()}
    for i, text in texts.items():
        left = None if text is None else "\n".join(
            line for number, line in enumerate(text.split("\n")) if number not in gone.get(i, ()))
        assert (rows[i]["text"], rows[i]["n_dropped"]) == (left, len(gone.get(i, ())))


def test_short_lines_and_lines_without_spaces_are_dropped(spark):
    long = "这是一个为测试而编写的句子它没有空格但是足够长可以比较"
    rows = [(1, f"Share this article\n{long}\n}}\n短句子一"), (2, f"other\nshare  this article\n{long}\n}}"),
            (3, f"{long[:9]}改{long[10:]}\nShare that article\n短句子二"), (4, f"{long[:9]}{long[10:]}\n{long[::-1]}")]
    got = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {
        1: rows[0][1], 2: "other\n}", 3: "Share that article\n短句子二", 4: long[::-1]}


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(1)
    base = [[f"t{rng.randrange(5000)}" for _ in range(400)] for _ in range(30)]
    rows = [(i, " ".join(words)) for i, words in enumerate(base)]
    for i, words in enumerate(base[:15]):
        words = list(words)
        words[200] = "changed"
        rows.append((100 + i, " ".join(words)))
    rows += [(300, rows[0][1]), (301, "two words"), (302, "two words"), (303, None), (None, rows[0][1])]
    got = {r["doc_id"]: r for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[100 + i]["class_id"] == i and not got[100 + i]["kept"] and got[i]["kept"] for i in range(15))
    assert all(got[i]["class_id"] == i and got[i]["n_links"] == 0 for i in range(15, 30))
    assert got[300]["class_id"] == 0 and got[302]["class_id"] == 301
    assert got[303]["kept"] and got[None]["kept"] and got[None]["class_id"] is None


def _edited(words: list[str], edits: int, name: str) -> str:
    """The text with `edits` words changed, far enough apart to change five shingles each."""
    words, step = list(words), len(words) // edits
    shift = random.Random(name).randrange(5, step - 5)
    for i in range(edits):
        words[i * step + shift] = f"{name}x{i}"
    return " ".join(words)


def test_copies_alike_only_to_their_base_share_its_class(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 50)
    base = [f"b{i}" for i in range(400)]
    # Seven edits: similarity 0.84 to the base, and 0.7 to most other copies.
    rows = [(0, " ".join(base)), *((i, _edited(base, 7, f"c{i}")) for i in range(1, 301))]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in got} == {0}


def test_the_threshold_is_exact(spark):
    rows = []
    for i in range(60):
        base = [f"b{i}w{j}" for j in range(404)]        # 400 shingles
        # Eight edits: similarity 360 / 440 = 0.82. Eleven: 345 / 455 = 0.76.
        rows += [(2 * i, " ".join(base)), (2 * i + 1, _edited(base, 11 if i % 2 else 8, f"c{i}"))]
    got = {r["doc_id"]: r["kept"] for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[2 * i + 1] for i in range(60)] == [i % 2 == 1 for i in range(60)]


def test_signatures_estimate_weighted_similarity():
    keys = np.arange(1, 501, dtype=np.uint64) * np.uint64(7919)
    signed = minhash.signatures(np.concatenate([np.repeat(keys, 3), np.repeat(keys, 5)]), np.repeat([0, 1], [1500, 2500]), 2)
    assert abs((signed[0] == signed[1]).mean() - 0.6) < 0.15


def test_token_counts_and_splices_are_exact(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    for r in tokens.measure(docs, path).collect():
        text = texts.get(r["doc_id"]) or ""
        size = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), size, size > 1024)
    rng = random.Random(2)
    parts = ["a", "b ", " ", "\n", "\t", "'s", "9", "é", "!", "\xa0", "<|endoftext|>"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 80)))
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert [i for part in tokens.encode_overlapping(tokenizer, text, 30, 4) for i in part] == whole
        assert next(tokens.count_tokens(tokens.read_vocabulary(path), [text])) == len(whole)


def test_quality_counts(docs, texts):
    for r in quality.judge(docs, quality.language_references(docs)).collect():
        text = texts.get(r["doc_id"]) or ""
        words, repeated, seen, copies = WORD.findall(text), set(), set(), 0
        at: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            at.setdefault(tuple(words[i:i + 8]), []).append(i)
        for places in at.values():
            repeated |= {i + k for i in places for k in range(8) if len(places) > 1}
        for line in text.split("\n"):
            copies += bool(WORD.search(line)) and line in seen
            seen.add(line)
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), copies, len(repeated), failed)
        assert not (failed and r["kept"])


def test_noise_is_far_from_every_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    refs = quality.language_references(docs)
    noisy = docs.withColumn("text", F.regexp_replace("text", " ", "### "))
    share = lambda df: quality.judge(df, refs).where("n_words > 200 and not base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert share(docs) > 0.85 and share(noisy) < 0.05


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.cut(docs, path)).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(texts) | {None}
    for i, pieces in by_doc.items():
        ids = np.array(tokenizer.encode(texts.get(i) or "", add_special_tokens=False).ids + [1], "<u4")
        for n, r in enumerate(sorted(pieces, key=lambda r: r["piece"])):
            own = ids[n * 4096:(n + 1) * 4096]
            assert (r["start"], r["length"], r["ids_crc32"]) == (n * 4096, len(own), zlib.crc32(own.tobytes()))
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 4096
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 4096) + 1


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix(docs)
    got = rows.collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()), key=str)
    taken, target, largest = Counter(), {}, Counter()
    for r in got:
        assert 0 <= r["copies"] <= 2 and r["size"] == len(WORD.findall(texts.get(r["doc_id"]) or ""))
        key = (r["source_size"], r["target"])
        taken[key] += r["size"] * r["copies"]
        largest[key] = max(largest[key], r["size"])
    assert all(abs(taken[key] - key[1]) <= largest[key] for key in taken)
    assert mixing.take(docs, rows).count() == sum(r["copies"] for r in got)
    assert mixing.set_targets([10, 100, 0], [3, 1, 2], 60) == [20, 40, 0]


def test_base_score_and_normalised_followers(docs, texts):
    words = {i: [*WORD.findall(_lower(text or "")), None] for i, text in texts.items()}
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    learned = [own for i, own in words.items() if not held(i)]
    count = Counter(w for own in learned for w in own)
    total = count.total() + 0.5 * (len(count) + 1)
    # The model by its definition, one word and pair at a time.
    pairs = Counter(pair for own in learned for pair in zip([None, *own], own))
    keep = lambda counter: (lambda factors: {key: n * factors[min(n, 6)] for key, n in counter.items()})(
        katz.discounts(np.bincount(np.minimum([*counter.values()], 7), minlength=8)[:7]))
    kept, kept_pairs = keep(count), keep(pairs)
    unseen = max(count.total() - sum(kept.values()), 1)
    chance = lambda w: kept.get(w, unseen) / (sum_kept + unseen)
    sum_kept, spent, seen = sum(kept.values()), Counter(), Counter()
    for (v, w), n in kept_pairs.items():
        spent[v] += n
        seen[v] += chance(w)
    size = {v: n + (n - spent[v] < 1e-6) for v, n in count.items()}
    weight = {v: (1 - spent[v] / size[v]) / (1 - seen[v]) for v in count}
    follows = lambda v, w: kept_pairs[v, w] / size[v] if (v, w) in pairs else weight.get(v, 1) * chance(w)
    for v in [*count][::50]:
        assert math.isclose(sum(follows(v, w) for w in [*count, "not a word"]), 1)
    for share in (katz.COMMON_SHARE, 0.01):       # which words are common never changes a score
        for r in katz.score_documents(docs, share=share).where("doc_id is not null").collect():
            own = words[r["doc_id"]]
            assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
                held(r["doc_id"]), len(own), sum(w in count for w in own), count.total())
            assert math.isclose(r["base_score"], sum(math.log10((count[w] + 0.5) / total) for w in own), rel_tol=1e-9)
            assert math.isclose(r["score"], sum(math.log10(follows(v, w)) for v, w in zip([None, *own], own)), rel_tol=1e-7)


def test_personal_data_rules_match_plain_patterns():
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rng = random.Random(4)
    parts = ["a", "@", "b.c", ".", "1", "25", "4111111111111111", "+", " ", "-", "%", "(", "é", "0"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(part) <= 255 for part in m[0].split("."))]
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        assert personal_data.rule_spans(text) == want


def test_the_tagger_finds_loose_notations_held_out(spark, sf001):
    windows = personal_data.training_windows(spark.read.parquet(f"{sf001}/documents.parquet"))
    tagger = personal_data.fit(windows[::2] * 2)
    rng, found, total = np.random.default_rng(3), 0, 0
    for window in windows[1::2]:
        for kind, start, end in personal_data.rule_spans(window)[:1]:
            value = personal_data.loosen(kind, window[start:end], rng)
            text = f"and so it was that {window[:start]}{value}{window[end:]} for the rest of them"
            total += 1
            found += any(text[a:b] == value for _, a, b in personal_data.tagged_spans(tagger, [text])[0])
    assert total > 20 and found / total > 0.6


def test_rare_kinds_are_trained_among_many_years(spark):
    years = [" ".join(f"from {1000 + i} to {2000 + j}, then" for j in range(400)) for i in range(100)]
    # Made-up addresses and numbers; the card number is a public test number.
    rare = ["write to ann@example.org now", "host 192.0.2.17 is down", "card 4111 1111 1111 1111 used", "call +1 555 010 9999 today"]
    windows = personal_data.training_windows(spark.createDataFrame([(text,) for text in years + rare], "text string"))
    assert {kind for window in windows for kind, _, _ in personal_data.rule_spans(window)} == set(personal_data.KINDS)
    assert set(rare) < set(windows) and len(windows) <= 6000


def test_tagger_keeps_spans_whole():
    tags = Tagger(5, 2).decode(np.random.default_rng(0).integers(0, 5, (50, 30)))
    further = (tags[:, 1:] > 0) & (tags[:, 1:] % 2 == 0)
    before = tags[:, :-1]
    assert (((before == tags[:, 1:]) | (before == tags[:, 1:] - 1)) | ~further).all()


def test_url_rules_and_reputation(spark):
    urls = {1: "https://a.example.org/es/1", 2: "http://B.ORG/x?q", 3: "http://x.com/de/1", 4: "http://bad.example.net/a#b",
            5: "http://good.example.net/a", 6: None, 7: "no url", 8: "http://new.example.net/"}
    pages = spark.createDataFrame([*urls.items(), (None, None)], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.example.net", 0)] * 60 + [("good.example.net", 1)] * 60 + [(None, 1)], "host string, good int")
    got = {r["page_id"]: r for r in hosts.judge(pages, outcomes).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in (1, 2, 3)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("b.org", "/x", "org/", "allow"), ("x.com", "/de/1", "com/de/", "block")]
    assert (got[4]["verdict"], got[5]["verdict"]) == ("block", "allow")
    assert all((got[i]["host"], got[i]["path"], got[i]["verdict"]) == ("", "", "allow") for i in (6, 7, None))
    assert got[4]["good_share"] < got[8]["good_share"] < got[5]["good_share"]
    assert {r["verdict"] for r in hosts.judge(pages, outcomes.limit(0)).where("rule is null").collect()} == {"allow"}


def test_texts_that_share_an_id_lose_only_true_repeats(spark):
    rows = [(1, "first line of one text here\nshared line of many words here"), (1, "another text under this id"), (1, None),
            (2, "shared line of many words here\nand a line of its own after it"), (2, "and a line of its own after it"), (2, "")]
    left = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [line for r in left for line in (r["text"] or "").split("\n") if line]
    assert sorted(kept) == sorted({line for _, text in rows for line in (text or "").split("\n") if line})
    assert len(left) == len(rows)


def test_mix_takes_rows_without_an_id_on_their_own(spark):
    rows = [(None, f"text number {i} {'word ' * (i % 9)}", f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mixing.mix(docs)
    taken = Counter(r["text"] for r in mixing.take(docs, copies).collect())
    assert sum(taken.values()) == copies.agg(F.sum("copies")).first()[0]
    assert 0 < len(taken) <= 300


def test_pages_get_the_labels_of_their_passages(spark):
    good, bad = "eight words make up this good first passage", "eight words make up this bad second passage"
    documents = spark.createDataFrame([(1, f"{good}\nshort"), (2, bad), (3, bad), (4, None), (5, good)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, None), (4, 1, 0)], "doc_id long, quality int, toxic int")
    pages = [(1, "http://a.com/", f"<html><nav>{bad}</nav><p>{good.replace('good', '<b>good</b>')}</p></html>"),
             (2, "http://b.com/", f"<h1>{bad}</h1><script>{good}</script>"), (3, "http://c.com/", "<p>short</p>"), (4, None, None)]
    found = hosts.labelled_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), documents, labels)
    assert sorted(map(tuple, found.collect())) == [("a.com", 1), ("b.com", 0)]


def test_near_duplicates_match_all_pairs(spark):
    """Groups around a base whose copies are alike to it, but often not to each other."""
    rng, texts = random.Random(8), {}
    for group in range(12):
        base = [f"g{group}w{j}" for j in range(300)]
        texts[len(texts)] = base
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for at in rng.sample(range(0, 300, 6), rng.randint(1, 9)):
                copy[at] = f"x{rng.random()}"
            texts[len(texts)] = copy
    sets = {i: {tuple(words[j:j + 5]) for j in range(len(words) - 4)} for i, words in texts.items()}
    least = {i: i for i in texts}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for i in texts:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                least[b] = a
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(docs).collect()}
    assert sum(got[i] == root(i) for i in texts) >= 0.97 * len(texts)
    assert all(root(i) == root(got[i]) for i in texts)
