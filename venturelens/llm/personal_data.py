"""Find e-mail addresses, IP addresses, card and phone numbers in text.

Strict rules find the usual forms. A character tagger, trained on the corpus's
own rule matches and on the same values in looser notation, finds forms that
the rules miss: a phone number without its plus, a card number cut by dots, an
address with spaces around the at sign. It reads overlapping windows, whose
finds are then reconciled over the whole text and checked digit by digit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs
from venturelens.llm.tagger import Tagger
from venturelens.llm.tokens import strings

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 80, 40
#: Bounds of the training sample: distinct windows with each kind of match, and without any.
MATCHING_WINDOWS, OTHER_WINDOWS = 750, 3000
DECODED_AT_ONCE = 4096

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]+")

#: Characters with a class of their own; then digits, small letters, capitals, other ASCII, the rest.
_OWN = "@.+-() _%:/\n"
_CLASSES = len(_OWN) + 6
_CLASS = np.full(129, len(_OWN) + 4, np.int64)
_CLASS[128] = len(_OWN) + 5
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91] = len(_OWN) + 1, len(_OWN) + 2, len(_OWN) + 3
_CLASS[[ord(c) for c in _OWN]] = np.arange(1, len(_OWN) + 1)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """In time proportional to the text, also for long runs of letters without an at sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _small(parts: list[str]) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in parts)


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) of all matches of the strict rules, by kind, then start."""
    if not _HINT.search(text):
        return []
    digits = lambda m: "".join(_DIGITS.findall(m[0]))
    out = [("email", *at) for at in _emails(text)]
    out += [("ip", *m.span()) for m in _IP.finditer(text) if _small(m[0].split("."))]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return out


def sound(kind: str, value: str) -> bool:
    """Whether a value found by the tagger can be of its kind, whatever its notation."""
    digits = _DIGITS.findall(value)
    size = sum(map(len, digits))
    if kind == "email":
        at = list(_emails(re.sub(r"\s", "", value)))
        return at == [(0, len(re.sub(r"\s", "", value)))]
    if re.search(r"[A-Za-z@]", value):
        return False
    if kind == "ip":
        return len(digits) == 4 and _small(digits)
    if kind == "card":
        return 13 <= size <= 19 and luhn("".join(digits))
    return 9 <= size <= 15 and len(digits) >= 3


def loosen(kind: str, value: str, rng: np.random.Generator) -> str:
    """The same value in a notation that the strict rules do not cover."""
    pick = lambda *options: options[rng.integers(len(options))]
    digits = "".join(_DIGITS.findall(value))
    if kind == "email":
        return value.replace("@", pick(" @ ", "@ ", " @"))
    if kind == "ip":
        return value.replace(".", pick(" . ", ". ", "-"))
    if kind == "card":
        return pick(".", "  ", "_", "/").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return pick(f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"1 {area} {first} {last}")


def _numbers(texts: list[str]) -> np.ndarray:
    """Character classes of windows; 0 fills those shorter than WINDOW."""
    out = np.zeros((len(texts), WINDOW), np.int64)
    for row, text in zip(out, texts):
        row[:len(text)] = _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]
    return out


def _places(text: str) -> list[int]:
    """Starts of the windows that can hold a sound span: those with an at sign or four digits."""
    near = {start for m in _HINT.finditer(text) for start in (m.start() // STRIDE * STRIDE, m.start() // STRIDE * STRIDE - STRIDE)}
    return [at for at in sorted(near) if at >= 0 and (
        "@" in text[at:at + WINDOW] or len(_HINT.findall(text[at:at + WINDOW])) >= 4)]


def training_windows(docs: DataFrame) -> list[str]:
    """Distinct windows with digits or an at sign, chosen by their hash.

    Each kind of match has its own share, and so have windows without any, so
    that rare kinds are not lost among years and prices.
    """
    most = {kind: MATCHING_WINDOWS for kind in KINDS} | {"": OTHER_WINDOWS}

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, set[tuple[str, str]]] = {kind: set() for kind in most}
        for batch in batches:
            found = {text[at:at + WINDOW] for text in strings(batch.column(0)) if text for at in _places(text)}
            for window in found:
                draw = hashlib.md5(window.encode("utf-8", "surrogatepass")).hexdigest()
                for kind in {kind for kind, _, _ in rule_spans(window)} or {""}:
                    least[kind].add((draw, window))
            least = {kind: set(sorted(own)[:most[kind]]) for kind, own in least.items()}
        rows = [(kind, *row) for kind, own in least.items() for row in own]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in range(3)],
                                         ["kind", "draw", "text"])

    jobs.prepare(docs.sparkSession)
    found = jobs.keep(docs.select(docs["text"]).mapInArrow(windows, "kind string, draw string, text string"), "windows")
    drawn = {}
    for kind, size in most.items():
        own = found.where(F.col("kind") == kind).groupBy("draw").agg(F.first("text").alias("text"))
        drawn |= {row["draw"]: row["text"] for row in own.orderBy("draw").limit(size).collect()}
    return [drawn[draw] for draw in sorted(drawn)]


def fit(windows: list[str], seed: int = 0) -> Tagger | None:
    """Train on windows labelled by the rules, half of them with each value rewritten; None without any match."""
    rng, texts, tags = np.random.default_rng(seed), [], []
    for window in windows:
        spans = sorted((start, end, kind) for kind, start, end in rule_spans(window))
        spans = [s for i, s in enumerate(spans) if not i or s[0] >= spans[i - 1][1]]
        for loose in (False, True) if spans else (False,):
            text, marks, done = "", [], 0
            for start, end, kind in spans:
                value = loosen(kind, window[start:end], rng) if loose else window[start:end]
                text += window[done:start] + value
                first = 2 * KINDS.index(kind) + 1
                marks += [0] * (start - done) + [first] + [first + 1] * (len(value) - 1)
                done = end
            text, marks = text + window[done:], marks + [0] * (len(window) - done)
            if len(text) > WINDOW and marks[WINDOW] % 2 == 0 and marks[WINDOW]:
                continue                            # the rewritten value no longer fits
            texts.append(text[:WINDOW])
            tags.append(marks[:WINDOW] + [0] * (WINDOW - len(marks)))
    if not any(map(any, tags)):
        return None
    return Tagger(_CLASSES, len(KINDS), seed).train(_numbers(texts), np.array(tags))


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Sound spans that the tagger finds in each text.

    A span that a window's edge may cut is left to the next window. Where finds
    of different windows overlap, the longest stays.
    """
    places = [(i, at) for i, text in enumerate(texts) for at in _places(text)]
    found: list[set[Span]] = [set() for _ in texts]
    for low in range(0, len(places), DECODED_AT_ONCE):
        some = places[low:low + DECODED_AT_ONCE]
        tags = tagger.decode(_numbers([texts[i][at:at + WINDOW] for i, at in some]))
        for row, start in zip(*np.nonzero(tags % 2)):
            i, at = some[row]
            inside = tags[row, start + 1:] == tags[row, start] + 1
            end = start + 1 + (len(inside) if inside.all() else int(inside.argmin()))
            left, right = at + int(start), min(at + int(end), len(texts[i]))
            kind = KINDS[tags[row, start] // 2]
            if (start or not at) and (end < WINDOW or right == len(texts[i])) and sound(kind, texts[i][left:right]):
                found[i].add((kind, left, right))
    return [_apart([], sorted(spans, key=lambda s: (s[1] - s[2], s[1], s[0]))) for spans in found]


def _apart(taken: list[Span], spans: list[Span]) -> list[Span]:
    """Those of the spans, in turn, that overlap neither `taken` nor an earlier one."""
    out: list[Span] = []
    for kind, start, end in spans:
        if all(end <= low or high <= start for _, low, high in taken + out):
            out.append((kind, start, end))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find(docs: DataFrame, tagger: Tagger | None, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, matches of each rule, `rules` and `spans`.

    `rules` lists the rules' matches as kind:start:end in code points, end
    exclusive, by kind and start; `spans` has the tagger's finds besides, which
    never overlap a rule's. Null and empty texts have no spans. Repeated rows and
    rows without an id are searched like any others.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in strings(batch.column(1))]
            rules = [rule_spans(text) for text in texts]
            more = tagged_spans(tagger, texts) if tagger else [[]] * len(texts)
            spans = [own + _apart(own, other) for own, other in zip(rules, more)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([sum(s[0] == kind for s in own) for own in rules], pa.int64()) for kind in KINDS),
                 pa.array(map(_written, rules), pa.string()), pa.array(map(_written, spans), pa.string())],
                [id_column, *(f"n_{kind}" for kind in KINDS), "rules", "spans"])

    jobs.prepare(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column], docs["text"]).mapInArrow(
        search, f"`{id_column}` {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, rules string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal data in all landed documents with a tagger trained on them."""
    docs = jobs.documents(spark, data_dir)
    found = find(docs, fit(training_windows(docs)))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("rules", 256).alias("base_sha256"), "spans")
