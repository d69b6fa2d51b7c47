"""Score documents with a bigram model: Katz backoff over Good-Turing discounted counts.

A pair of words seen in training keeps a discounted share of its first word's
count. What the discounts free is spread over the unseen followers in
proportion to their own probability, by a weight that makes each word's
followers sum to one. So every token is worth its word's probability times the
weight of the word before it, and a seen pair is worth something beyond that.
These parts are added up apart from each other.

Pair counts live in a table of buckets. All pairs after a rare word lie in one
bucket, those after a common word are spread by hash. Words and pairs that make up
more than a fixed share of the corpus are few, whatever its size; tasks hold
those. Everything rarer meets its figures in a shuffle that no single word or
pair can dominate. The share decides where a count is looked up, never the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs, text

#: Words and pairs of at least this share of the training tokens are held by every
#: task, so at most its inverse, two million, of either.
COMMON_SHARE = 1 / (1 << 21)
#: Larger counts are trusted as they are.
LARGEST_DISCOUNTED = 5
BUCKET_TOKENS = 3_000_000
#: Pairs that a task gathers before it passes their counts on.
PAIRS_AT_ONCE = 1_500_000
FOLDS, HELD_OUT_FOLD = 5, 1
END = np.uint64(0x656E64)


def discounts(having: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to LARGEST_DISCOUNTED, then 1 for any larger one.

    having[r] is the number of items counted r times, up to r = LARGEST_DISCOUNTED + 1.
    Where these are too few or too uneven for the formula, half a count is taken.
    """
    k = LARGEST_DISCOUNTED
    r = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = (k + 1) * having[k + 1] / having[1]
        factor = ((r + 1) * having[2:] / (r * having[1:-1]) - beyond) / (1 - beyond)
    return np.concatenate([[0], np.where((factor > 0) & (factor < 1), factor, 1 - 0.5 / r), [1]])


def _kept(count: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    return count * factors[np.minimum(count, LARGEST_DISCOUNTED + 1)]


@dataclass
class Words:
    """The common words, sorted by key, and what gives any word's probability from its count."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    factors: np.ndarray
    unseen: float           # the count that stands for all words not seen in training
    whole: float            # the sum of all discounted counts and `unseen`

    def chance(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, _kept(count, self.factors), self.unseen) / self.whole

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys among the common words, and the place behind them for all others."""
        at = np.searchsorted(self.keys, keys)
        found = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        found[inside] = self.keys[at[inside]] == keys[inside]
        return np.where(found, at, len(self.keys))


@dataclass
class Model:
    """What tasks hold: the common words and pairs with their parts of the score, and the discounts of pairs."""

    words: Words
    factors: np.ndarray
    weight: np.ndarray      # log10 of each common word's backoff weight
    lead: np.ndarray        # the same, with the word's total
    pairs: np.ndarray       # keys in order
    beyond: np.ndarray      # what each pair adds to the score


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and document numbers of all tokens: each document's words and its end."""
    found = text.words(data, offsets, lower=True)
    docs = len(offsets) - 1
    doc = np.concatenate([found.doc, np.arange(docs)])
    order = np.argsort(doc, kind="stable")
    return np.concatenate([found.key, np.full(docs, END)])[order], doc[order]


def _before(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The token before each one; the end stands before a document's first word."""
    before = np.append(END, key[:-1])
    before[np.append(True, doc[1:] != doc[:-1])] = END
    return before


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of pairs."""
    return text.mix(first * np.uint64(text.BASE) + second)


def _bucket(first: np.ndarray, common: np.ndarray, pair: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by the first word, or by the whole pair where the first word is common."""
    return (text.mix(np.where(common, pair, first)) % np.uint64(buckets)).astype(np.int32)


def _merged(key: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(key)
    key, count = key[order], count[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else order
    return key[first], np.add.reduceat(count, first) if len(key) else count


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, whether held out, token keys, document numbers) of runs of (id, held_out, text) rows."""
    for batch in batches:
        held = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text.slices(batch.column(2)):
            yield batch.column(0).slice(first, last - first), held[first:last], *_tokens(data, offsets)


def _counted(found: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of many arrays and how often each occurs."""
    parts = [np.unique(values, return_counts=True) for values in found]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return _merged(*(np.concatenate(part) for part in zip(*parts)))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over the training documents of rows (id, held_out, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, number = _counted(key[~held[doc]] for _, held, key, doc in _batches(batches))
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(number, pa.int64())], ["word", "count"])

    return docs.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _having(count: Column) -> list[Column]:
    return [F.count(F.when(count == r, True)).alias(f"having_{r}") for r in range(LARGEST_DISCOUNTED + 2)]


def common_words(counts: DataFrame, share: float = COMMON_SHARE) -> Words:
    """Fit the single-word probabilities and collect the common words, at most 1 / share."""
    tokens, types, *having = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), *_having(F.col("count"))).first()
    found = counts.where(F.col("count") >= tokens * share).toPandas()
    key, count = _merged(found["word"].to_numpy(np.int64).view(np.uint64), found["count"].to_numpy(np.int64))
    factors = discounts(np.array(having))
    freed = float((np.arange(len(having)) * having * (1 - factors))[1:].sum())
    unseen = max(freed, 1.0)                     # unseen words always have a chance
    return Words(key, count, tokens, types, factors, unseen, tokens - freed + unseen)


def _bytes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compresses sorted and small numbers well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(packed: bytes | None, kind: type) -> np.ndarray:
    """The values behind `_bytes`; none for null."""
    return np.frombuffer(packed or b"", np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed_rows(bucket: np.ndarray, pack: Callable[[np.ndarray], dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket with the bytes of what `pack` makes of its places."""
    order = np.argsort(bucket, kind="stable")
    edge = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
    for low, high in zip(edge[:-1], edge[1:]):
        columns = pack(order[low:high])
        yield pa.RecordBatch.from_arrays([pa.array(bucket[order[low:low + 1]]), *(pa.array([_bytes(c)]) for c in columns.values())],
                                         ["bucket", *columns])


def count_pairs(docs: DataFrame, words: Words, buckets: int) -> DataFrame:
    """The table of pair counts, one row for each bucket: (bucket, rare, pairs, counts, having).

    `rare` has the keys of the bucket's words that are not common, in order. `pairs`
    has the numbers of both words, 32 bits each, where those of rare words
    follow those of the common ones. `having` tells how many pairs have each small count.
    """
    size = len(words.keys)

    def deal(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        key = _joined(first, second)
        order = np.argsort(key)
        start = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        at, count = order[start], np.add.reduceat(count[order], start)
        first, second, key = first[at], second[at], key[at]
        numbers = np.stack([words.number(first), words.number(second)])

        def pack(at: np.ndarray) -> dict[str, np.ndarray]:
            number = numbers[:, at]
            others = number == size
            rare, own = np.unique(np.stack([first[at], second[at]])[others], return_inverse=True)
            number[others] = size + own
            pair = number[0] << 32 | number[1]
            order = np.argsort(pair)
            return {"rare": rare, "pairs": pair[order], "counts": count[at][order].astype(np.int32)}

        return _packed_rows(_bucket(first, numbers[0] < size, key, buckets), pack)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, waits = [], 0
        for _, held, key, doc in _batches(batches):
            learned = ~held[doc]
            first, key = _before(key, doc)[learned], key[learned]
            _, at, number = np.unique(_joined(first, key), return_index=True, return_counts=True)
            waiting.append((first[at], key[at], number))
            waits += len(at)
            if waits >= PAIRS_AT_ONCE:
                yield from deal(*map(np.concatenate, zip(*waiting)))
                waiting, waits = [], 0
        if waits:
            yield from deal(*map(np.concatenate, zip(*waiting)))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        own = [_values(keys, np.uint64) for keys in rows["rare"]]
        rare, pairs = np.unique(np.concatenate(own)), []
        for keys, packed in zip(own, rows["pairs"]):
            pair = _values(packed, np.int64)
            number = np.stack([pair >> 32, pair & 0xFFFFFFFF])
            others = number >= size
            number[others] = size + np.searchsorted(rare, keys)[number[others] - size]
            pairs.append(number[0] << 32 | number[1])
        pair, number = _merged(np.concatenate(pairs), np.concatenate([_values(packed, np.int32) for packed in rows["counts"]]).astype(np.int64))
        having = np.bincount(np.minimum(number, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)[:-1]
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "rare": [_bytes(rare)], "pairs": [_bytes(pair)],
                             "counts": [_bytes(number)], "having": [having.tolist()]})

    return (docs.mapInArrow(count, "bucket int, rare binary, pairs binary, counts binary").groupBy("bucket")
            .applyInPandas(merge, "bucket int, rare binary, pairs binary, counts binary, having array<long>"))


def rare_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """(bucket, rare_counts): how often each of a bucket's rare words occurs, in their order."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, rare in zip(*(column.to_pylist() for column in batch.columns)):
                word = _values(rare, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(np.full(len(word), bucket, np.int32))], ["word", "bucket"])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(rows["word"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "rare_counts": [_bytes(rows["count"].to_numpy(np.int64)[order])]})

    found = pairs.select("bucket", "rare").mapInArrow(listed, "word long, bucket int").join(counts, "word")
    return found.groupBy("bucket").applyInPandas(pack, "bucket int, rare_counts binary")


@dataclass
class Bucket:
    """A row of the pair table with its rare counts: all its words, rare ones last, and its pairs."""

    keys: np.ndarray
    counts: np.ndarray
    chance: np.ndarray
    first: np.ndarray       # numbers of the pairs' words
    second: np.ndarray
    times: np.ndarray       # counts of the pairs

    @classmethod
    def of(cls, row: dict, words: Words) -> Bucket:
        pair, counts = _values(row["pairs"], np.int64), np.concatenate([words.counts, _values(row["rare_counts"], np.int64)])
        return cls(np.concatenate([words.keys, _values(row["rare"], np.uint64)]), counts, words.chance(counts),
                   pair >> 32, pair & 0xFFFFFFFF, _values(row["counts"], np.int64))

    def spent(self, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the discounted counts of its followers here, and the sum of their own probabilities."""
        return tuple(np.bincount(self.first, part, len(self.keys)) for part in (_kept(self.times, factors), self.chance[self.second]))


def backoff(words: Words, count: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of words' backoff weights, and of the same times the total that their followers' counts are divided by."""
    total = np.where(count - kept < 1e-6, count + 1, count)      # every word leaves some chance to new followers
    weight = (1 - kept / total) / np.maximum(1 - seen, words.unseen / words.whole)
    return np.log10(weight), np.log10(weight * total)


def pair_discounts(pairs: DataFrame) -> np.ndarray:
    having = pairs.agg(*(F.coalesce(F.sum(F.col("having")[r]), F.lit(0)) for r in range(LARGEST_DISCOUNTED + 2))).first()
    return discounts(np.array(having))


def word_figures(words: Words, counts: DataFrame, pairs: DataFrame, factors: np.ndarray) -> DataFrame:
    """(word, count, weight, lead) of every word seen in training, with the logarithms of `backoff`.

    `pairs` is the pair table with its rare counts.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bucket = Bucket.of(row, words)
                kept, seen = bucket.spent(factors)
                some = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.keys[some].view(np.int64)), pa.array(kept[some]), pa.array(seen[some])],
                                                 ["word", "kept", "seen"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = backoff(words, *(batch.column(i).to_numpy() for i in (1, 2, 3)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found)], ["word", "count", "weight", "lead"])

    return (pairs.mapInArrow(sums, "word long, kept double, seen double")
            .groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("seen").alias("seen")).join(counts, "word")
            .select("word", "count", "kept", "seen").mapInArrow(weigh, "word long, count long, weight double, lead double"))


def fit(words: Words, figures: DataFrame, pairs: DataFrame, factors: np.ndarray, share: float = COMMON_SHARE) -> Model:
    """Collect the common words' figures and the common pairs, at most 1 / share of either."""
    least = words.tokens * share

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair, count = _values(row["pairs"], np.int64), _values(row["counts"], np.int64)
                often = count >= least                  # so both words are common, too
                yield pa.RecordBatch.from_arrays([pa.array(pair[often]), pa.array(count[often])], ["pair", "count"])

    found = figures.where(F.col("count") >= least).toPandas()
    weight, lead = np.zeros((2, len(words.keys)))
    at = words.number(found["word"].to_numpy(np.int64).view(np.uint64))
    weight[at], lead[at] = found["weight"], found["lead"]
    found = pairs.select("pairs", "counts").mapInArrow(common, "pair long, count long").toPandas()
    pair, count = (found[name].to_numpy(np.int64) for name in found.columns)
    first, second = pair >> 32, pair & 0xFFFFFFFF
    key = _joined(words.keys[first], words.keys[second])
    beyond = np.log10(_kept(count, factors)) - lead[first] - np.log10(words.chance(words.counts))[second]
    order = np.argsort(key)
    return Model(words, factors, weight, lead, key[order], beyond[order])


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted keys are among the sorted keys, and their values, 0 for the others."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0)


def _own_sums(docs: DataFrame, model: Model, kind: str) -> DataFrame:
    """What each document's common words and pairs give without a shuffle."""
    words = model.words
    base = np.append(np.log10(words.counts + 0.5) - np.log10(words.tokens + 0.5 * (words.types + 1)), 0)
    # A word's own chance and, for what follows it, its backoff weight.
    own = np.append(np.log10(words.chance(words.counts)) + model.weight, 0)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, key, doc in _batches(batches):
            number = words.number(key)
            _, beyond = _lookup(model.pairs, model.beyond, _joined(_before(key, doc), key))
            of = lambda values: np.bincount(doc, values, len(ids))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.bincount(doc, minlength=len(ids))), pa.array(of(number < len(words.keys)).astype(np.int64)),
                 pa.array(of(base[number])), pa.array(of(own[number] + beyond))], ["id", "n_tokens", "n_known", "base_score", "score"])

    return docs.mapInArrow(sums, f"id {kind}, n_tokens long, n_known long, base_score double, score double")


def _rare_words(docs: DataFrame, words: Words, figures: DataFrame, kind: str) -> DataFrame:
    """The same sums for words beyond the common ones, whose figures come by a join."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, key, doc in _batches(batches):
            rare = words.number(key) == len(words.keys)
            yield pa.RecordBatch.from_arrays([pa.array(key[rare].view(np.int64)), ids.take(pa.array(doc[rare]))], ["word", "id"])

    count = F.coalesce("count", F.lit(0))
    factor = F.element_at(F.array(*map(F.lit, words.factors.tolist())), F.least("count", F.lit(LARGEST_DISCOUNTED + 1)).cast("int") + 1)
    own = F.coalesce(F.col("count") * factor, F.lit(words.unseen)) / words.whole
    return docs.mapInArrow(rows, f"word long, id {kind}").join(figures.drop("lead"), "word", "left").select(
        "id", F.lit(0).cast("long").alias("n_tokens"), (count > 0).cast("long").alias("n_known"),
        F.log10((count + 0.5) / F.lit(words.tokens + 0.5 * (words.types + 1))).alias("base_score"),
        (F.log10(own) + F.coalesce("weight", F.lit(0.0))).alias("score"))


def _rare_pairs(docs: DataFrame, model: Model, pairs: DataFrame, buckets: int, kind: str) -> DataFrame:
    """What pairs beyond the common ones add to the score; they meet their counts by bucket."""
    words = model.words

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, key, doc in _batches(batches):
            first = _before(key, doc)
            pair = _joined(first, key)
            rare = ~_lookup(model.pairs, model.beyond, pair)[0]
            first, pair, own = first[rare], pair[rare], doc[rare].astype(np.int32)
            bucket = _bucket(first, words.number(first) < len(words.keys), pair, buckets)
            for row in _packed_rows(bucket, lambda at: {"pairs": pair[at], "docs": own[at]}):
                of = _values(row.column(2)[0].as_py(), np.int32)
                start = np.flatnonzero(np.diff(of, prepend=-1))
                asking = ids.take(pa.array(of[start]))
                yield pa.RecordBatch.from_arrays(
                    [row.column(0), row.column(1), pa.array([np.diff(np.append(start, len(of))).astype(np.int32).tobytes()]),
                     pa.ListArray.from_arrays(np.array([0, len(asking)], np.int32), asking)], ["bucket", "pairs", "sizes", "ids"])

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame({"id": [], "score": []})
        keys, beyond = np.zeros(0, np.uint64), np.zeros(0)
        if len(known):
            bucket = Bucket.of(known.iloc[0], words)
            first, second, size = bucket.first, bucket.second, len(words.keys)
            # All followers of a rare word are in its bucket.
            rare = backoff(words, *(part[size:] for part in (bucket.counts, *bucket.spent(model.factors))))[1]
            lead = np.concatenate([model.lead, rare])
            keys = _joined(bucket.keys[first], bucket.keys[second])
            beyond = np.log10(_kept(bucket.times, model.factors)) - lead[first] - np.log10(bucket.chance)[second]
            order = np.argsort(keys)
            keys, beyond = keys[order], beyond[order]
        scores = []
        for pairs, sizes in zip(asked["pairs"], asked["sizes"]):
            size = np.frombuffer(sizes, np.int32)
            scores.append(np.add.reduceat(_lookup(keys, beyond, _values(pairs, np.uint64))[1], np.cumsum(size) - size))
        return pd.DataFrame({"id": np.concatenate(asked["ids"].to_list()), "score": np.concatenate(scores)})

    asked = docs.mapInArrow(ask, f"bucket int, pairs binary, sizes binary, ids array<{kind}>")
    none = F.lit(0).cast("long")
    return (asked.groupBy("bucket").cogroup(pairs.groupBy("bucket"))
            .applyInPandas(answer, f"id {kind}, score double")
            .select("id", none.alias("n_tokens"), none.alias("n_known"), F.lit(0.0).alias("base_score"), "score"))


def held_out(identity: Column) -> Column:
    """Whether a document is kept from training, from its id alone; those without an id are."""
    return F.coalesce(F.pmod(F.crc32(identity.cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(True))


def score_documents(docs: DataFrame, id_column: str = "doc_id", share: float = COMMON_SHARE) -> DataFrame:
    """Train on four of five documents and score all: one row per id.

    Tokens are the words (A to Z in lower case), then an end. base_score is the
    log10 probability under single-word counts with half a count added; score is
    that of the backoff model. n_known counts the tokens seen in training, whose
    total is train_tokens. Null and empty texts are an end alone. Rows that repeat
    an id, or have none, are summed into one row. With no training document at
    all, every word is unknown. Tasks hold words and pairs of at least `share` of the
    training tokens; the scores do not depend on it.
    """
    jobs.prepare(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(docs[id_column].alias("id"), held_out(docs[id_column]).alias("held_out"), docs["text"])
    counts = jobs.keep(count_words(docs), "word-counts")
    words = common_words(counts, share)
    buckets = max(8, -(-words.tokens // BUCKET_TOKENS))
    pairs = jobs.keep(count_pairs(docs, words, buckets), "pair-counts")
    factors = pair_discounts(pairs)
    known = pairs.drop("having").join(jobs.keep(rare_counts(pairs, counts), "rare-counts"), "bucket", "left")
    figures = jobs.keep(word_figures(words, counts, known, factors), "word-figures")
    model = fit(words, figures, pairs, factors, share)
    parts = _own_sums(docs, model, kind).unionByName(_rare_words(docs, words, figures, kind)).unionByName(
        _rare_pairs(docs, model, known, buckets, kind))
    return parts.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))).select(
        F.col("id").alias(id_column), held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all landed documents with a model of the corpus itself."""
    return score_documents(jobs.documents(spark, data_dir))
