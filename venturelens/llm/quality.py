"""Quality rules: basic word counts, then distance from a language's usual text.

A document's characters (by class) and common words (by share) form two
histograms. They are compared with references that the job first takes from
all sound documents of each language, by Jensen-Shannon distance. Text that
is far from every language is rejected: symbol noise, tables, shouting,
lists of keywords.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs, text

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it as was with be by on not at are this from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par sur pas au avec "
    "el y a los del se las por para con no su al lo como"
).split()
#: Bytes by class: small letters, capitals, digits, white space, punctuation,
#: symbols, letters beyond ASCII. Later bytes of a character count nowhere.
CLASSES = 7
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
GUARD_WORDS = 50
#: Largest distance of a very long text; NOISE / sqrt(words) is added for shorter
#: ones, whose histograms stray further from their language by chance.
MAX_DISTANCE = 0.2
NOISE = 0.7

_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[32, *range(9, 14)]] = 3
_CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 4
_CLASS[128:192], _CLASS[192:] = CLASSES, 6
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _common_keys() -> tuple[np.ndarray, np.ndarray]:
    column = pa.array(COMMON_WORDS)
    _, _, data, offsets = next(text.slices(column))
    keys = text.words(data, offsets).key
    order = np.argsort(keys)
    return keys[order], order


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts, character-class histogram and common-word histogram of each document."""
    n = len(offsets) - 1
    sums = text.byte_sums(data)
    found = text.words(data, offsets, sums=sums)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    size = np.bincount(found.doc, minlength=n)
    out = {"n_words": size,
           "word_chars": np.bincount(found.doc, chars[found.end] - chars[found.start], n).astype(np.int64)}

    start, end, doc = text.lines(data, offsets)
    first = np.searchsorted(found.start, start)
    wordy = first < np.searchsorted(found.start, end)
    line = text.span(sums, start[wordy], end[wordy])
    out["n_dup_lines"] = np.bincount(doc[wordy][_repeats(line, doc[wordy])[1]], minlength=n)

    key, at = text.windows(found.key, found.doc, REPEAT_WINDOW)
    edge = np.zeros(len(found.key) + 1, np.int64)
    twice = at[_repeats(key, found.doc[at])[0]]
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = np.bincount(found.doc[np.cumsum(edge)[:-1] > 0], minlength=n)

    kinds = CLASSES + 1
    owner = np.repeat(np.arange(n) * kinds, np.diff(offsets))
    classes = np.bincount(owner + _CLASS[data], minlength=n * kinds).reshape(n, kinds)[:, :CLASSES]
    symbol = np.flatnonzero(_IS_SYMBOL[data])
    out["n_symbols"] = np.bincount(owner[symbol] // kinds, minlength=n)

    keys, order = _common_keys()
    lower = text.words(data, offsets, lower=True).key
    near = np.minimum(np.searchsorted(keys, lower), len(keys) - 1)
    which = np.where(keys[near] == lower, order[near], len(keys))
    common = np.bincount(found.doc * (len(keys) + 1) + which,
                         minlength=n * (len(keys) + 1)).reshape(n, len(keys) + 1)
    return out, classes, common


def _repeats(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys found twice or more in their document, and those after the first."""
    own = text.mix(key + doc.astype(np.uint64) * np.uint64(text.BASE))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later = np.append(False, same)
    return order[later | np.append(same, False)], order[later]


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too large a share of them in repeated passages."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))


def distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of shares from a reference."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def language_references(docs: DataFrame, guard_words: int = GUARD_WORDS) -> dict[str, np.ndarray]:
    """Mean histograms of every language, over all its documents that pass the base rules.

    Tasks return sums for each batch and language; only one histogram for each
    language reaches the driver. Documents without a language are left out.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text.slices(batch.column(1)):
                counts, classes, common = measure(data, offsets)
                rows = np.hstack([_shares(classes), _shares(common)])
                sound = ~base_failed(counts) & (counts["n_words"] >= guard_words)
                own = pd.Series(langs[first:last])
                for lang in own[sound].dropna().unique():
                    total = rows[sound & (own == lang).to_numpy()]
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * rows.shape[1], "bin": pa.array(range(rows.shape[1]), pa.int32()),
                        "share": total.sum(axis=0), "docs": pa.array([len(total)] * rows.shape[1], pa.int64())})

    jobs.prepare(docs.sparkSession)
    found = (docs.select(docs["lang"].cast("string"), docs["text"])
             .mapInArrow(sums, "lang string, bin int, share double, docs long")
             .groupBy("lang", "bin").agg((F.sum("share") / F.sum("docs")).alias("share"))
             .orderBy("lang", "bin").toPandas())
    return {lang: own["share"].to_numpy() for lang, own in found.groupby("lang")}


def _verdicts(column: pa.Array, refs: list[np.ndarray], guard_words: int,
              max_distance: float) -> Iterator[tuple[int, int, dict[str, np.ndarray]]]:
    """(first row, row after the last, counts and verdicts) of runs of documents."""
    for first, last, data, offsets in text.slices(column):
        out, classes, common = measure(data, offsets)
        out["base_failed"] = base_failed(out)
        out["distance"] = np.full(last - first, np.nan)
        if refs:
            own = _shares(classes), _shares(common)
            out["distance"] = np.min([(distance(own[0], r[:CLASSES]) + distance(own[1], r[CLASSES:])) / 2
                                      for r in refs], axis=0)
        out["distance"][out["n_words"] < guard_words] = np.nan
        limit = max_distance + NOISE / np.sqrt(np.maximum(out["n_words"], 1))
        out["kept"] = ~out["base_failed"] & ~(out["distance"] > limit)
        yield first, last, out


def judge(docs: DataFrame, references: dict[str, np.ndarray], id_column: str = "doc_id",
          guard_words: int = GUARD_WORDS, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row per document: its counts, its distance from the nearest language, the verdict.

    `kept` is false if the base rules fail, or if a document of at least
    `guard_words` words lies further than `max_distance` from every reference,
    with an allowance for the chance scatter of shorter texts.
    Shorter texts, whose histograms say little, have a null distance and are
    judged by the base rules alone. So are all texts when there is no reference.
    Null and empty texts have no words and are rejected. Repeated rows and rows
    without an id are judged like any others.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    refs = list(references.values())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, out in _verdicts(batch.column(1), refs, guard_words, max_distance):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *(pa.array(out[c], pa.int64()) for c in COUNTS),
                     pa.array(out["base_failed"]), pa.array(out["kept"]),
                     pa.array(out["distance"], mask=np.isnan(out["distance"]))],
                    [id_column, *COUNTS, "base_failed", "kept", "distance"])

    jobs.prepare(docs.sparkSession)
    return docs.select(docs[id_column], docs["text"]).mapInArrow(
        rows, f"`{id_column}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, "
              "base_failed boolean, kept boolean, distance double")


def keep_sound(docs: DataFrame, references: dict[str, np.ndarray], guard_words: int = GUARD_WORDS,
               max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The documents that `judge` keeps, with all their columns."""
    refs, at = list(references.values()), docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [out["kept"] for *_, out in _verdicts(batch.column(at), refs, guard_words, max_distance)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    jobs.prepare(docs.sparkSession)
    return docs.mapInArrow(rows, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every landed document by the quality rules."""
    docs = jobs.documents(spark, data_dir)
    return judge(docs, language_references(docs))
