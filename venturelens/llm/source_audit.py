"""Tell how the sources of each language differ in the terms they use.

Terms are counted by sorting, without a Python object for a term. Every term
start in an Arrow text buffer gets a pointer, and a multikey quicksort orders the
pointers by the bytes they point at: a slice of equal pointers is sorted by its
next eight bytes, and only slices that stay equal and have bytes left go on.
What is left equal is one term; its pointers give the documents and sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venturelens.llm import jobs, text

#: Bytes of text whose pointers are sorted together.
SHARD_BYTES = 4 << 20
#: Documents that must hold a term for it to count, and terms listed for each source.
LEAST_DOCUMENTS, TOP_TERMS = 10, 10
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every term, and the byte after its last; a term ends with its document."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    starts[cut] = inside[cut + 1]
    ends[cut - 1] = inside[cut]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def sort_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for every pointer, equal exactly where the bytes from start to end are equal."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))    # the eight bytes from any place on
    run, runs = np.zeros(len(start), np.int64), 1
    live, depth = np.arange(len(start)), 0
    while len(live):
        left = end[live] - start[live] - depth
        key = eight[start[live] + depth].astype(np.uint64)
        key &= ~np.uint64(0) << (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        order = np.argsort(key) if not depth else np.lexsort((key, run[live]))
        live, key, left = live[order], key[order], left[order]
        first = np.append(True, (key[1:] != key[:-1]) | (run[live[1:]] != run[live[:-1]]))
        slice_ = np.cumsum(first) - 1
        run[live] = runs + slice_
        runs += len(first)
        live = live[(left > 8) & (np.bincount(slice_)[slice_] > 1)]
        depth += 8
    return run


def count_terms(data: np.ndarray, offsets: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms by source: source, first byte and byte after the last of the term, occurrences, documents.

    `source` numbers the source of each document.
    """
    start, end = pointers(data, offsets)
    run = sort_pointers(data, start, end)
    by_source = np.argsort(source, kind="stable")
    place = np.empty(len(source), np.int64)
    place[by_source] = np.arange(len(source))
    document = place[np.searchsorted(offsets, start, "right") - 1]
    example = np.zeros(run.max(initial=0) + 1, np.int64)
    example[run] = np.arange(len(run))
    # Runs of one term, in them those of one source, in them those of one document.
    pairs = np.sort(run * len(source) + document)
    edge = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else pairs
    occurrences = np.diff(np.append(edge, len(pairs)))
    term, owner = np.divmod(pairs[edge], max(len(source), 1))
    owner = source[by_source][owner]
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (owner[1:] != owner[:-1]))) if len(term) else term
    at = example[term[first]]
    return (owner[first], start[at], end[at], np.add.reduceat(occurrences, first) if len(first) else first,
            np.diff(np.append(first, len(term))))


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    at = np.concatenate([[0], np.cumsum(size)])
    taken = data[np.repeat(start - at[:-1], size) + np.arange(at[-1])]
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(at), pa.py_buffer(taken)).cast(pa.string())


def source_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents), with an empty term of no occurrences for each lang and source.

    A term is a run of letters, where all characters beyond ASCII count as
    letters and A to Z as a to z. Null languages and sources read as ''.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [pc.fill_null(batch.column(i), "").dictionary_encode() for i in (1, 2)]
            lang, source = (name.indices.to_numpy() for name in names)
            group = lang.astype(np.int64) * (len(names[1].dictionary) + 1) + source
            for first, last, data, offsets in text.slices(batch.column(0), SHARD_BYTES):
                data = _LOWER[data]
                own, number = np.unique(group[first:last], return_inverse=True)
                owner, start, end, occurrences, documents = count_terms(data, offsets, number)
                none = np.zeros(len(own), np.int64)
                owner = own[np.concatenate([np.arange(len(own)), owner])]
                parts = [np.concatenate([none, part]) for part in (start, end, occurrences, documents)]
                lang_, source_ = np.divmod(owner, len(names[1].dictionary) + 1)
                yield pa.RecordBatch.from_arrays(
                    [names[0].dictionary.take(pa.array(lang_)), names[1].dictionary.take(pa.array(source_)),
                     _strings(data, *parts[:2]), pa.array(parts[2]), pa.array(parts[3])],
                    ["lang", "source", "term", "occurrences", "documents"])

    jobs.prepare(docs.sparkSession)
    found = docs.select(docs["text"], docs["lang"], docs["source"]).mapInArrow(
        count, "lang string, source string, term string, occurrences long, documents long")
    return found.groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def _distances(shares: DataFrame) -> DataFrame:
    """(lang, a, b, value) for every two places of a language's `shares`, value summed over its terms."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            for number, lang in enumerate(languages.dictionary.to_pylist()):
                rows = batch.column(1).filter(pc.equal(languages.indices, number))
                p = rows.flatten().to_numpy().reshape(len(rows), -1)
                total = sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
                for place, own in enumerate(p.T):
                    total[place] += ((p - own[:, None]) ** 2 // (p + own[:, None])).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size, pa.string()), pa.array(a), pa.array(b),
                                              pa.array(total.reshape(-1))], ["lang", "a", "b", "value"])

    return (shares.select("lang", "shares").mapInArrow(add, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how far sources differ, and by which terms.

    Part `pair` ranks the other sources of the language by their distance from
    the source, part `term` the `top` terms that the source uses more than its
    language does. Terms in fewer than `least_documents` documents of a language
    are left out. A source's share of a term is smoothed by two occurrences and
    counted in billionths; a term adds (p - q)^2 / (p + q) to a distance, rounded
    down. Ties go to the item that sorts first. An empty table gives no rows;
    documents without terms still count as a source.
    """
    counted = jobs.keep(source_terms(docs), "source-terms")
    kept = jobs.keep(counted.where("term != ''").groupBy("lang", "term").agg(
        F.sum("occurrences").alias("total"), F.sum("documents").alias("documents"),
        F.map_from_entries(F.collect_list(F.struct("source", "occurrences"))).alias("by_source"))
        .where(F.col("documents") >= least_documents).drop("documents"), "audited-terms")
    used = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = (counted.where("term = ''").select("lang", "source").join(used, ["lang", "source"], "left")
               .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources")))
    # One row for each language, small enough for any join once it is written.
    languages = jobs.keep(sources.join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("n")),
                                       "lang", "left").na.fill(0, ["terms", "n"]), "languages")

    share = "1 + ({unit}BD * cast({count} + 2 as decimal(20))) div (cast({n} as decimal(20)) + 2 * terms)"
    shares = kept.join(languages, "lang").select(
        "lang", "term", "sources", "by_source",
        F.expr(share.format(unit=UNIT, count="total", n="n")).alias("q"),
        F.expr("transform(sources, s -> "
               + share.format(unit=UNIT, count="coalesce(try_element_at(by_source, s.source), 0)", n="s.n") + ")").alias("shares"))
    named = languages.select("lang", F.posexplode("sources").alias("a", "own"))
    pairs = (named.join(named.select("lang", F.col("a").alias("b"), F.col("own").alias("other")), "lang").where("a != b")
             .join(_distances(shares), ["lang", "a", "b"], "left")
             .select("lang", F.col("own.source").alias("source"), F.lit("pair").alias("part"),
                     F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))
    terms = (shares.select("lang", "term", "by_source", "q", F.explode(F.arrays_zip("sources", "shares")).alias("s"))
             .select("lang", F.col("s.sources.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(s.shares - q) * (s.shares - q) div (s.shares + q)").alias("value"))
             .where("map_contains_key(by_source, source) and s.shares > q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the sources of all landed documents."""
    return audit(jobs.documents(spark, data_dir))
