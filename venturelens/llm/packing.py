"""Pack tokenised documents into training sequences of fixed length.

Packing needs only how many pieces there are of each length, which is at most
one number per length whatever the corpus size. From these counts the driver
plans patterns: the longest length left is joined by the lengths that leave
the least slack, found by a subset-sum search over bitsets, and the pattern is
used as often as the counts allow. The plan has few rows; pieces then find
their place by length and rank, in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venturelens.llm import jobs
from venturelens.llm.tokens import REMEMBERED, forget, read_vocabulary, strings, word_ids

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
RANK_ROWS = 20_000


def fullest(seed: int, counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length join one of length `seed` to leave the least slack.

    Bit n of a bitset says that some choice of the lengths so far sums to n.
    Each length may be used as often as `counts` has it.
    """
    room = capacity - seed
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, block = min(counts[length], room // length), 1
        while left:                       # 1, 2, 4, ... at a time cover every number up to `left`
            block = min(block, left)
            steps.append((length, block, reach))
            reach |= reach << length * block & mask
            left, block = left - block, block * 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {seed: 1}
    for length, block, before in reversed(steps):
        if not before >> total & 1:
            total -= length * block
            used[length] = used.get(length, 0) + block
    return used


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Place all pieces: (length, first_rank, end_rank, per_sequence, first_sequence, offset).

    Pieces of one length are ranked from 0. Those from first_rank to before
    end_rank go to sequences from first_sequence on, per_sequence to each, side
    by side from `offset`. Each pattern uses up a length or nearly so, which
    bounds the number of rows by the lengths, not by the pieces.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    rank = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        seed = max(left)
        others = {n: c - (n == seed) for n, c in left.items() if c > (n == seed)}
        used = fullest(seed, others, capacity)
        times, offset = min(left[n] // k for n, k in used.items()), 0
        for n in sorted(used, reverse=True):
            k = used[n]
            rows.append((n, rank[n], rank[n] + k * times, k, sequence, offset))
            rank[n] += k * times
            offset += k * n
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return rows


def cut(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY,
        id_column: str = "doc_id", remembered: int = REMEMBERED,
        across_tasks: bool = True) -> DataFrame:
    """Token pieces of at most `capacity` ids: id, piece, start, length, ids_crc32.

    `tokenizer` is the path of a BPE vocabulary that drops white space. Every
    document is its ids followed by `end_id`; null and empty texts have
    `end_id` alone. Only documents longer than `capacity` are cut. The checksum
    is over the piece's ids as unsigned little-endian 32-bit numbers.
    Each worker remembers the ids of about `remembered` words, at 200 bytes a word,
    and keeps them for its next task unless `across_tasks` is false.
    """
    vocabulary = read_vocabulary(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i, ids in enumerate(word_ids(vocabulary, strings(batch.column(1)), remembered)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((i, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            if rows:
                i, *columns = (np.array(c) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(i)), *(pa.array(c, t) for c, t in zip(
                        columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                    [id_column, "piece", "start", "length", "ids_crc32"])
        if not across_tasks:
            forget()

    jobs.prepare(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column], docs["text"]).mapInArrow(
        pieces, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length` of 1 to `capacity`.

    Pieces of a sequence lie side by side from offset 0. Rows may repeat; each
    gets a place of its own. Rows without a length, or outside the range, raise
    an error, since they have no place in any sequence.
    """
    spark = pieces.sparkSession
    pieces = jobs.keep(pieces.withColumn("_bucket", F.xxhash64(*pieces.columns)), "pieces")
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(n is None or not 0 < n <= capacity for n in sizes):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    # Ranks within one length are counted in buckets, so that a common length is no single group.
    buckets = 1 + sum(sizes.values()) // RANK_ROWS
    pieces = pieces.withColumn("_bucket", F.pmod("_bucket", F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    order = [c for c in pieces.columns if c not in ("length", "_bucket")]
    ranked = (pieces.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_bucket").orderBy(*order)) - 1)
        .join(firsts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_first")))
    # At most one array for each length, so this table has a fixed bound.
    places: dict[int, list] = {}
    for length, *row in plan(sizes, capacity):
        places.setdefault(length, []).append(tuple(row))
    table = spark.createDataFrame(
        list(places.items()), "length long, _places array<struct<first:long, end:long, each:long, "
                              "sequence:long, offset:long>>")
    placed = ranked.join(F.broadcast(table), "length").withColumn(
        "_place", F.filter("_places", lambda p: (p["first"] <= F.col("_rank")) & (F.col("_rank") < p["end"]))[0])
    within = F.col("_rank") - F.col("_place.first")
    return placed.select(
        *[pieces[c] for c in pieces.columns if c != "_bucket"],
        (F.col("_place.sequence") + F.floor(within / F.col("_place.each"))).alias("sequence_id"),
        (F.col("_place.offset") + F.pmod(within, F.col("_place.each")) * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all landed documents, tokenised by the vocabulary in TOKENIZER_DIR."""
    docs = jobs.documents(spark, data_dir)
    return pack(cut(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
