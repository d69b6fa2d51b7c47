"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned on a sample turn each vector into balanced bits that few small
changes flip. The bits are cut into substrings, one for each table, and vectors
that share a substring meet in that table's bucket. If their codes are close in
Hamming distance too, they join one candidate group. Groups never need their
pairs: each vector then goes once to its group, where the original vectors are
compared and links are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs, text
from venturelens.operators.components import connected_components
from venturelens.sources.tables import table_path

SIMILARITY = 0.98
#: Vectors on which the rotations are learned. All vectors are indexed.
SAMPLE_ROWS = 20_000
#: Share of the pairs at the threshold that should meet in a table.
MEETING = 0.97
#: Vectors on each side of a block whose pairs one task compares.
BLOCK = 2048


class Codes(NamedTuple):
    """Rotations of centred vectors, and how their bits are cut into substrings."""

    centre: np.ndarray
    rotations: np.ndarray       # one column for each bit
    width: int
    tables: int
    far: int                    # candidates differ in fewer of the first 64 bits


def _rotation(centred: np.ndarray, seed: int, turns: int = 30) -> np.ndarray:
    """An orthogonal matrix under which the rows lie close to the corners of a cube."""
    size = centred.shape[1]
    axes = np.linalg.eigh(centred.T @ centred)[1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    placed = centred @ axes
    for _ in range(turns):
        left, _, right = np.linalg.svd(placed.T @ np.where(placed @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


def learn(sample: np.ndarray, rows: int, similarity: float = SIMILARITY, meeting: float = MEETING) -> Codes:
    """Codes for `rows` vectors like the unit vectors of the sample.

    Substrings have about log2(rows) bits, so that buckets stay small at any
    size, and there are as many tables as it takes for the stated share of pairs
    at the threshold to meet in one.
    """
    centre = sample.mean(axis=0)
    centred = sample - centre
    apart = math.sqrt(2 - 2 * similarity) / 2 / np.maximum(np.linalg.norm(centred, axis=1), 1e-9)
    flip = float(np.mean(2 * np.arcsin(np.minimum(apart, 1)) / np.pi))
    width = min(max(math.ceil(math.log2(max(rows, 2))), 8), 60)
    equal = min(max((1 - flip) ** width, 1e-3), 0.999)
    tables = math.ceil(math.log(1 - meeting) / math.log(1 - equal))
    bits = max(width * tables, 64)
    rotations = np.concatenate([_rotation(centred, seed) for seed in range(math.ceil(bits / sample.shape[1]))], axis=1)[:, :bits]
    return Codes(centre, rotations, width, tables, math.ceil(64 * flip + 4 * math.sqrt(64 * flip * (1 - flip))) + 1)


def encode(vectors: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """The first 64 bits of each vector, and its substring for each table."""
    bits = (vectors - codes.centre) @ codes.rotations > 0
    first = np.packbits(bits[:, :64], axis=1).view(np.uint64)[:, 0]
    cut = bits[:, :codes.width * codes.tables].reshape(len(vectors), codes.tables, codes.width)
    return first, cut @ (np.uint64(1) << np.arange(codes.width, dtype=np.uint64))


def _unit(column: pa.Array, size: int) -> np.ndarray:
    """The vectors with length one, in double precision and filled up with zeros to `size`."""
    lengths = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    # Scaled first, so that squares of very large or small numbers stay finite.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def group(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component in a symmetric matrix of links."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] >= 0:
            continue
        root[start], open_ = start, [start]
        while open_:
            found = np.flatnonzero(linked[open_.pop()] & (root < 0))
            root[found] = start
            open_ += found.tolist()
    return root


def _blocks(rows: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each key to blocks in which every two of its rows meet, sorted by block.

    Adds `side`, the row's stripe, and (low, high), the block's two stripes. A
    key of up to BLOCK rows is one block, and a row of a larger key goes to one
    block for each stripe.
    """
    stripes = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = rows.join(sizes, key).withColumn("side", F.pmod(F.xxhash64("node"), stripes).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), stripes - 1)))
    rows = rows.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    return rows.drop("size", "other").repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def _whole(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables of whole blocks, with the first row of each block."""
    kept: list[pa.RecordBatch] = []

    def found() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(kept).combine_chunks()
        new = np.zeros(len(table), bool)
        new[0] = True
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return table, np.flatnonzero(new)

    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        table, first = found()
        kept = table.slice(first[-1]).to_batches()
        if first[-1]:
            yield table.slice(0, first[-1]), first[:-1]
    if kept:
        yield found()


def _candidates(rows: DataFrame, far: int) -> DataFrame:
    """Links (a, b) that join all vectors of a bucket whose codes are close."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in _whole(batches, ["bucket", "low", "high"]):
            node, code = table["node"].to_numpy(), table["code"].to_numpy().view(np.uint64)
            size = np.diff(np.append(first, len(node)))
            links = []
            small = np.repeat(size <= 16, size)
            block = np.repeat(np.arange(len(first)), size)
            for lag in range(1, 16):        # the pairs of all small blocks at once
                at = np.flatnonzero(small[lag:] & (block[lag:] == block[:-lag]))
                if not len(at):
                    break
                at = at[np.bitwise_count(code[at] ^ code[at + lag]) < far]
                links.append((node[at], node[at + lag]))
            for start, rows_ in zip(first[size > 16], size[size > 16]):
                own, left = code[start:start + rows_], np.arange(rows_)
                while len(left):            # each vector leaves once a near one has reached it
                    open_, left = [left[0]], left[1:]
                    while open_ and len(left):
                        at = open_.pop()
                        near = np.bitwise_count(own[left] ^ own[at]) < far
                        links.append((np.full(near.sum(), node[start + at]), node[start + left[near]]))
                        open_ += left[near].tolist()
                        left = left[~near]
            a, b = (np.concatenate(side) for side in zip(*links)) if links else (node[:0], node[:0])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return _blocks(rows, sizes, "bucket").mapInArrow(meet, "a long, b long")


def _substrings(vectors: DataFrame, codes: Codes, size: int) -> DataFrame:
    """(bucket, node, code) of every vector in every table."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = text.mix(np.arange(codes.tables, dtype=np.uint64))
        for batch in batches:
            if len(batch):
                code, parts = encode(_unit(batch.column(2), size), codes)
                kind = batch.column(1).to_numpy().view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text.mix(text.mix(parts + table) + kind[:, None]).reshape(-1).view(np.int64)),
                     *(pa.array(np.repeat(column, codes.tables)) for column in (batch.column(0).to_numpy(), code.view(np.int64)))],
                    ["bucket", "node", "code"])

    return vectors.select("node", F.xxhash64("label", F.size("vector")), "vector").mapInArrow(
        cut, "bucket long, node long, code long")


def _compare(vectors: DataFrame, groups: DataFrame, size: int, similarity: float) -> DataFrame:
    """(node, links, root): rows linked to each vector in a block, and the first vector of its component there."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in _whole(batches, ["component", "low", "high"]):
            node, copies, side, low, high = (table[name].to_numpy() for name in ("node", "copies", "side", "low", "high"))
            links, root = np.zeros(len(node), np.int64), node.copy()
            unit = _unit(table["vector"].combine_chunks(), size)
            for start, end in zip(first, np.append(first[1:], len(node))):
                linked = unit[start:end] @ unit[start:end].T >= similarity
                np.fill_diagonal(linked, False)
                own = side[start:end]
                if low[start] != high[start]:      # pairs of one stripe have a block of their own
                    linked &= own[:, None] != own
                links[start:end] = linked @ copies[start:end]
                root[start:end] = node[start + group(linked)]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(root)], ["node", "links", "root"])

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = groups.join(vectors.select("node", "copies", "vector"), "node")
    return _blocks(members, sizes, "component").mapInArrow(compare, "node long, links long, root long")


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", similarity: float = SIMILARITY, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Vectors of equal label and length are linked if their cosine is `similarity`
    or more; n_links counts the other vectors linked to one, equal ones included.
    component_id is the smallest id that links lead to, and its vector is kept.
    Vectors with a null label, null, empty or zero vectors, and those that hold a
    null or no finite number have no links. Rows that repeat an id are vectors of
    their own; rows without an id count as links, and are kept only where no vector
    of the component has one. Other columns are ignored. Pairs are found with a
    high probability, not with certainty; a link that is found is exact.
    """
    spark = vectors.sparkSession
    jobs.prepare(spark)
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists("vector", lambda x: x != 0))
    rows = vectors.select(vectors[id_column].alias("id"), vectors[label_column].alias("label"),
                          vectors[vector_column].alias("vector"))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    distinct = jobs.keep(rows.where("node is not null").groupBy("node", "label", "vector")
                         .agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    count, size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.select("id", "node").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("id")})
    if not count:
        return _verdicts(alone, id_column)
    sample = distinct.select("node", "vector").orderBy("node").limit(sample_rows).toArrow()
    codes = learn(_unit(sample["vector"].combine_chunks(), size), count, similarity)
    groups = connected_components(_candidates(_substrings(distinct, codes, size), codes.far))
    compared = jobs.keep(_compare(distinct, groups, size, similarity), "compared-vectors")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select("node", "root"))
    members = jobs.keep(distinct.select("node", "first", "copies").join(links, "node", "left").join(components, "node", "left")
                        .withColumn("component", F.coalesce("component", "node")), "members")
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    found = members.join(least, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where("node is not null").select("id", "node").join(found, "node")
    return _verdicts(linked.unionByName(alone.where("node is null")), id_column)


def _verdicts(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_column), "n_links", "component_id",
                       F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def landed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all landed embeddings."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
