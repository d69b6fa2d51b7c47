"""Mix sources to target weights by copying or dropping whole documents.

Every document of a source should be taken the same, usually fractional,
number of times. Dependent rounding makes the counts whole: two documents
with fractional counts trade mass, at random but with unchanged expectation
and unchanged total size, until one of them is whole. Each task rounds its
own documents and is left with one fraction; the fractions meet in a tree of
further rounds until each source has none. A source's taken size is then
within one document of its target.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
GROUP_ROWS = 2_000
FAN_IN = 64


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def set_targets(sizes: list[float], weights: list[float], total: float,
                most: float = MAX_COPIES) -> list[float]:
    """Share `total` by weight; none gets more than `most` times its size.

    What a full source can't take is shared among the others by weight, until
    none is above its limit. If all are full, the rest of the total is left.
    """
    target = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    while free:
        unit = total / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most * sizes[i]]
        for i in full or free:
            target[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        total -= sum(target[i] for i in full)
        free = [i for i in free if i not in full]
    return target


def round_group(size: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Make all fractional counts but one whole, by pairing them in turn.

    Keeps sum(size * part) and the expectation of each part.
    """
    draws = rng.random(len(part)).tolist()
    sizes, parts = size.tolist(), part.tolist()
    held = -1
    for i, draw in enumerate(draws):
        if not 0 < parts[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        ratio, p, q = sizes[held] / sizes[i], parts[held], parts[i]
        up = min(ratio * (1 - p), q)      # what i can give to held
        down = min(ratio * p, 1 - q)      # what held can give to i
        if draw * (up + down) < down:
            p, q = (1.0, q - up) if ratio * (1 - p) <= q else (p + up / ratio, 0.0)
        else:
            p, q = (0.0, q + down) if ratio * p <= 1 - q else (p - down / ratio, 1.0)
        parts[held], parts[i] = p, q
        if not 0 < p < 1:
            held = i if 0 < q < 1 else -1
    return np.array(parts)


def _settle(rows: DataFrame, last: bool) -> DataFrame:
    """Round each (source, group); the last round also draws what is left over."""
    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        # The fraction that is left belongs to one of the last rows, so the smallest come last.
        pdf = pdf.sort_values(["size", "draw", "id"], ascending=[False, True, True]).reset_index(drop=True)
        rng = np.random.default_rng(np.frombuffer(hashlib.sha256(
            f"{pdf['source'].iloc[0]!r} {pdf['group'].iloc[0]} {len(pdf)}".encode()).digest(), np.uint32))
        part = round_group(pdf["size"].to_numpy(), pdf["part"].to_numpy(), rng)
        if last:
            part = np.where((part > 0) & (part < 1), rng.random(len(part)) < part, part)
        return pdf.assign(part=part)

    return rows.groupBy("source", "group").applyInPandas(decide, rows.schema)


def mix(docs: DataFrame, weights: Sequence[float] | Mapping[str | None, float] = WEIGHTS,
        share: float = SHARE, most: float = MAX_COPIES, id_column: str = "doc_id") -> DataFrame:
    """How often to take each document: id, size, source_size, target, copies, row_key.

    The sources share `share` times the words of all documents by weight, each
    at most `most` times its own. `weights` names a weight for each source, or
    lists weights that are dealt in turn to the sources in code-point order,
    null last. Sources are few enough to be named, so their totals pass through
    the driver. Null is a source like any other. An empty document has size 0
    and no effect on a target. Rows that repeat an id, or have none, are drawn
    apart. The choice depends on the rows alone, not on their order or place.
    """
    spark = docs.sparkSession
    jobs.prepare(spark)
    rows = jobs.keep(docs.select(
        docs[id_column].alias("id"), docs["source"].cast("string").alias("source"),
        word_count(docs["text"]).alias("size"), F.xxhash64(docs[id_column]).alias("draw"),
        _row_key(docs, id_column).alias("row_key")), "sizes")
    totals = sorted((r["source"] is None, r["source"] or "", r["size"], r["rows"])
                    for r in rows.groupBy("source").agg(
                        F.sum("size").alias("size"), F.count("*").alias("rows")).collect())
    names = [None if null else name for null, name, *_ in totals]
    sizes = [size for _, _, size, _ in totals]
    own = [weights[name] if isinstance(weights, Mapping) else weights[i % len(weights)]
           for i, name in enumerate(names)]
    targets = set_targets(sizes, own, share * sum(sizes), most)
    groups = [-(-count // GROUP_ROWS) for *_, count in totals]
    plan = spark.createDataFrame(
        [(name, size, float(target), target / size if size else 0.0, group)
         for name, size, target, group in zip(names, sizes, targets, groups)],
        "name string, source_size long, target double, rate double, groups long")
    rows = (rows.join(plan, rows["source"].eqNullSafe(plan["name"])).drop("name")
            .withColumn("whole", F.floor("rate").cast("int"))
            .withColumn("part", F.when(F.col("size") > 0, F.col("rate") - F.col("whole")).otherwise(0.0))
            .withColumn("group", F.pmod("draw", "groups")).drop("rate", "groups"))

    fraction = (F.col("part") > 0) & (F.col("part") < 1)
    decided, left, most_groups = rows.where(~fraction), rows.where(fraction), max(groups, default=1)
    while True:
        done = jobs.keep(_settle(left, most_groups == 1), "copies")
        decided = decided.unionByName(done.where(~fraction))
        if most_groups == 1:
            break
        left = done.where(fraction).withColumn("group", F.floor(F.col("group") / FAN_IN))
        most_groups = -(-most_groups // FAN_IN)
    return decided.select(F.col("id").alias(id_column), "size", "source_size", "target",
                          (F.col("whole") + F.col("part")).cast("int").alias("copies"), "row_key")


def _row_key(docs: DataFrame, id_column: str) -> Column:
    return F.xxhash64(docs[id_column], docs["source"], docs["text"])


def take(docs: DataFrame, copies: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents, each as often as `copies` says.

    Rows that repeat an id, a source and a text are all taken as often as the one taken most."""
    often = copies.groupBy("row_key").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (docs.join(often, _row_key(docs, id_column) == often["row_key"])
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all landed documents: the words that the mix takes of each."""
    return mix(jobs.documents(spark, data_dir)).withColumn(
        "taken", F.col("size") * F.col("copies"))
