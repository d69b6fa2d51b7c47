"""Ordered sums and rank selection without a single-partition window.

A window ordered over a whole table runs in one task. These helpers get the
same exact answers in parallel:

- ``running_counts`` adds cumulative counts over a sorted key by a two-level
  prefix sum: rows are cut into value-range buckets from approximate
  quantiles, counts are summed per bucket, the small table of bucket
  offsets is broadcast back, and each bucket does its own running sum.
- ``value_at_rank`` finds the row at a given position of a long-valued
  order by repeatedly counting rows in ranges (a radix select); only
  per-range counts reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_GROUP = "_grp"
_LOWEST = -(1 << 62)


def _group_cols(df: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def span_bucket(key: str, span: int = 500_000) -> Column:
    """Buckets of ``span`` consecutive key values: for a key unique within
    its group, no bucket holds more than ``span`` rows."""
    return F.floor(F.col(key) / F.lit(span))


def bucket_count(n_rows: int, rows_per_bucket: int = 500_000,
                 least: int = 16, most: int = 1024) -> int:
    """Buckets for a prefix sum over n_rows, so each bucket fits one task."""
    return int(min(most, max(least, -(-n_rows // rows_per_bucket))))


def running_counts(hist: DataFrame, groups: list[str], key: str,
                   counts: list[str], descending: bool = True,
                   n_buckets: int | None = None, tiebreak: list[str] | None = None,
                   bucket: Column | None = None) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of each count column in
    (key, *tiebreak) order) and ``total_<c>`` (the group total).

    Rows are cut into buckets by the key: by approximate quantiles of the
    key per group, or by the given ``bucket`` expression when the caller
    knows an even split (it must not decrease as the key grows). Without
    either, the bucket count follows the number of rows.
    """
    df, gcols = _group_cols(hist, groups)
    ties = list(tiebreak or [])
    if bucket is not None:
        # A NULL key sorts first ascending and last descending: its bucket
        # goes below every other.
        df = df.withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(_LOWEST)))
    else:
        if n_buckets is None:
            n_buckets = bucket_count(df.count())
        fractions = [i / n_buckets for i in range(1, n_buckets)]
        bounds = (df.groupBy(*gcols)
                  .agg(F.percentile_approx(key, fractions, 10000).alias("_bounds")))
        df = (df.join(F.broadcast(bounds), gcols)
              .withColumn("_bucket",
                          F.size(F.filter("_bounds", lambda b: b < F.col(key))).cast("long"))
              .drop("_bounds"))
    if descending:
        df = df.withColumn("_bucket", -F.col("_bucket"))
        order = [F.col(c).desc() for c in [key] + ties]
    else:
        order = [F.col(c).asc() for c in [key] + ties]
    per_bucket = df.groupBy(*gcols, "_bucket").agg(
        *[F.sum(c).alias(f"_b_{c}") for c in counts])
    w_prior = (Window.partitionBy(*gcols).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    w_all = Window.partitionBy(*gcols)
    offsets = per_bucket.select(
        *gcols, "_bucket",
        *[F.coalesce(F.sum(f"_b_{c}").over(w_prior), F.lit(0)).alias(f"_off_{c}")
          for c in counts],
        *[F.sum(f"_b_{c}").over(w_all).alias(f"total_{c}") for c in counts])
    w_in = (Window.partitionBy(*gcols, "_bucket").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0))
    out = df.select(
        "*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in counts])
    out = out.join(offsets if groups else F.broadcast(offsets), gcols + ["_bucket"])
    for c in counts:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    drop = ["_bucket"] + [f"_in_{c}" for c in counts] + [f"_off_{c}" for c in counts]
    if not groups:
        drop.append(_GROUP)
    return out.drop(*drop)


def value_at_rank(df: DataFrame, col: str, rank: int,
                  fanout: int = 1024) -> int | None:
    """The value at 0-based position ``rank`` of ``col`` (a long) sorted
    ascending, counting repeats; None when rank is out of range.

    Each pass counts rows in ``fanout`` equal sub-ranges of the current
    range and keeps the one holding the rank, so a 64-bit range needs at
    most seven passes whatever the size of the data.
    """
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                   F.count(col).alias("n")).first()
    if stats is None or stats["n"] == 0 or rank < 0 or rank >= stats["n"]:
        return None
    lo, hi, target = int(stats["lo"]), int(stats["hi"]), rank
    while True:
        width = hi - lo + 1
        if width == 1:
            return lo
        step = -(-width // fanout)
        part = df.where((F.col(col) >= lo) & (F.col(col) <= hi))
        sub = (part.groupBy(F.expr(f"(`{col}` - {lo}) div {step}").alias("b"))
               .agg(F.count(F.lit(1)).alias("n")).orderBy("b").collect())
        for row in sub:
            if target < row["n"]:
                lo = lo + int(row["b"]) * step
                hi = min(hi, lo + step - 1)
                break
            target -= row["n"]
        else:
            return None
