"""What happened to a company over time: changed profile fields and waits between funding rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from venturelens.session import use_utc
from venturelens.sources.tables import read_table

RECORD = ["company_id", "shard_seq", "pos"]


def _as_text(value: Column, kind: T.DataType) -> Column:
    """The value as text, alike for equal values."""
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(value)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)              # there is a negative zero, which equals zero
    return value.cast("string")


def profile_changes(profiles: DataFrame) -> DataFrame:
    """One row per profile record and field that differs from the company's record before it.

    Records are in the order of shard_seq, then pos. A null differs from any
    value, but not from a null. Exact repeats of a record show no change. The
    records of a company stream through one task, which holds two at a time.
    """
    fields = [f for f in profiles.schema.fields if f.name not in RECORD]
    in_order = Window.partitionBy("company_id").orderBy("shard_seq", "pos")
    record = F.struct(*(f.name for f in fields))
    pairs = profiles.where("company_id is not null").select(
        *RECORD, record.alias("new"), F.lag(record).over(in_order).alias("old")).where("old is not null")
    compared = F.array(*(F.struct(
        F.lit(f.name).alias("field"), _as_text(F.col("old")[f.name], f.dataType).alias("old_value"),
        _as_text(F.col("new")[f.name], f.dataType).alias("new_value"),
        F.col("old")[f.name].eqNullSafe(F.col("new")[f.name]).alias("same")) for f in fields))
    return pairs.select(*RECORD, F.inline(F.filter(compared, lambda c: ~c["same"]))).drop("same")


def company_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between the landed profiles of each company, such as new funding or a shutdown."""
    use_utc(spark)
    return profile_changes(read_table(spark, data_dir, "company_profiles"))


def round_waits(rounds: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the days from a round at each stage to the company's next one.

    Each round starts a wait, which the next later day with a round of any stage
    ends. Waits without one are open on the day of the last fetch and count as at
    risk until then. Rounds are added up per company, day and stage first, and
    the estimate needs one row per stage and length.
    """
    last = rounds.agg(F.to_date(F.max("fetched_at")).alias("last"))
    stage = F.lower(F.regexp_replace("stage", r"(?U)^\s+|\s+$", ""))
    started = (rounds.where("announced is not null").distinct().crossJoin(F.broadcast(last))
               .withColumns({"day": F.to_date("announced"), "stage": stage}).where("day <= last")
               .groupBy("company_id", "day", "stage", "last").agg(F.count("*").alias("n")))
    later = (Window.partitionBy("company_id").orderBy(F.unix_date("day").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    waits = started.withColumn("next", F.min("day").over(later)).where("stage != ''")
    lengths = waits.groupBy("stage", F.date_diff(F.coalesce("next", "last"), "day").alias("days")).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("next").isNotNull(), F.col("n"))), F.lit(0)).alias("raised"))
    by_length = Window.partitionBy("stage")
    at_risk = F.sum("n").over(by_length.orderBy(F.desc("days")))
    return lengths.withColumn("at_risk", at_risk).where("raised > 0").select(
        "stage", "days", "at_risk", "raised",
        F.product(1 - F.col("raised") / F.col("at_risk")).over(by_length.orderBy("days")).alias("share_waiting"))


def time_to_next_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the landed companies at each funding stage wait for their next round."""
    use_utc(spark)
    return round_waits(read_table(spark, data_dir, "funding_rounds"))


# Reference SQL (DuckDB) stating what the job above returns.

TIME_TO_NEXT_ROUND_SQL = r"""
WITH l AS (SELECT CAST(max(fetched_at) AT TIME ZONE 'UTC' AS DATE) AS last FROM funding_rounds),
r AS (SELECT company_id, CAST(announced AT TIME ZONE 'UTC' AS DATE) AS day, last,
             lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS stage
      FROM (SELECT DISTINCT * FROM funding_rounds), l
      WHERE CAST(announced AT TIME ZONE 'UTC' AS DATE) <= last),
d AS (SELECT company_id, day, lead(day) OVER (PARTITION BY company_id ORDER BY day) AS next
      FROM (SELECT DISTINCT company_id, day FROM r)),
w AS (SELECT stage, date_diff('day', day, coalesce(next, last)) AS days, next IS NOT NULL AS ended
      FROM r JOIN d USING (company_id, day) WHERE stage <> ''),
k AS (SELECT stage, days, count(*) AS raised,
             (SELECT count(*) FROM w o WHERE o.stage = w.stage AND o.days >= w.days) AS at_risk
      FROM w WHERE ended GROUP BY stage, days)
SELECT stage, CAST(days AS INTEGER) AS days, at_risk, raised,
       product(1 - raised / at_risk) OVER (PARTITION BY stage ORDER BY days) AS share_waiting
FROM k
"""
