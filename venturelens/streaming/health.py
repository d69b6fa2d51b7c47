"""Running health of the collection as calls arrive.

The call log is read as a file stream. A call logged twice counts once, however
late the repeat comes. The calls seen so far are kept as ranges of `seq`, so the
state grows with the gaps in the log and not with the log. Final results are
counted per stage, and every micro-batch stores the complete totals under its
batch id. The abort flag follows the error budget: at least 100 results with
more than 20% failures, or more than 10% timeouts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from venturelens import schemas
from venturelens.operators.calls import ERROR_BUDGET, ERROR_MIN_RESULTS, OK, TIMEOUT_BUDGET
from venturelens.session import ship_package, use_utc
from venturelens.sources.tables import (append_batch, committed_batches, store_dir,
                                        stream_path)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Calls of one run that share a state; a long run is spread over many.
SPAN = 1 << 18
COUNTS = ["results", "successes", "timeouts"]
TOTALS = "stage string, results bigint, successes bigint, timeouts bigint"


def unseen(seq: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which numbers lie in none of the sorted ranges from a start to before its end."""
    at = np.searchsorted(starts, seq, "right") - 1
    return (at < 0) | (seq >= np.append(ends, 0)[at])


def with_seen(seq: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with more numbers in them; ranges that touch become one."""
    starts, ends = np.append(starts, seq), np.append(ends, seq + 1)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[first], reach[np.append(first[1:], len(starts)) - 1]


def _count_new(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count the final results among the calls of one span that were not seen before."""
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for calls in parts:
        calls = calls.assign(seq=calls["seq"].fillna(0).astype(np.int64)).drop_duplicates("seq")
        calls = calls[unseen(calls["seq"].to_numpy(), starts, ends)]
        if len(calls):
            starts, ends = with_seen(calls["seq"].to_numpy(), starts, ends)
        final = calls[calls["is_final"].eq(True)]
        yield (pd.DataFrame({"stage": final["stage"], "results": 1, "successes": final["outcome"].eq(OK).astype(int),
                             "timeouts": final["outcome"].eq("timeout").astype(int)})
               .groupby("stage", dropna=False, as_index=False)[COUNTS].sum())
    state.update((starts.tolist(), ends.tolist()))


def new_results(calls: DataFrame) -> DataFrame:
    """Counts by stage of the calls that each micro-batch of a stream adds.

    A call is known by its run and seq. Those of a run without a seq count as one.
    """
    return (calls.select("run_id", F.expr(f"seq div {SPAN}").alias("span"), "seq", "stage", "outcome", "is_final")
            .groupBy("run_id", "span")
            .applyInPandasWithState(_count_new, TOTALS, "starts array<bigint>, ends array<bigint>",
                                    "append", GroupStateTimeout.NoTimeout))


def with_breach(totals: DataFrame) -> DataFrame:
    failures = F.col("results") - F.col("successes")
    er = failures / F.col("results")
    tr = F.col("timeouts") / F.col("results")
    return totals.select(
        "stage", "results", "successes", failures.alias("failures"), "timeouts",
        er.alias("error_rate"), tr.alias("timeout_rate"),
        (((F.col("results") >= ERROR_MIN_RESULTS) & (er > ERROR_BUDGET))
         | (tr > TIMEOUT_BUDGET)).alias("breach"))


def _stored_totals(spark: SparkSession, root: str) -> DataFrame:
    paths = committed_batches(spark, root)
    return spark.read.schema(TOTALS).parquet(paths[-1]) if paths else spark.createDataFrame([], TOTALS)


def run_health(spark: SparkSession, source: str, root: str, checkpoint: str,
               max_files: int | None = None) -> DataFrame:
    """Drain the stream of calls and return the totals of all calls so far."""
    ship_package(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(schemas.API_CALLS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        totals = _stored_totals(spark, f"{root}/totals").unionByName(batch)
        append_batch(spark, f"{root}/totals", batch_id,
                     totals.groupBy("stage").agg(*(F.sum(c).alias(c) for c in COUNTS)))

    query = (new_results(reader.parquet(source)).writeStream.outputMode("append")
             .foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return with_breach(_stored_totals(spark, f"{root}/totals"))


def stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = f"{store_dir(spark, data_dir)}/health"
    return run_health(spark, stream_path(spark, data_dir, "api_calls"), root, f"{root}/checkpoint")


STREAM_HEALTH_SQL = """
WITH c AS (SELECT * FROM api_calls QUALIFY row_number() OVER (PARTITION BY run_id, seq) = 1),
t AS (SELECT stage, count(*) AS results, count(*) FILTER (WHERE outcome = '200') AS successes,
             count(*) FILTER (WHERE outcome = 'timeout') AS timeouts
      FROM c WHERE is_final GROUP BY stage)
SELECT stage, results, successes, results - successes AS failures, timeouts,
       (results - successes)::DOUBLE / results AS error_rate,
       timeouts::DOUBLE / results AS timeout_rate,
       (results >= 100 AND (results - successes)::DOUBLE / results > 0.2)
         OR timeouts::DOUBLE / results > 0.1 AS breach
FROM t
"""
