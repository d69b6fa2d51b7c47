"""A stream stopped and restarted ends with the batch result."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import oracle
from venturelens.sources.tables import read_table
from venturelens.streaming import health, incremental


def _land(df, folder, parts):
    """Write the rows as separate files landing one after another."""
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")


def test_incremental_enrichment_resumes_after_a_stop(spark, sf001, tmp_path):
    hits = read_table(spark, sf001, "search_hits").withColumn("_part", F.col("pos") % 3)
    profiles = read_table(spark, sf001, "company_profiles")
    src, root = str(tmp_path / "landing"), str(tmp_path / "store")
    _land(hits.where(F.col("_part") == 0), src, 1)
    first = incremental.run_incremental(spark, f"{src}/*", profiles, root, f"{root}/ck", 1)
    assert first.count() > 0
    for i in (1, 2):
        hits.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/part{i}")
    again = incremental.run_incremental(spark, f"{src}/*", profiles, root, f"{root}/ck", 1)
    replay = incremental.run_incremental(spark, f"{src}/*", profiles, root, f"{root}/ck", 1)
    con = oracle.duck(sf001)
    oracle.assert_matches(again, con, incremental.INCREMENTAL_ENRICH_SQL)
    oracle.assert_matches(replay, con, incremental.INCREMENTAL_ENRICH_SQL)


def test_health_totals_survive_a_restart(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "api_calls").withColumn("_part", F.col("seq") % 2)
    src, root = str(tmp_path / "calls"), str(tmp_path / "health")
    log.where(F.col("_part") == 0).drop("_part").coalesce(1).write.parquet(f"{src}/a")
    health.run_health(spark, f"{src}/*", root, f"{root}/ck", 1)
    log.where(F.col("_part") == 1).drop("_part").coalesce(1).write.parquet(f"{src}/b")
    log.where(F.col("seq") % 5 == 0).drop("_part").coalesce(1).write.parquet(f"{src}/c")
    final = health.run_health(spark, f"{src}/*", root, f"{root}/ck", 1)
    oracle.assert_matches(final, oracle.duck(sf001), health.STREAM_HEALTH_SQL)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(-20, 60), min_size=1), min_size=1))
def test_ranges_hold_exactly_the_numbers_seen(batches):
    seen, starts, ends = set(), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        seq = np.array(batch, np.int64)
        assert health.unseen(seq, starts, ends).tolist() == [n not in seen for n in batch]
        starts, ends = health.with_seen(seq, starts, ends)
        seen |= set(batch)
        assert [n for a, b in zip(starts, ends) for n in range(a, b)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()


def test_calls_without_a_seq_or_stage_count_once_a_run(spark, tmp_path):
    # Made-up calls: repeats in one file and in a later one, and nulls.
    log = "run_id string, seq long, stage string, is_final boolean, outcome string"
    rows = [("r", 1, "s", True, "200"), ("r", 1, "s", True, "200"), ("r", None, "s", True, "timeout"),
            ("r", None, "s", True, "timeout"), (None, 1, None, True, None), ("r", 2, "s", None, "200"),
            ("r", health.SPAN, "s", True, "200")]
    src, root = str(tmp_path / "calls"), str(tmp_path / "health")
    for name in ("a", "b"):
        spark.createDataFrame(rows, log).coalesce(1).write.parquet(f"{src}/{name}")
        totals = health.run_health(spark, f"{src}/*", root, f"{root}/ck", 1)
    assert {r["stage"]: (r["results"], r["successes"], r["timeouts"]) for r in totals.collect()} == {
        "s": (3, 2, 1), None: (1, 0, 0)}
