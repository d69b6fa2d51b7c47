"""Edge cases of the operators on small hand-built inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from venturelens import schemas
from venturelens.functions.periods import time_period_code
from venturelens.operators import enrich, evaluation, features, search

UTC = dt.timezone.utc


def _hits(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_HITS)


def test_duplicate_audit_orders_by_landing_and_skips_blank_names(spark):
    rows = [("a", "X", None, None, None, 2, 0), ("b", "X", None, None, None, 2, 1),
            ("a", "X", None, None, None, 10, 0), ("c", None, None, None, None, 10, 1),
            ("d", None, None, None, None, 10, 2), ("e", "", None, None, None, 10, 3),
            ("f", "", None, None, None, 10, 4)]
    found = search.duplicate_findings(_hits(spark, rows)).collect()
    got = sorted((r.shard_seq, r.pos, r.dup_type) for r in found)
    assert got == [(2, 1, "name_duplicate"), (10, 0, "id_duplicate"),
                   (10, 0, "name_duplicate")]


def test_id_counts_count_missing_ids_as_removed(spark):
    rows = [("a", "n", None, None, None, 1, 0), ("a", "n", None, None, None, 1, 1),
            ("b", "n", None, None, None, 1, 2), (None, "n", None, None, None, 1, 3)]
    r = search.id_counts(_hits(spark, rows)).first()
    assert (r.total_records, r.unique_ids, r.removed) == (4, 2, 2)


def test_cohort_bounds_are_inclusive_to_the_millisecond(spark):
    link = [{"personID": "p"}]
    rows = [("a", "A", "United States", dt.datetime(2011, 12, 31, 23, 59, 59, 998000, UTC),
             link, 1, 0),
            ("b", "B", "United States", dt.datetime(2011, 12, 31, 23, 59, 59, 999000, UTC),
             link, 1, 1),
            ("c", "C", "United States", dt.datetime(2023, 1, 1, tzinfo=UTC), link, 1, 2),
            ("d", "D", "USA", dt.datetime(2015, 1, 1, tzinfo=UTC), link, 1, 3),
            ("e", "E", "United States", dt.datetime(2015, 1, 1, tzinfo=UTC),
             [{"personID": None}], 1, 4),
            ("f", "F", "United States", dt.datetime(2015, 1, 1, tzinfo=UTC),
             [{"personID": ""}], 1, 5)]
    ids = sorted(r.company_id for r in search.cohort_snapshot(_hits(spark, rows)).collect())
    assert ids == ["b", "f"]


def test_founder_coverage_and_first_seen_people(spark):
    rows = [("c1", 1, 0, [{"id": "p1", "name": None, "title": None},
                          {"id": "p2", "name": None, "title": None}]),
            ("c2", 1, 1, [{"id": "p2", "name": None, "title": None}]),
            ("c3", 1, 2, []), ("c4", 1, 3, None)]
    lists = spark.createDataFrame(rows, schemas.FOUNDER_LISTS)
    cov = enrich.coverage_of(lists).first()
    assert (cov.total_companies, cov.with_founders, cov.without_founders,
            cov.total_founders) == (4, 2, 2, 3)
    assert cov.avg_founders == pytest.approx(1.5)
    people = {r.person_id: (r.first_company_id, r.n_companies)
              for r in enrich.distinct_persons(lists).collect()}
    assert people == {"p1": ("c1", 1), "p2": ("c1", 2)}


def test_latest_record_wins_whole(spark):
    base = {n: None for n, _ in schemas.PROFILE_FIELDS}
    old = dict(base, name="x1", region="y1")
    new = dict(base, name="x2")
    rows = [dict(company_id="a", shard_seq=2, pos=0, **old),
            dict(company_id="a", shard_seq=10, pos=0, **new)]
    df = spark.createDataFrame(rows, schemas.COMPANY_PROFILES)
    r = enrich.merge_latest(df).first()
    assert (r.name, r.region, r.shard_seq) == ("x2", None, 10)


def test_cleaning_drops_empty_columns_then_incomplete_rows(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, None, float("nan"))],
                               "a long, b double, c double")
    out = features.drop_incomplete_rows(features.drop_empty_columns(df))
    assert out.columns == ["a", "c"]
    assert [r.a for r in out.collect()] == [1]


def test_select_features_drops_ungrouped_and_target():
    cols = ["founderCount", "velocity", "headcount", "success"]
    assert features.select_features_of(cols) == ["founderCount", "velocity"]


def test_tree_split_puts_2020_in_two_splits(spark):
    df = spark.createDataFrame([(1, 2020, 1)], "row_id long, founded_year long, success long")
    assert sorted(r.split for r in features.year_splits(df).collect()) == ["test", "val"]


def test_unknown_year_is_mid_period(spark):
    df = spark.createDataFrame([(2030,), (None,), (2013,)], "y long")
    assert [r.c for r in df.select(time_period_code("y").alias("c")).collect()] == [1, 1, 0]


def test_standardize_uses_population_deviation(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double")
    scaler = features.fit_scaler(train, ["v"]).first()
    assert (4.0 - scaler.mean) / scaler.scale == pytest.approx(2.449490, abs=1e-6)


def test_balanced_class_weights(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "success long")
    w = {r.success: r.weight for r in features.balanced_weights(df).collect()}
    assert w[1] == pytest.approx(2.0) and w[0] == pytest.approx(0.666667, abs=1e-6)


PAIRS = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.5), (0, 0.1)]


@pytest.fixture
def six_pairs(spark):
    return spark.createDataFrame([(i, lab, s) for i, (lab, s) in enumerate(PAIRS)],
                                 "row_id long, label int, score double")


def test_threshold_metrics_on_six_pairs(six_pairs):
    r = evaluation.binary_metrics_of(six_pairs).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 1, 2)
    for m in (r.accuracy, r.precision, r.recall, r.f1):
        assert m == pytest.approx(2 / 3)
    cells = {(c.actual, c.predicted): c.n
             for c in evaluation.confusion_matrix_of(six_pairs).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_auc_counts_ties_half(six_pairs):
    assert evaluation.roc_auc_of(six_pairs).first().auc == pytest.approx(7 / 9)


@pytest.mark.parametrize("bounds", [[], [0.5], [0.1, 0.8], [-1.0, 0.45, 0.5, 0.85, 2.0]])
def test_auc_is_exact_whatever_the_cut_points(spark, six_pairs, bounds):
    grouped = six_pairs.withColumn("g", F.lit(1)).unionByName(
        six_pairs.withColumn("g", F.lit(2)).withColumn("score", 1.0 - F.col("score")))
    got = {r.g: r.auc for r in evaluation.roc_auc_of(grouped, ["g"], bounds=bounds).collect()}
    assert got[1] == pytest.approx(7 / 9)
    assert got[2] == pytest.approx(1 - 7 / 9)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.4)], "row_id long, label int, score double")
    assert evaluation.roc_auc_of(df).first().auc is None


def test_pr_curve_and_best_threshold(six_pairs):
    curve = evaluation.pr_curve_of(six_pairs).collect()
    assert len(curve) == 5
    assert curve[0].mean_precision == pytest.approx(0.753333, abs=1e-6)
    best = evaluation.best_threshold_of(six_pairs).first()
    assert best.threshold == pytest.approx(0.5) and best.f1 == pytest.approx(0.75, abs=1e-6)


def test_curves_do_not_change_with_many_buckets(six_pairs):
    from venturelens.operators.ordered import running_counts
    hist = six_pairs.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"))
    a = sorted(tuple(r) for r in running_counts(hist, [], "score", ["pos"], n_buckets=2)
               .select("score", "cum_pos").collect())
    b = sorted(tuple(r) for r in running_counts(hist, [], "score", ["pos"], n_buckets=64)
               .select("score", "cum_pos").collect())
    assert a == b == [(0.1, 3), (0.5, 3), (0.8, 2), (0.9, 1)]


@pytest.mark.parametrize("descending", [False, True])
def test_running_counts_agree_with_given_buckets_and_null_keys(spark, descending):
    from venturelens.operators.ordered import running_counts, span_bucket
    keys = [None, 1, 2, 3, 7, 8, 20, 21, 22, 40]
    rows = [("a", k, 1) for k in keys] + [("b", k, 2) for k in keys[:4]]
    df = spark.createDataFrame(rows, "g string, k long, n long")

    def counts(frame):
        return sorted(((r.g, -1 if r.k is None else r.k), (r.cum_n, r.total_n))
                      for r in frame.collect())

    by_quantile = counts(running_counts(df, ["g"], "k", ["n"], descending=descending,
                                        n_buckets=3))
    by_span = counts(running_counts(df, ["g"], "k", ["n"], descending=descending,
                                    bucket=span_bucket("k", span=5)))
    assert by_quantile == by_span
    # NULL keys come first ascending and last descending.
    for (g, k), (cum, total) in by_span:
        own = [(-1 if kk is None else kk, n) for gg, kk, n in rows if gg == g]
        if descending:
            upto = [n for kk, n in own if k == -1 or (kk != -1 and kk >= k)]
        else:
            upto = [n for kk, n in own if kk <= k]
        assert cum == sum(upto)
        assert total == sum(n for _, n in own)


def _calls(spark, rows):
    return spark.createDataFrame(rows, schemas.API_CALLS)


def _call(seq, t, outcome="200", final=True, run="r"):
    return (run, seq, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=t),
            "company", "0", f"c{seq}", 1, final, outcome, 0.1, 1, None)


def test_round_half_away_matches_binary_value(spark):
    from venturelens.functions.columns import round_half_away
    df = spark.createDataFrame([(0.285,), (0.125,), (1.005,), (-0.125,)], "x double")
    got = [r.y for r in df.select(round_half_away("x", 2).alias("y")).collect()]
    assert got == [0.28, 0.13, 1.0, -0.13]
    assert not any(math.isnan(v) for v in got)
