"""Changed profiles, waits between rounds, companies with several ids, and shifted features."""

from __future__ import annotations

import itertools
from datetime import datetime

import numpy as np
import pytest

import oracle
from venturelens.operators import drift, features, history, identities
from venturelens.sources.tables import read_table


def test_changes_chain_from_record_to_record(spark):
    # Made-up profiles: nulls, NaN, lists in another order, an exact repeat and two companies.
    schema = "company_id string, shard_seq long, pos long, name string, worth double, tags array<string>, shut boolean"
    nan = float("nan")
    rows = [("a", 1, 9, "A", nan, ["x", "y"], None), ("a", 2, 0, "A", nan, ["y", "x"], None),
            ("a", 2, 0, "A", nan, ["y", "x"], None), ("a", 2, 1, "a", 0.0, None, True),
            ("a", 3, 0, "a", -0.0, None, True), ("b", 1, 0, "B", 1.0, [], False), (None, 1, 1, "C", 1.0, [], False),
            (None, 1, 2, "D", 1.0, [], False)]
    found = {(r.company_id, r.shard_seq, r.pos, r.field): (r.old_value, r.new_value)
             for r in history.profile_changes(spark.createDataFrame(rows, schema)).collect()}
    assert found == {("a", 2, 0, "tags"): ('["x","y"]', '["y","x"]'), ("a", 2, 1, "name"): ("A", "a"),
                     ("a", 2, 1, "worth"): ("NaN", "0.0"), ("a", 2, 1, "tags"): ('["y","x"]', None),
                     ("a", 2, 1, "shut"): (None, "true")}


def test_landed_changes_have_one_row_a_field(spark, odd_dir):
    changes = history.company_change_history(spark, odd_dir)
    assert changes.count() == changes.select("company_id", "shard_seq", "pos", "field").distinct().count() > 0


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_waits_match_the_reference_sql(spark, data_root, table):
    path = f"{data_root}/{table}"
    oracle.assert_matches(history.time_to_next_round(spark, path), oracle.duck(path), history.TIME_TO_NEXT_ROUND_SQL)


def test_open_waits_count_until_the_last_fetch(spark):
    day = lambda d: datetime(2020, 1, d, 12)
    rows = [("a", day(1), " Seed "), ("a", day(4), None), ("b", day(1), "seed"), ("c", day(9), "seed"), ("c", day(30), "a")]
    frame = spark.createDataFrame([(*r, day(11)) for r in rows],
                                  "company_id string, announced timestamp, stage string, fetched_at timestamp")
    assert [tuple(r) for r in history.round_waits(frame).collect()] == [("seed", 3, 2, 1, 0.5)]


def _entities(rows):
    """All pairs of ids, joined until nothing changes."""
    ids = sorted({r[0] for r in rows if r[0]})
    names = {i: {identities.plain_name(r[1]) for r in rows if r[0] == i and r[1]} - {""} for i in ids}
    people = {i: {p for r in rows if r[0] == i for (p,) in r[2] or [] if p} for i in ids}
    entity = {i: i for i in ids}
    for _ in ids:
        for a, b in itertools.combinations(ids, 2):
            if names[a] & names[b] and people[a] & people[b]:
                entity[a] = entity[b] = min(entity[a], entity[b])
    return {(i, e, list(entity.values()).count(e)) for i, e in entity.items()}


def test_ids_of_one_company_match_all_pairs(spark):
    # Made-up hits: few names and founders, so that chains and near misses occur.
    rng = np.random.default_rng(5)
    spellings = ["Café Ünal", "café unal", "CAFEUNAL", "Bolt", "b o l t", "Zinc", "Iron", "Lead", " ", None]
    rows = [(f"c{rng.integers(40):02}", spellings[rng.integers(10)],
             [(f"p{rng.integers(25)}",) for _ in range(rng.integers(3))] + [("",), (None,)]) for _ in range(90)]
    rows += [(None, "Bolt", [("p1",)]), ("", "Bolt", [("p1",)]), ("z", "Bolt", None)]
    frame = spark.createDataFrame(rows, "company_id string, name string, companyFoundingLinks array<struct<personID: string>>")
    expected = _entities(rows)
    assert {tuple(r) for r in identities.same_companies(frame).collect()} == expected
    assert max(n for _, _, n in expected) > 2


def _distance(a, b):
    if not len(a) or not len(b):
        return None
    return max(abs(np.mean(a <= v) - np.mean(b <= v)) for v in np.union1d(a, b))


def test_drift_matches_a_direct_count(spark, sf0001):
    rows = read_table(spark, sf0001, "company_features")
    names = features.feature_groups_of(rows.columns)["all"]
    table = features.year_splits(rows, "network").select("split", *names).toPandas()
    parts = {s: table[table["split"] == s] for s in ("train", "val", "test")}
    found = drift.feature_drift(spark, sf0001).collect()
    assert len(found) == 2 * len(names)
    for r in found:
        before, later = (parts[s][r["feature"]].astype(float) for s in ("train", r["split"]))
        assert r["ks"] == pytest.approx(_distance(before.dropna().to_numpy(), later.dropna().to_numpy()), abs=1e-12)
        assert (r["missing_train"], r["missing_split"]) == pytest.approx((before.isna().mean(), later.isna().mean()))


def test_drift_of_missing_splits_is_null(spark):
    nan = float("nan")
    frame = spark.createDataFrame([("train", 1.0, nan), ("train", None, nan), ("val", 2.0, 1.0)], "split string, x double, y double")
    found = {(r[0], r[1]): tuple(r)[2:] for r in drift.value_drift(frame, ["x", "y"]).collect()}
    assert found == {("x", "val"): (1.0, 0.5, 0.0), ("x", "test"): (None, 0.5, None),
                     ("y", "val"): (None, 1.0, 0.0), ("y", "test"): (None, 1.0, None)}
    assert drift.value_drift(frame.limit(0), ["x"]).count() == 2
