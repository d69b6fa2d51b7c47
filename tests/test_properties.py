"""Properties that hold whatever the data: repeatable draws, exact sizes,
approximate answers within their bounds, idempotent writes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from venturelens.operators import features, search
from venturelens.sources import tables


def test_random_split_is_repeatable_and_near_its_shares(spark, sf001):
    a = features.split_random(spark, sf001)
    b = features.split_random(spark, sf001, seed=42)
    shuffled = features.random_split(
        features.read_features(spark, sf001).select("row_id").repartition(7), 42)
    rows = sorted(tuple(r) for r in a.collect())
    assert rows == sorted(tuple(r) for r in b.collect())
    assert rows == sorted(tuple(r) for r in shuffled.collect())
    n = len(rows)
    for name, p in features.SPLIT_PROBABILITIES:
        k = sum(1 for _, s in rows if s == name)
        assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_folds_are_balanced_within_each_label(spark, sf001):
    folds = features.assign_folds(spark, sf001).collect()
    for label in (0, 1):
        sizes = np.bincount([r.fold for r in folds if r.success == label], minlength=5)
        assert sizes.max() - sizes.min() <= 1
    again = features.fold_assignment(
        features.cv_pool(spark, sf001).where(F.col("success").isNotNull()).repartition(5))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in folds)


def test_sample_has_exact_size_and_ignores_partitioning(spark, sf001):
    a = features.sample_rows(spark, sf001, n=100)
    b = features.seeded_sample(
        features.read_features(spark, sf001).select("row_id", "success").repartition(9), 100)
    assert a.count() == 100
    assert sorted(r.row_id for r in a.collect()) == sorted(r.row_id for r in b.collect())


def test_pages_concatenate_to_the_ranked_list(spark, sf001):
    hits = tables.read_table(spark, sf001, "search_hits")
    total = search.search_page_of(hits, 0, 10_000).count()
    pages = []
    for offset in range(0, total + 40, 40):
        pages += [(r.rank, r.company_id) for r in search.search_page_of(hits, offset, 40).collect()]
    assert [r for r, _ in pages] == list(range(1, total + 1))


def test_batches_are_written_once(spark, tmp_path):
    root = str(tmp_path / "batches")
    df = spark.createDataFrame([(1,)], "x long")
    assert tables.append_batch(spark, root, 0, df)
    assert not tables.append_batch(spark, root, 0, df)
    assert len(tables.committed_batches(spark, root)) == 1


@pytest.mark.parametrize("rank", [0, 1, 57, 199])
def test_value_at_rank_matches_sorting(spark, rank):
    from venturelens.operators.ordered import value_at_rank
    values = [int(v) for v in np.random.default_rng(3).integers(-10**12, 10**12, 200)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert value_at_rank(df, "v", rank) == sorted(values)[rank]
