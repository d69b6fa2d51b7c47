"""Upserts by key: idempotent, limited to the parts they touch, and safe to stop."""

from __future__ import annotations

import pytest

from venturelens.sources import keyed

SCHEMA = "k string, v long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _files(state):
    return {part: set(folders) for part, folders in state.folders.items()}


def test_upsert_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "store")
    new = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], SCHEMA)
    first = _rows(keyed.upsert(spark, root, new, ["k"]))
    assert first == _rows(keyed.upsert(spark, root, new, ["k"])) == _rows(new)
    change = spark.createDataFrame([("b", 3), ("c", 4)], SCHEMA)
    assert _rows(keyed.upsert(spark, root, change, ["k"])) == [("a", 1), ("b", 3), ("c", 4), (None, 3)]
    assert _rows(keyed.read_stored(spark, root)) == [("a", 1), ("b", 3), ("c", 4), (None, 3)]


def test_one_key_rewrites_one_part(spark, tmp_path):
    root = f"file://{tmp_path}/store"
    keyed.upsert(spark, root, spark.range(500).selectExpr("string(id) k", "id v"), ["k"])
    before = _files(keyed.current(spark, root))
    stored = keyed.upsert(spark, root, spark.createDataFrame([("7", -1)], SCHEMA), ["k"])
    after = _files(keyed.current(spark, root))
    assert len(before) == keyed.FIRST_PARTS
    assert sum(before[part] != after[part] for part in before) == 1
    assert stored.count() == 500 and stored.where("k = '7'").first()["v"] == -1


def test_a_stopped_write_leaves_the_table_readable(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    keyed.upsert(spark, root, spark.createDataFrame([("a", 1)], SCHEMA), ["k"])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "write_bytes", stop)
        with pytest.raises(KeyboardInterrupt):
            keyed.upsert(spark, root, spark.createDataFrame([("a", 2)], SCHEMA), ["k"])
    assert _rows(keyed.read_stored(spark, root)) == [("a", 1)]
    assert _rows(keyed.upsert(spark, root, spark.createDataFrame([("a", 3)], SCHEMA), ["k"])) == [("a", 3)]


def test_a_table_that_grows_gets_more_parts(spark, tmp_path):
    root = str(tmp_path / "store")
    for start in (0, 400):
        rows = spark.range(start, start + 600).selectExpr("string(id) k", "id + 0 v")
        stored = keyed.upsert(spark, root, rows, ["k"], part_bytes=1500)
    assert keyed.current(spark, root).parts > keyed.FIRST_PARTS
    assert stored.count() == stored.select("k").distinct().count() == 1000


def test_an_empty_table_keeps_its_columns(spark, tmp_path):
    root = str(tmp_path / "store")
    assert keyed.read_stored(spark, root) is None
    empty = keyed.upsert(spark, root, spark.createDataFrame([], SCHEMA), ["k"])
    assert empty.columns == ["k", "v"] and empty.count() == 0
    assert keyed.upsert(spark, root, spark.createDataFrame([("a", 1)], SCHEMA), ["k"]).count() == 1
