"""Stored tables that are upserted by key, rewriting only the parts they touch.

A table is dealt into parts by a hash of its key. An upsert writes the new
records and what is left of the parts they fall into, then a manifest that
names the folders of every part; all other parts keep their files. Readers take
the newest manifest, so a write that stops halfway leaves the table as it was.
Parts are dealt anew, into more of them, when they outgrow PART_BYTES. One
writer per table at a time; folders that no manifest names any more are left to
the owner of the store.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venturelens.files import list_dir, read_text, size_of, write_bytes

FIRST_PARTS = 8
PART_BYTES = 1 << 30
_MANIFEST = re.compile(r"^manifest-(\d+)\.json$")
_PART = "_key_part"


@dataclass
class Manifest:
    """One state of a table: its schema and, for each part, its folders with their bytes."""

    number: int
    schema: dict
    parts: int
    folders: dict[str, dict[str, int]]

    @property
    def size(self) -> int:
        return sum(sum(folders.values()) for folders in self.folders.values())


def current(spark: SparkSession, root: str) -> Manifest | None:
    """The newest state of the table at root, if it has one."""
    found = [(int(m.group(1)), path) for name, path in list_dir(spark, root) if (m := _MANIFEST.match(name))]
    return Manifest(**json.loads(read_text(spark, max(found)[1]))) if found else None


def _load(spark: SparkSession, schema: StructType, parts: list[dict[str, int]]) -> DataFrame:
    paths = [path for folders in parts for path in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _deal(df: DataFrame, path: str, key: list[str], parts: int) -> dict[str, dict[str, int]]:
    """Write rows into one folder for each part that has any."""
    spark = df.sparkSession
    (df.withColumn(_PART, F.pmod(F.xxhash64(*key), F.lit(parts))).hint("rebalance", _PART)
     .write.partitionBy(_PART).parquet(path))
    return {name.split("=")[1]: {folder: size_of(spark, folder)}
            for name, folder in list_dir(spark, path) if name.startswith(f"{_PART}=")}


def read_stored(spark: SparkSession, root: str) -> DataFrame | None:
    """The table at root as its last finished upsert left it, or None."""
    state = current(spark, root)
    return state and _load(spark, StructType.fromJson(state.schema), list(state.folders.values()))


def upsert(spark: SparkSession, root: str, new: DataFrame, key: list[str],
           part_bytes: int = PART_BYTES) -> DataFrame:
    """Insert new keys and replace all records of existing ones.

    A null key equals another null. The columns are those of `new`; a column
    that stored records lack is null there. The result is read back from the
    files, so its plan does not repeat that of `new`. Upserting the same rows
    twice gives the same table.
    """
    old = current(spark, root)
    parts = old.parts if old else FIRST_PARTS
    folder = f"{root.rstrip('/')}/parts/{uuid.uuid4().hex}"
    added = _deal(new, f"{folder}/new", key, parts)
    folders = dict(old.folders) if old else {}
    touched = [part for part in added if part in folders]
    if touched:
        arrived = _load(spark, new.schema, [added[part] for part in touched]).select(
            *(F.col(k).alias(f"_new_{i}") for i, k in enumerate(key)))
        same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_new_{i}")) for i, k in enumerate(key)))
        kept = _load(spark, new.schema, [folders.pop(part) for part in touched]).join(arrived, same, "left_anti")
        folders |= _deal(kept, f"{folder}/kept", key, parts)
    for part, written in added.items():
        folders[part] = folders.get(part, {}) | written
    state = Manifest(old.number + 1 if old else 1, new.schema.jsonValue(), parts, folders)
    if state.size > parts * part_bytes:
        while state.size > state.parts * part_bytes:
            state.parts *= 2
        state.parts *= 4                        # room to grow before the next time
        state.folders = _deal(_load(spark, new.schema, list(folders.values())), f"{folder}/all", key, state.parts)
    write_bytes(spark, f"{root.rstrip('/')}/manifest-{state.number}.json", json.dumps(asdict(state)).encode())
    return _load(spark, new.schema, list(state.folders.values()))
