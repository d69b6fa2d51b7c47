"""Exact duplicates among documents, found with DataFrame functions only.

Texts are combined in three steps: within each task, within salted groups of
one digest, then across the salts. Every step groups by the whole text beside
its digest, so two texts are never merged on a digest alone. A text that a
third of all documents share reaches each later step as one row per task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.sources.tables import table_path

SALTS = 8


def find_copies(docs: DataFrame, id_column: str = "doc_id", salts: int = SALTS) -> DataFrame:
    """One row per document: the id that its group of equal texts keeps, and the group's size.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. The largest id of a group is kept. Rows without an id count in the
    group's size but are kept only where no row of the group has an id; rows
    that repeat an id share its verdict. Other columns are ignored.
    """
    texts = docs.select(
        docs[id_column].alias("id"),
        F.translate(F.coalesce(docs["text"], F.lit("")), ascii_uppercase, ascii_lowercase).alias("content"))
    # Never null, or the join below would hash every text again to test for nulls.
    texts = texts.withColumn("digest", F.coalesce(F.sha2("content", 256), F.lit("")))
    salted = (texts.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
              .groupBy("digest", "content", "salt")
              .agg(F.max("id").alias("id"), F.count("*").alias("rows")))
    # The second hash tells apart texts that share a digest once the text itself is dropped.
    groups = (salted.groupBy("digest", "content")
              .agg(F.max("id").alias("keep_id"), F.sum("rows").alias("group_size"))
              .select("digest", F.xxhash64("content").alias("check"), "keep_id", "group_size"))
    members = texts.select("id", "digest", F.xxhash64("content").alias("check"))
    return members.join(groups, ["digest", "check"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all landed documents."""
    return find_copies(spark.read.parquet(table_path(data_dir, "documents")))
