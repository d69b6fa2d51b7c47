"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns what is
left of them; `run` writes every stage's result before the next one reads it,
so a lost executor costs part of one stage. The last stage returns the place of
every document's tokens in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs, line_dedup, minhash, mixing, packing, quality


#: Workers keep what they remember while other stages run beside it, so this is less than usual.
REMEMBERED_WORDS = 150_000


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are no usual text of any language."""
    return quality.keep_sound(docs, quality.language_references(docs))


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which no word is left."""
    left = line_dedup.drop_repeats(docs)
    gone = (F.col("n_dropped") > 0) & ~F.col("text").rlike(mixing.WORD)
    return left.where(~gone | F.col("text").isNull()).withColumn(
        "n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = minhash.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares."""
    return mixing.take(docs, mixing.mix(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack(packing.cut(docs, tokenizer, remembered=REMEMBERED_WORDS, across_tasks=False))


STAGES = [
    ("quality_rules", quality_rules),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = jobs.keep(stage(spark, docs, data_dir), name)
    return docs
