"""CSV input and output of the modelling table and its derived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venturelens.sources.tables import write_version


def write_csv(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Write df as the next CSV version under root, with a header row.

    Text comes back unchanged from ``read_feature_csv``: quotes are doubled, and
    outer spaces and line breaks are kept."""
    return write_version(spark, root, df, fmt="csv", options={
        "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false"})


def read_feature_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     nan_as_null: bool = False) -> DataFrame:
    """Read a header CSV with the given schema, or inferred types.

    Quoted fields may hold commas, doubled quotes and line breaks. With ``nan_as_null``
    NaN in floating columns becomes NULL, so one test covers both.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option(
        "multiLine", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if nan_as_null:
        df = df.select(*[
            F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields])
    return df
