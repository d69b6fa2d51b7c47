"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venturelens.session import job_dir


def _stored(df: DataFrame) -> DataFrame:
    path = f"{job_dir(df.sparkSession, 'components')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stars(edges: DataFrame, smaller: bool) -> DataFrame:
    """Link each node's neighbours to its smallest one: the larger neighbours, or the smaller and itself."""
    around = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = around.join(least, around["a"] == least["node"])
    if not smaller:
        linked = linked.where("b > a")
        return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links' two columns, named by its smallest node.

    Alternates two rewrites that keep the components but turn each into a star
    around its smallest node (large-star and small-star), in a number of rounds
    that grows with the logarithm of the longest path. No component is ever
    gathered in one task. Links to null and to the node itself are ignored.
    """
    a, b = links.columns
    edges = _stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct())
    while True:
        after = _stored(_stars(_stars(edges, smaller=False), smaller=True))
        if _mark(after) == _mark(edges):
            break
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a set of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
