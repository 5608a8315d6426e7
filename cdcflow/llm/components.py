"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.session import run_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read again, so later steps don't compute them anew."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _stars(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, and the node itself, on its smallest neighbour.

    The first half moves larger neighbours, the second all smaller ones, so that chains
    shrink to stars in a number of turns that grows with the logarithm of their length.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
    return small.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest connected node, for every node with a smaller one.

    links: pairs of different long ids in `a` and `b`, in any order and number.
    """
    summary = lambda t: t.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, summary(links)
    while now != before:
        links = written(_stars(links), "links")
        before, now = now, summary(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
