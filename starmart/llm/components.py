"""Connected components of a link table, by alternating star contractions.

Each step hangs the neighbours of every node on the smallest node next to it,
first the larger ones and then all of them, until every component is a star
around its smallest node. Only narrow link rows move; a node with very many
links is reduced to a minimum by map-side aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component), component being the smallest node reachable.

    Nodes are integers. Nodes without a link to another node do not appear.
    Repeated links and links of a node to itself are allowed.
    """
    spark = links.sparkSession
    work_dir = new_work_dir(spark, "components")
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    before, step = None, 0
    while True:
        path = f"{work_dir}/{step}"
        _small_stars(_large_stars(stars)).write.parquet(path)
        stars = spark.read.schema("a bigint, b bigint").parquet(path)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1


def _large_stars(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_stars(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest.select("a", F.col("m").alias("b"))).distinct())
