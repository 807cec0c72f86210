"""Connected components of an undirected graph of any size.

Edges are rewired until every node points at the smallest node of its
component: a "large star" step links the larger neighbours of each node to its
smallest neighbour, a "small star" step does the same for the smaller ones.
The number of steps grows with the logarithm of the longest chain, and
neither nodes nor edges ever meet in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objlog.workspace import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``edges`` (``a``, ``b``; any ordered type).

    ``label`` is the smallest node of the component, the node itself included.
    Self-links give a component of their own; rows with a null end are ignored.
    """
    spark = edges.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    nodes = edges.where("a is not null and b is not null")
    links = kept(nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = links.where("a != b")
    state = fingerprint(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()  # a > b from here on
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))))
        pairs = kept(small.distinct(), "links")
        now = fingerprint(pairs)
        if now == state:
            break
        state = now
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    return (roots.join(pairs.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("label")))
