"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specnorm.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links of (a, b), every node that isn't the smallest of its component, and that `root`.

    In turns, each node ties its larger neighbours, then its smaller ones, to the smallest node it
    knows. Paths shrink to stars in a number of turns that grows with the logarithm of their length.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    smallest = F.min("y").over(Window.partitionBy("x"))
    before = None
    while True:
        both = stars.select(F.col("node").alias("x"), F.col("root").alias("y")).union(stars.select("root", "node"))
        larger = (both.withColumn("root", F.least("x", smallest)).where("y > x")
                  .select(F.col("y").alias("x"), F.col("root").alias("y")).distinct())
        least = larger.withColumn("root", smallest)
        stars = stored(least.select(F.explode(F.array(F.col("x"), F.col("y"))).alias("node"), "root").where("node <> root").distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
