"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has two columns of node ids.  Rounds of two steps turn each
    component into a star around its smallest node: first every node hands
    its larger neighbours its smallest one, then its smaller neighbours.
    The number of rounds grows with the logarithm of a component's length;
    each round is a checkpoint, so a lost executor costs one round at most.
    Links of a node to itself or with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        links = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (links.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
            .select("x.*").where("u != v").distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = now
