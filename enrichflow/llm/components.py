"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.sources.sinks import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node that it reaches: (node, component).

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest node that it knows. Each round is written to
    the shared folder; neighbours are never gathered into one row.
    """
    spark = links.sparkSession
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct()
    links, before = materialize(spark, links, "components"), None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("m")).withColumn("m", F.least("node", "m"))
        large = (both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("m").alias("to"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("to").alias("m"))
        small = (large.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("m").alias("to"))
                 .where("node > to").distinct())
        links = materialize(spark, small, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return links.withColumnRenamed("to", "component")
        before = now
