"""Connected components of a graph of links, found by Spark jobs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of the links ``a``-``b``.

    Each round points every node's larger neighbours, then its smaller ones, at
    its least neighbour, until every component is a star around its least
    node.  Rounds grow with the logarithm of a component's size; no component
    is ever in one place.
    """
    spark, path, n, before = links.sparkSession, work_dir(links.sparkSession, "components"), 0, None
    schema = links.select(F.col("a").alias("node"), F.col("b").alias("root")).schema
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    while True:
        stars.write.parquet(f"{path}/{n}")
        stars = spark.read.schema(schema).parquet(f"{path}/{n}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == before:
            return stars.groupBy("node").agg(F.min("root").alias("root")).unionByName(
                stars.select(F.col("root").alias("node"), "root").distinct())
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("to"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("to").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("to"))
        smaller = larger.join(least, "node").filter("root <> to").select(F.col("root").alias("node"), F.col("to").alias("root"))
        stars = smaller.unionByName(least.withColumnRenamed("to", "root")).filter("node <> root").distinct()
        before, n = now, n + 1
