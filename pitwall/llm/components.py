"""Connected components of a graph given as a table of links, and the tables that jobs store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import new_workspace


class Scratch:
    """A new folder below the session's shared folder for one run's intermediate tables.

    Stored tables cut lineage and survive lost executors.  Shuffle files are
    released when the job that made them ends, so disk use follows one step,
    not the whole run.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.path = spark, new_workspace(spark, label)
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")

    def store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run stored and needs no more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(links: DataFrame, scratch: Scratch, label: str) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each round points every node at the smallest node among its neighbours, by
    turns for larger and smaller neighbours, until each component is a star
    around its smallest node; the number of rounds grows with the logarithm of
    the size.  Groupings carry one minimum per node, so hubs do not gather rows.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, state, turn = scratch.store(stars, f"{label}-0"), None, 0
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        turn += 1
        stars = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        stars = scratch.store(stars, f"{label}-{turn}")
        scratch.drop(f"{label}-{turn - 1}")
        before, state = state, stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    roots = stars.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
