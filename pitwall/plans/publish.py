"""Publish race results for analysts as SQL objects.

One call creates, over the current race results: a session view, an
application-wide (global temporary) view, a stored table registered over
its folder, a stored view on that table and a table created from a query.
The database lives in a folder of its own below the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.bulk import race_results_after
from pitwall.session import new_workspace

SESSION_VIEW = "v_race_results"
GLOBAL_VIEW = "gv_race_results"
FEATURED_SEASON = 2020


def publish(spark: SparkSession, race_results: DataFrame, folder: str, database: str,
            season: int = FEATURED_SEASON) -> list[tuple[str, str]]:
    """Create the published objects; returns (object name, kind) pairs."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    table_path = f"{folder}/race_results"
    race_results.write.mode("overwrite").partitionBy("race_year").parquet(table_path)
    stored = spark.read.schema(race_results.schema).parquet(table_path)
    stored.createOrReplaceTempView(SESSION_VIEW)
    stored.createOrReplaceGlobalTempView(GLOBAL_VIEW)
    spark.sql(f"DROP TABLE IF EXISTS {database}.race_results")
    spark.sql(f"CREATE TABLE {database}.race_results USING parquet LOCATION '{table_path}'")
    spark.catalog.recoverPartitions(f"{database}.race_results")
    # View definitions cannot hold parameter markers; the season is an int.
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.season_results AS "
        f"SELECT * FROM {database}.race_results WHERE race_year = {int(season)}"
    )
    spark.sql(f"DROP TABLE IF EXISTS {database}.season_results_copy")
    spark.sql(
        f"CREATE TABLE {database}.season_results_copy USING parquet AS SELECT * FROM {database}.season_results"
    )
    return [
        (SESSION_VIEW, "session view"),
        (f"global_temp.{GLOBAL_VIEW}", "global view"),
        (f"{database}.race_results", "table over a location"),
        (f"{database}.season_results", "stored view"),
        (f"{database}.season_results_copy", "created-as-select table"),
    ]


def season_rows(spark: SparkSession, database: str, season: int, driver_name: str | None = None) -> DataFrame:
    """Published results of one season, optionally of one driver, with the
    caller's values bound as SQL parameters rather than pasted into the text."""
    text = f"SELECT * FROM {database}.race_results WHERE race_year = :season"
    args: dict = {"season": season}
    if driver_name is not None:
        text += " AND driver_name = :driver"
        args["driver"] = driver_name
    return spark.sql(text, args=args)


def published_counts(spark: SparkSession, objects: list[tuple[str, str]]) -> DataFrame:
    """Row count of every published object, read back through SQL."""
    out = None
    for name, kind in objects:
        one = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def publish_views(spark: SparkSession, raw_root) -> DataFrame:
    """Publish the current race results and report what each object holds."""
    folder = new_workspace(spark, "published")
    database = "published_" + folder.rsplit("-", 1)[-1]
    objects = publish(spark, race_results_after(spark, raw_root), folder, database)
    return published_counts(spark, objects)
