"""Reports by race: closest finishes, the cost of a pit stop, lap records and missing laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.datasets import LAP_TIMES, LAST_DROP, PIT_STOPS, RACES, RESULTS
from pitwall.plans.analytics import fastest_laps, stops_by_race
from pitwall.plans.bulk import race_results_after
from pitwall.plans.ingest import processed_facts
from pitwall.sources.raw import read_raw

#: Runners-up of a range of seasons by their gap to the winner; each task keeps its own first rows only.
NARROWEST = r"""
SELECT race_id, race_year, race_name, race_date, driver_name AS runner_up,
       CAST(concat(regexp_extract(race_time, '^\\+([0-9]+)', 1), right(race_time, 3)) AS BIGINT) AS margin_ms
FROM {race_results}
WHERE race_year BETWEEN :first_season AND :last_season AND position = 2 AND race_time RLIKE '^\\+[0-9]+\\.[0-9]{{3}}\\z'
ORDER BY margin_ms, race_date DESC NULLS LAST, race_id NULLS LAST, race_year, runner_up NULLS LAST, race_name NULLS LAST
LIMIT :places
"""


def narrowest_margins(race_results: DataFrame, first_season: int, last_season: int, places: int) -> DataFrame:
    """The ``places`` closest finishes of a range of seasons, numbered and in order."""
    values = {"first_season": first_season, "last_season": last_season, "places": places}
    closest = race_results.sparkSession.sql(NARROWEST, args=values, race_results=race_results)
    # At most ``places`` rows are left, so numbering them in one task is cheap.
    order = Window.orderBy(
        "margin_ms", F.desc_nulls_last("race_date"), *(F.asc_nulls_last(c) for c in ("race_id", "race_year", "runner_up", "race_name"))
    )
    numbered = closest.withColumn("place", F.row_number().over(order))
    winners = race_results.where("position = 1").groupBy("race_id").agg(F.min("driver_name").alias("winner"))
    return numbered.join(winners, "race_id", "left").orderBy("place").select(
        "place", "race_id", "race_year", "race_name", "winner", "runner_up", "margin_ms"
    )


def stop_losses(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race, the median time that a stop costs on its in-lap, its out-lap and both.

    A driver's clean laps are those that no stop touches; their median is what the
    in-lap and out-lap are compared with.
    """
    keys = ["race_id", "driver_id"]
    timed = laps.dropna(subset=[*keys, "lap", "milliseconds"]).select(*keys, "lap", "milliseconds").join(stops_by_race(pit_stops), "race_id")
    timed = timed.select(*keys, "lap", "milliseconds", F.try_element_at("drivers", F.col("driver_id")).alias("stops")).dropna(subset="stops")
    touched = F.array_contains("stops", F.col("lap")) | F.array_contains("stops", F.col("lap") - 1)
    drivers = timed.groupBy(*keys).agg(
        F.percentile(F.when(~touched, F.col("milliseconds")), F.lit(0.5)).alias("clean"),
        F.map_from_entries(F.collect_list(F.when(touched, F.struct("lap", "milliseconds")))).alias("times"),
        F.first("stops").alias("stops"),
    )
    each = drivers.select("race_id", "clean", "times", F.explode("stops").alias("lap")).select(
        "race_id",
        (F.try_element_at("times", F.col("lap")) - F.col("clean")).alias("in_loss"),
        (F.try_element_at("times", F.col("lap") + 1) - F.col("clean")).alias("out_loss"),
    )
    median = lambda loss, name: F.percentile(loss, F.lit(0.5)).alias(name)
    return each.dropna().groupBy("race_id").agg(
        F.count(F.lit(1)).alias("stops"),
        median(F.col("in_loss"), "in_lap_loss_ms"),
        median(F.col("out_loss"), "out_lap_loss_ms"),
        median(F.col("in_loss") + F.col("out_loss"), "stop_loss_ms"),
    )


def record_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every race that lowered its circuit's lap record, with the driver or drivers who did.

    Laps are first reduced to each race's fastest, so a circuit's history is one row
    for each race held there.
    """
    fastest = fastest_laps(laps)
    best = fastest.groupBy("race_id").agg(F.min("milliseconds").alias("record_ms")).join(calendar, "race_id")
    earlier = Window.partitionBy("circuit_id").orderBy("race_year", "round", "race_id").rowsBetween(Window.unboundedPreceding, -1)
    records = best.withColumn("previous", F.min("record_ms").over(earlier)).where("previous IS NULL OR record_ms < previous")
    return records.join(fastest.select("race_id", "driver_id"), "race_id").select(
        "circuit_id", "race_id", "driver_id", "race_year", "record_ms", (F.col("previous") - F.col("record_ms")).alias("improvement_ms")
    )


def lap_coverage(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Per race, how many laps that the results report are missing from the lap table.

    Missing lap numbers are counted, not listed: a driver lacks the reported laps
    less the different lap numbers in that range.
    """
    keys = ["race_id", "driver_id"]
    reported = results.dropna(subset=keys).select(*keys, F.lit(1).alias("listed"), "laps", F.lit(None).cast("int").alias("lap"))
    driven = laps.dropna(subset=[*keys, "lap"]).select(*keys, F.lit(0).alias("listed"), F.lit(None).cast("int").alias("laps"), "lap")
    drivers = reported.unionByName(driven).groupBy(*keys).agg(
        F.max("listed").alias("listed"), F.greatest(F.max("laps"), F.lit(0)).alias("laps"), F.collect_set("lap").alias("driven")
    )
    present = F.size(F.filter("driven", lambda lap: lap.between(1, F.col("laps"))))
    counted = drivers.withColumn("missing", F.when(F.col("listed") == 1, F.col("laps") - present).otherwise(0).cast("long"))
    races = counted.groupBy("race_id").agg(
        F.sum("listed").alias("drivers"),
        F.sum("missing").alias("missing_laps"),
        F.count_if(F.col("missing") > 0).alias("short_drivers"),
        F.count_if(F.col("listed") == 0).alias("unlisted_drivers"),
    )
    return races.withColumn("complete", (F.col("missing_laps") == 0) & (F.col("unlisted_drivers") == 0))


# -- jobs over the landed raw tables -------------------------------------------

def closest_finishes(
    spark: SparkSession, raw_root, first_season: int = 2011, last_season: int = 2020, places: int = 10, last_drop: str = LAST_DROP
) -> DataFrame:
    """The narrowest winning margins within a range of seasons."""
    return narrowest_margins(race_results_after(spark, raw_root, last_drop), first_season, last_season, places)


def pit_stop_loss(spark: SparkSession, raw_root, last_drop: str = LAST_DROP) -> DataFrame:
    """What a pit stop costs in each race."""
    return stop_losses(processed_facts(spark, raw_root, LAP_TIMES, last_drop), processed_facts(spark, raw_root, PIT_STOPS, last_drop))


def lap_record_progression(spark: SparkSession, raw_root, last_drop: str = LAST_DROP) -> DataFrame:
    """How each circuit's lap record fell over the years."""
    races = read_raw(spark, raw_root, RACES).where(F.col("file_date") == F.lit(last_drop))
    calendar = races.select(
        F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"), F.col("year").alias("race_year"), "round"
    )
    return record_laps(processed_facts(spark, raw_root, LAP_TIMES, last_drop), calendar.dropna().distinct())


def race_completeness(spark: SparkSession, raw_root, last_drop: str = LAST_DROP) -> DataFrame:
    """Whether the lap table covers the laps that each race's results report."""
    return lap_coverage(processed_facts(spark, raw_root, RESULTS, last_drop), processed_facts(spark, raw_root, LAP_TIMES, last_drop))
