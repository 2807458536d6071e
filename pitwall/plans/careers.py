"""Drivers over many seasons: spells with a team, and how much is owed to driver and car."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.datasets import LAST_DROP, RACES, RESULTS
from pitwall.operators.effects import additive_levels
from pitwall.plans.analytics import season_of_races
from pitwall.plans.ingest import processed_facts
from pitwall.sources.raw import read_raw

#: How strongly the levels of drivers and cars with few races are drawn to the mean.
LEVEL_PENALTY = 10


def rounds(spark: SparkSession, raw_root, file_date: str = LAST_DROP) -> DataFrame:
    """Distinct ``race_id``, ``race_year`` and ``round`` of one drop's calendar."""
    races = read_raw(spark, raw_root, RACES).filter(F.col("file_date") == F.lit(file_date))
    return races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round").distinct()


def _runs(rows: DataFrame, keys: list[str], order: list, name: str) -> DataFrame:
    """Number the runs of equal ``constructor_id`` within ``keys``, from 1."""
    in_order = Window.partitionBy(*keys).orderBy(*order)
    turns = F.coalesce(F.lag("constructor_id").over(in_order) != F.col("constructor_id"), F.lit(True))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("turn", turns.cast("int")).withColumn(name, F.sum("turn").over(so_far).cast("int")).drop("turn")


def team_spells(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each driver's career as unbroken spells with one team.

    Runs are first found within each season and summed up, so a career reaches one
    task as a row or two a season, however many races it has.
    """
    usable = results.join(calendar, "race_id").dropna(subset=["driver_id", "constructor_id", "race_year", "round"])
    place = F.struct("race_id", "race_year")
    order = [F.col("round"), F.col("race_id"), F.col("result_id").asc_nulls_last(), F.col("constructor_id")]
    at = F.struct("round", "race_id", F.col("result_id").isNull(), "result_id", "constructor_id")
    seasons = _runs(usable, ["driver_id", "race_year"], order, "run").groupBy("driver_id", "race_year", "run").agg(
        F.first("constructor_id").alias("constructor_id"),
        F.min_by(place, at).alias("first"),
        F.max_by(place, at).alias("last"),
        F.count(F.lit(1)).alias("starts"),
        F.sum(F.col("points").cast("double")).alias("points"),
    )
    at = F.struct("race_year", "run")
    spells = _runs(seasons, ["driver_id"], [F.col("race_year"), F.col("run")], "spell").groupBy("driver_id", "spell").agg(
        F.first("constructor_id").alias("constructor_id"),
        F.min_by("first", at).alias("first"),
        F.max_by("last", at).alias("last"),
        F.sum("starts").alias("starts"),
        F.sum("points").alias("points"),
    )
    return spells.select(
        "driver_id", "spell", "constructor_id",
        F.col("first.race_id").alias("first_race_id"), F.col("first.race_year").alias("first_year"),
        F.col("last.race_id").alias("last_race_id"), F.col("last.race_year").alias("last_year"),
        "starts", "points",
    )


def finishing_scores(results: DataFrame, seasons: DataFrame) -> DataFrame:
    """Each usable result with ``score``, the share of the race's other cars that finished behind it."""
    usable = results.join(seasons, "race_id").dropna(subset=["race_year", "driver_id", "constructor_id", "position_order"])
    race = Window.partitionBy("race_id", "race_year")
    behind = F.rank().over(race.orderBy(F.desc("position_order"))) - 1
    scored = usable.withColumns({"behind": behind, "cars": F.count(F.lit(1)).over(race)}).where("cars > 1")
    return scored.select("driver_id", "constructor_id", "race_year", (F.col("behind") / (F.col("cars") - 1)).alias("score"))


def driver_car_levels(scores: DataFrame, penalty: float = LEVEL_PENALTY) -> DataFrame:
    """One level per driver and per car (a team's season), each as the score expected with an average partner."""
    named = scores.select(
        F.concat_ws(":", F.lit("driver"), "driver_id").alias("driver"),
        F.concat_ws(":", F.lit("car"), "constructor_id", "race_year").alias("car"), "score",
    )
    parts = F.split("member", ":")
    is_driver = parts[0] == "driver"
    return additive_levels(named, "driver", "car", "score", penalty).select(
        parts[0].alias("kind"),
        F.when(is_driver, parts[1]).cast("long").alias("driver_id"),
        F.when(~is_driver, parts[1]).cast("long").alias("constructor_id"),
        F.when(~is_driver, F.get(parts, F.lit(2))).cast("int").alias("race_year"),
        F.col("n").cast("long").alias("starts"),
        "level",
    )


def driver_team_spells(spark: SparkSession, raw_root, last_drop: str = LAST_DROP) -> DataFrame:
    """Every driver's spells with a team, with first and last race, starts and points."""
    return team_spells(processed_facts(spark, raw_root, RESULTS, last_drop), rounds(spark, raw_root, last_drop))


def driver_and_car_levels(spark: SparkSession, raw_root, last_drop: str = LAST_DROP) -> DataFrame:
    """How much of all finishing results is owed to the driver and how much to the car."""
    results = processed_facts(spark, raw_root, RESULTS, last_drop)
    return driver_car_levels(finishing_scores(results, season_of_races(spark, raw_root, last_drop)))
