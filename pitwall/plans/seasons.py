"""Season aggregates over race results: points and races per driver, ranks
within seasons, one-row season totals, standings after every round, and the
full recomputes of the standings and calculated results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import CONSTRUCTORS, DRIVERS, LAST_DROP, RACES
from pitwall.functions.columns import drop_time
from pitwall.plans import derived
from pitwall.plans.bulk import race_results_after, results_after
from pitwall.plans.ingest import current_dimension
from pitwall.plans.weekly import Lakehouse
from pitwall.session import new_workspace
from pitwall.sources.raw import read_raw


def _points() -> F.Column:
    return F.sum(F.col("points").cast(T.DoubleType()))


def driver_points_and_races(race_results_rows: DataFrame, season: int) -> DataFrame:
    """Per driver name in one season: total points and distinct race names."""
    return (
        race_results_rows.filter(F.col("race_year") == F.lit(season))
        .groupBy("driver_name")
        .agg(_points().alias("total_points"), F.count_distinct("race_name").alias("number_of_races"))
    )


def points_rank(race_results_rows: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Driver names ranked within each listed season by total points only."""
    totals = (
        race_results_rows.filter(F.col("race_year").isin(list(seasons)))
        .groupBy("race_year", "driver_name")
        .agg(_points().alias("total_points"), F.count_distinct("race_name").alias("number_of_races"))
    )
    by_points = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(by_points))


def totals(race_results_rows: DataFrame, season: int) -> DataFrame:
    """Exactly one row for a season: result rows, distinct race names, points."""
    return race_results_rows.filter(F.col("race_year") == F.lit(season)).agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_distinct("race_name").alias("races"),
        _points().alias("total_points"),
    )


def standings_by_round(race_results_rows: DataFrame, rounds: DataFrame,
                       who: tuple[str, ...] = ("driver_name", "driver_nationality")) -> DataFrame:
    """Standings as they stood after every round of each season, per driver
    (name and nationality) or, with ``who=("team",)``, per team name.

    ``rounds`` maps ``race_id`` to ``round``.  An entrant appears at every
    round of the season from its first scored row on.  Totals per round are
    stored before they are used twice, so the results are read only once.
    """
    who = list(who)
    spark = race_results_rows.sparkSession
    rows = race_results_rows.join(rounds, "race_id").filter(F.col("round").isNotNull())
    totals_by_round = rows.groupBy("race_year", "round", *who).agg(
        _points().alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    path = new_workspace(spark, "rounds")
    totals_by_round.write.parquet(path)
    per_round = spark.read.schema(totals_by_round.schema).parquet(path)

    in_order = Window.partitionBy("race_year", *who).orderBy("round")
    to_date = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = per_round.select(
        "race_year", *who,
        F.col("round").alias("since"),
        F.lead("round").over(in_order).alias("until"),
        F.sum("points").over(to_date).alias("points_to_date"),
        F.sum("wins").over(to_date).alias("wins_to_date"),
    )
    # One short list per season.  Totals hold until the entrant's next round.
    seasons = per_round.groupBy("race_year").agg(F.collect_set("round").alias("rounds"))
    holds = F.filter("rounds", lambda r: (r >= F.col("since")) & (F.col("until").isNull() | (r < F.col("until"))))
    cumulative = scored.join(F.broadcast(seasons), "race_year").select(
        "race_year", F.explode(holds).alias("round"), *who, "points_to_date", "wins_to_date"
    )
    standing = Window.partitionBy("race_year", "round").orderBy(
        F.col("points_to_date").desc_nulls_last(), F.col("wins_to_date").desc_nulls_last()
    )
    return cumulative.withColumn("rank", F.rank().over(standing))


def season_driver_points_races(spark: SparkSession, raw_root: str, season: int = 2020) -> DataFrame:
    """Per driver name in one season: total points and distinct race names."""
    return driver_points_and_races(race_results_after(spark, raw_root), season)


def season_points_rank(spark: SparkSession, raw_root: str, seasons: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Driver names ranked by points within each of the listed seasons."""
    return points_rank(race_results_after(spark, raw_root), seasons)


def season_totals(spark: SparkSession, raw_root: str, season: int = 2020) -> DataFrame:
    """One-row totals of one season."""
    return totals(race_results_after(spark, raw_root), season)


def _rounds(spark: SparkSession, raw_root: str, file_date: str) -> DataFrame:
    return (
        read_raw(spark, raw_root, RACES)
        .filter(F.col("file_date") == F.lit(file_date))
        .drop("landed_at")
        .distinct()
        .select(F.col("raceId").alias("race_id"), "round")
    )


def standings_after_each_round(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Driver standings after every round of every season."""
    return standings_by_round(race_results_after(spark, raw_root, file_date), _rounds(spark, raw_root, file_date))


def team_standings_after_each_round(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Team standings (by team name, every car counting) after every round of
    every season."""
    return standings_by_round(
        race_results_after(spark, raw_root, file_date), _rounds(spark, raw_root, file_date), ("team",)
    )


def _house(spark: SparkSession, raw_root: str) -> Lakehouse:
    return Lakehouse(spark, raw_root, new_workspace(spark, "lakehouse"))


def driver_standings_full(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Driver standings of every season recomputed at once and stored by
    overwriting, so groups without rows any more disappear."""
    house = _house(spark, raw_root)
    house.store.replace("driver_standings", derived.driver_standings(race_results_after(spark, raw_root, last_drop)))
    return house.store.read("driver_standings")


def team_standings_full(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Team standings of every season recomputed at once and stored by overwriting."""
    house = _house(spark, raw_root)
    house.store.replace("team_standings", derived.team_standings(race_results_after(spark, raw_root, last_drop)))
    return house.store.read("team_standings")


def calculated_race_results_full(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """All current top-ten results rescored from scratch and stored by
    overwriting, so corrected or disqualified results lose stale scores."""
    scored = derived.calculated_batch(
        results_after(spark, raw_root, last_drop),
        current_dimension(spark, raw_root, DRIVERS, last_drop),
        current_dimension(spark, raw_root, CONSTRUCTORS, last_drop),
        current_dimension(spark, raw_root, RACES, last_drop),
        file_date=None,
        now=drop_time(last_drop),
    )
    house = _house(spark, raw_root)
    house.store.replace("calculated_race_results", scored)
    return house.store.read("calculated_race_results")
