"""Presentation tables derived from the processed layer: wide race results,
season standings of drivers and teams, and era-neutral calculated results.

Every function is a pure DataFrame transform.  Joins are plain equi-joins;
Spark sizes the dimension sides at run time (adaptive execution) and
broadcasts them only when they are actually small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import audit_time, top_ten_score, truncate_to_int
from pitwall.operators.merge import dedup_by_key

#: Races at circuits with an id at or above this limit are left out of race
#: results and standings (but not out of calculated results).
CIRCUIT_ID_LIMIT = 70

RACE_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("race_id", T.LongType()),
        T.StructField("race_year", T.IntegerType()),
        T.StructField("race_name", T.StringType()),
        T.StructField("race_date", T.TimestampType()),
        T.StructField("circuit_location", T.StringType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("driver_number", T.IntegerType()),
        T.StructField("driver_nationality", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("grid", T.IntegerType()),
        T.StructField("fastest_lap", T.IntegerType()),
        T.StructField("race_time", T.StringType()),
        T.StructField("points", T.FloatType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("file_date", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
    ]
)

DRIVER_STANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("race_year", T.IntegerType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("driver_nationality", T.StringType()),
        T.StructField("total_points", T.DoubleType()),
        T.StructField("wins", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

TEAM_STANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("race_year", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("total_points", T.DoubleType()),
        T.StructField("wins", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

CALCULATED_SCHEMA = T.StructType(
    [
        T.StructField("race_year", T.IntegerType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("race_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("calculated_points", T.IntegerType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("updated_date", T.TimestampType()),
    ]
)

#: After the lowest result id, the columns that decide which of several wide
#: rows of one (race, driver name) is kept, so the pick is repeatable.
RACE_RESULTS_TIE_BREAK = (
    "driver_number", "driver_nationality", "team", "points", "position", "race_year", "race_name",
    "race_date", "circuit_location", "grid", "fastest_lap", "race_time",
)

DRIVER_STANDINGS_KEYS = ("race_year", "driver_name", "driver_nationality")
TEAM_STANDINGS_KEYS = ("race_year", "team")
#: Columns of race results that the standings are made from.
STANDINGS_INPUT = (*DRIVER_STANDINGS_KEYS, "team", "points", "position")
RACE_RESULTS_KEYS = ("race_id", "driver_name")
CALCULATED_KEYS = ("driver_id", "race_id")


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    file_date: str | None = None,
    circuit_id_below: int | None = CIRCUIT_ID_LIMIT,
    now: dt.datetime | None = None,
) -> DataFrame:
    """One wide row per result of a batch (all batches when ``file_date`` is
    None), joined to its race, circuit, driver and team; results without a
    match on every side drop out.  One row per (race, driver name): the
    lowest result id."""
    if file_date is not None:
        results = results.filter(F.col("file_date") == F.lit(file_date))
    if circuit_id_below is not None:
        circuits = circuits.filter(F.col("circuit_id") < F.lit(circuit_id_below))
    r = results.select(
        "result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    ra = races.select(
        "race_id", "race_year", "circuit_id", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
    )
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    dr = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    co = constructors.select("constructor_id", F.col("name").alias("team"))
    wide = (
        r.join(ra, "race_id")
        .join(ci, "circuit_id")
        .join(dr, "driver_id")
        .join(co, "constructor_id")
        .withColumn("created_date", audit_time(now))
    )
    order = [F.col("result_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in RACE_RESULTS_TIE_BREAK
    ]
    wide = dedup_by_key(wide, list(RACE_RESULTS_KEYS), order)
    return wide.select(*RACE_RESULTS_SCHEMA.fieldNames())


def affected_seasons(race_results_table: DataFrame, file_date: str) -> DataFrame:
    """Every stored row, from any drop, of each season the drop touched, so the
    seasons can be re-ranked in full.  A NULL season never matches."""
    touched = (
        race_results_table.filter(F.col("file_date") == F.lit(file_date))
        .select("race_year")
        .distinct()
    )
    return race_results_table.join(touched, "race_year", "left_semi").select(
        *race_results_table.columns
    )


def _standings(rows: DataFrame, group: list[str], schema: T.StructType) -> DataFrame:
    totals = rows.groupBy(*group).agg(
        F.sum(F.col("points").cast(T.DoubleType())).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    season = Window.partitionBy("race_year").orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()
    )
    return totals.withColumn("rank", F.rank().over(season)).select(*schema.fieldNames())


def driver_standings(race_results_rows: DataFrame) -> DataFrame:
    """Per season and driver (name and nationality; NULLs group together):
    total points, wins, and rank in the season by points then wins.  A driver
    who changed team counts once."""
    return _standings(race_results_rows, list(DRIVER_STANDINGS_KEYS), DRIVER_STANDINGS_SCHEMA)


def team_standings(race_results_rows: DataFrame) -> DataFrame:
    """Per season and team name (teams sharing a name form one group): total
    points over every car, wins, and rank in the season."""
    return _standings(race_results_rows, list(TEAM_STANDINGS_KEYS), TEAM_STANDINGS_SCHEMA)


def calculated_batch(
    results: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    races: DataFrame,
    file_date: str | None = None,
    now: dt.datetime | None = None,
    tenth_place_points: int = 0,
) -> DataFrame:
    """Era-neutral scores of the top-ten finishes of a batch (all batches when
    ``file_date`` is None): places 1 to 9 score ``11 - position``, tenth place
    scores ``tenth_place_points``; stored points are truncated to an integer.
    No circuit filter.  One row per (driver, race): the lowest result id."""
    if file_date is not None:
        results = results.filter(F.col("file_date") == F.lit(file_date))
    r = results.filter(F.col("position") <= 10).select(
        "result_id", "race_id", "driver_id", "constructor_id", "position", "points"
    )
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"))
    co = constructors.select("constructor_id", F.col("name").alias("team_name"))
    ra = races.select("race_id", "race_year")
    scored = (
        r.join(dr, "driver_id")
        .join(co, "constructor_id")
        .join(ra, "race_id")
        .withColumns(
            {
                "points": truncate_to_int(F.col("points")),
                "calculated_points": top_ten_score(F.col("position"), tenth_place_points),
                "created_date": audit_time(now),
                "updated_date": audit_time(now),
            }
        )
    )
    order: list[Column] = [F.col("result_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("position", "points", "driver_name", "team_name", "race_year")
    ]
    scored = dedup_by_key(scored, list(CALCULATED_KEYS), order)
    return scored.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CALCULATED_SCHEMA.fields]
    )


def calculated_update(now: dt.datetime | None) -> dict[str, Column]:
    """Columns a stored calculated result takes from a new batch row."""
    return {
        "position": F.col("s.position"),
        "points": F.col("s.points"),
        "calculated_points": F.col("s.calculated_points"),
        "updated_date": audit_time(now),
    }


def calculated_insert(now: dt.datetime | None) -> dict[str, Column]:
    """Columns of a new calculated result."""
    out = {f.name: F.col(f"s.{f.name}") for f in CALCULATED_SCHEMA.fields}
    out["created_date"] = audit_time(now)
    out["updated_date"] = audit_time(now)
    return out
