"""Circuits and the races they held: the join kinds over one season's calendar.

Inputs are the distinct rows of one drop: circuits with an id below a limit
and races of one season.  Keys match with plain ``=``, so a NULL circuit id
never pairs.  Repeated pairs stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import CIRCUITS, LAST_DROP, RACES
from pitwall.sources.raw import read_raw

CALENDAR_SEASON = 2019
CIRCUIT_ID_LIMIT = 70


def season_circuits(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP,
                    circuit_id_below: int = CIRCUIT_ID_LIMIT) -> DataFrame:
    """Distinct circuit rows of one drop with an id below the limit."""
    raw = read_raw(spark, raw_root, CIRCUITS)
    return (
        raw.filter((F.col("file_date") == F.lit(file_date)) & (F.col("circuitId") < F.lit(circuit_id_below)))
        .drop("landed_at")
        .distinct()
    )


def season_races(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP,
                 season: int = CALENDAR_SEASON) -> DataFrame:
    """Distinct race rows of one drop for one season."""
    raw = read_raw(spark, raw_root, RACES)
    return (
        raw.filter((F.col("file_date") == F.lit(file_date)) & (F.col("year") == F.lit(season)))
        .drop("landed_at")
        .distinct()
    )


def _pairs(circuits: DataFrame, races: DataFrame, how: str) -> DataFrame:
    c = circuits.alias("c")
    r = races.alias("r")
    joined = c.join(r, F.col("c.circuitId") == F.col("r.circuitId"), how)
    return joined.select(
        F.col("c.name").alias("circuit_name"),
        F.col("c.location").alias("location"),
        F.col("c.country").alias("country"),
        F.col("r.name").alias("race_name"),
        F.col("r.round").alias("round"),
    )


def _inputs(spark: SparkSession, raw_root: str) -> tuple[DataFrame, DataFrame]:
    return season_circuits(spark, raw_root), season_races(spark, raw_root)


def circuits_races_inner(spark: SparkSession, raw_root: str) -> DataFrame:
    """Circuits paired with the races they held."""
    return _pairs(*_inputs(spark, raw_root), "inner")


def circuits_races_left(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every circuit with its races, keeping circuits that held none."""
    return _pairs(*_inputs(spark, raw_root), "left")


def circuits_races_right(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every race with its circuit, keeping races without one."""
    return _pairs(*_inputs(spark, raw_root), "right")


def circuits_races_full(spark: SparkSession, raw_root: str) -> DataFrame:
    """Circuits and races side by side, keeping unmatched rows of both."""
    return _pairs(*_inputs(spark, raw_root), "full_outer")


def circuits_with_races(spark: SparkSession, raw_root: str) -> DataFrame:
    """Circuits that held at least one race, once each, circuit columns only."""
    circuits, races = _inputs(spark, raw_root)
    held = circuits.join(races.select("circuitId"), "circuitId", "left_semi")
    return held.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        F.col("name").alias("circuit_name"),
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )


def races_without_circuit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races whose circuit is not among the circuits (NULL ids included)."""
    circuits, races = _inputs(spark, raw_root)
    orphans = races.join(circuits.select("circuitId"), "circuitId", "left_anti")
    return orphans.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        F.col("name").alias("race_name"),
        "date",
        "time",
    )


def races_circuits_cross(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every pairing of a race with a circuit, whatever their circuit ids.

    The circuit side holds at most one row per circuit id below the limit
    (per distinct variant of a row), a bound that does not grow with the
    data, so it is broadcast and the product is formed map-side.
    """
    circuits, races = _inputs(spark, raw_root)
    c = circuits.select(F.col("circuitId").alias("circuit_id"), F.col("name").alias("circuit_name"))
    r = races.select(F.col("raceId").alias("race_id"), F.col("name").alias("race_name"))
    return r.crossJoin(F.broadcast(c)).select("race_id", "race_name", "circuit_id", "circuit_name")
