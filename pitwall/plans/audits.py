"""Audits of the landed raw data: repeated and conflicting results, resent
corrections, per-drop load counts, a numeric profile of lap times, dangling
references and a quarantine of results that cannot be loaded.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import (
    ALL_DATASETS,
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    LAP_TIMES,
    LAST_DROP,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
)
from pitwall.operators import quality
from pitwall.session import new_workspace
from pitwall.sources.raw import drops_up_to, read_raw


def duplicate_result_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Race-and-driver pairs seen more than once within a drop of results."""
    raw = read_raw(spark, raw_root, RESULTS)
    return quality.duplicate_keys(
        raw, ["file_date", "raceId", "driverId"], {"result_ids": F.count_distinct("resultId")}
    ).select("file_date", "raceId", "driverId", "rows", "result_ids")


def duplicate_result_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw rows behind those pairs, repeated lines kept."""
    return quality.duplicate_rows(read_raw(spark, raw_root, RESULTS), ["file_date", "raceId", "driverId"])


def results_corrections(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every delivered version of each result sent in more than one drop, with
    the number of drops and whether its content ever changed."""
    content = ["raceId", "driverId", "position", "positionText", "points"]
    versions = (
        read_raw(spark, raw_root, RESULTS)
        .filter(F.col("resultId").isNotNull())
        .select("resultId", "file_date", *content)
        .distinct()
    )
    per_result = versions.groupBy("resultId").agg(
        F.count_distinct("file_date").alias("versions"),
        (F.count_distinct(F.struct(*content)) > 1).alias("changed"),
    ).filter(F.col("versions") > 1)
    return versions.join(per_result, "resultId").select(
        "resultId", "file_date", *content, "versions", "changed"
    )


def load_audit_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows and distinct rows per raw dataset and drop."""
    out = None
    for dataset in ALL_DATASETS:
        counts = quality.row_and_distinct_counts(
            read_raw(spark, raw_root, dataset), ["file_date"], ignore=["landed_at"]
        ).select(F.lit(dataset.raw_name).alias("dataset"), "file_date", "rows", "distinct_rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def landing_delays(spark: SparkSession, raw_root: str) -> DataFrame:
    """How late each raw dataset's files land, per drop: rows, the earliest and
    latest landing as hours after the drop date's midnight UTC, and rows that
    landed more than two days after it.  The streaming jobs wait out the
    latest delay before they close a drop."""
    out = None
    for dataset in ALL_DATASETS:
        rows = read_raw(spark, raw_root, dataset).select("file_date", "landed_at")
        drop_start = F.unix_seconds(
            F.to_timestamp(F.concat(F.col("file_date"), F.lit(" 00:00:00+00:00")), "yyyy-MM-dd HH:mm:ssXXX")
        )
        hours = (F.unix_seconds("landed_at") - drop_start) / F.lit(3600.0)
        delays = rows.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(hours).alias("first_landing_hours"),
            F.max(hours).alias("last_landing_hours"),
            F.count_if(hours > F.lit(48.0)).alias("late_rows"),
        ).select(F.lit(dataset.raw_name).alias("dataset"), "*")
        out = delays if out is None else out.unionByName(delays)
    return out


def table_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the numeric lap columns."""
    return quality.numeric_profile(read_raw(spark, raw_root, LAP_TIMES), ["lap", "position", "milliseconds"])


_ENTRANT = {"race": "raceId", "driver": "driverId"}
#: References of each raw dataset checked against the latest dimension snapshot.
REFERENCES = (
    (RESULTS, {**_ENTRANT, "constructor": "constructorId"}),
    (QUALIFYING, {**_ENTRANT, "constructor": "constructorId"}),
    (PIT_STOPS, _ENTRANT),
    (LAP_TIMES, _ENTRANT),
    (RACES, {"circuit": "circuitId"}),
)

_DIMENSION_OF = {"race": (RACES, "raceId"), "driver": (DRIVERS, "driverId"),
                 "constructor": (CONSTRUCTORS, "constructorId"), "circuit": (CIRCUITS, "circuitId")}


def orphan_fact_rows(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Rows, over all drops, whose race, driver, team or circuit id is missing
    from that dimension's snapshot in ``file_date``."""
    snapshots = [
        read_raw(spark, raw_root, dim)
        .filter(F.col("file_date") == F.lit(file_date))
        .select(F.lit(reference).alias("reference"), F.col(id_column).alias("id"))
        for reference, (dim, id_column) in _DIMENSION_OF.items()
    ]
    ids = functools.reduce(DataFrame.unionByName, snapshots)
    counted = [
        quality.dangling_references(read_raw(spark, raw_root, dataset), columns, ids).select(
            F.lit(dataset.raw_name).alias("dataset"), "reference", "orphan_rows"
        )
        for dataset, columns in REFERENCES
    ]
    return functools.reduce(DataFrame.unionByName, counted)


def result_problem(df: DataFrame) -> F.Column:
    """The first reason a raw result cannot be loaded, or NULL if it is fine."""
    digits_of_position = F.col("position").cast(T.StringType())
    return (
        F.when(
            F.col("resultId").isNull() | F.col("raceId").isNull() | F.col("driverId").isNull(),
            F.lit("null_key"),
        )
        .when(
            (F.col("position").isNotNull() & ~F.col("positionText").eqNullSafe(digits_of_position))
            | (F.col("position").isNull() & F.coalesce(F.col("positionText").rlike("^[0-9]+$"), F.lit(False))),
            F.lit("position_mismatch"),
        )
        .when(F.col("points").isNull(), F.lit("null_points"))
    )


def split_results(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with ``reason``) of raw results."""
    tagged = raw.withColumn("reason", result_problem(raw))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def quarantine_bad_results(spark: SparkSession, raw_root) -> DataFrame:
    """Load every drop of results with validation on: rows that cannot be
    keyed or whose position fields disagree go to the quarantine table with
    the reason, and only good rows reach the results table.  Returns the
    quarantine table."""
    from pitwall.plans.weekly import Lakehouse

    house = Lakehouse(spark, raw_root, new_workspace(spark, "quarantine"), quarantine=True)
    for i, file_date in enumerate(drops_up_to(spark, raw_root)):
        house.load(RESULTS, file_date, fresh=(i == 0))
    return house.quarantined()
