"""One-pass equivalents of replaying every drop through the weekly job.

A report that only needs the current rows of a stored table does not have to
replay the drops one by one.  Each function here derives the same rows from
the landed raw tables in a single plan: every drop's batch is built side by
side (dimensions are joined on id *and* drop), then a keyed window or
aggregate keeps what repeated upserts would have left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import CIRCUITS, CONSTRUCTORS, DRIVERS, LAST_DROP, RACES, RESULTS, Dataset
from pitwall.functions.columns import top_ten_score, truncate_to_int
from pitwall.operators.merge import all_not_null, dedup_by_key, latest_per_key
from pitwall.plans import derived
from pitwall.plans.ingest import shape_drops, processed_facts
from pitwall.sources.raw import read_raw


def dimension_by_drop(spark: SparkSession, raw_root: str, dataset: Dataset, last_drop: str) -> DataFrame:
    """Distinct shaped rows of every drop of a dimension up to ``last_drop``,
    with the drop date in ``__drop``."""
    raw = read_raw(spark, raw_root, dataset).filter(F.col("file_date") <= F.lit(last_drop))
    return shape_drops(dataset, raw, "").distinct()


def results_batches(spark: SparkSession, raw_root: str, last_drop: str) -> DataFrame:
    """Each drop's de-duplicated results batch, with its drop in ``__drop``.

    Rows with ``file_date = d`` in the results table after drop ``d`` are
    exactly drop ``d``'s batch, so no replay is needed to recover them.
    """
    raw = read_raw(spark, raw_root, RESULTS).filter(F.col("file_date") <= F.lit(last_drop))
    shaped = shape_drops(RESULTS, raw, "")
    others = [c for c in RESULTS.columns if c != "result_id"]
    order = [F.col("result_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]
    return dedup_by_key(shaped, ["__drop", "race_id", "driver_id"], order)


def race_results_batches(
    spark: SparkSession,
    raw_root: str,
    last_drop: str = LAST_DROP,
    circuit_id_below: int | None = derived.CIRCUIT_ID_LIMIT,
) -> DataFrame:
    """The rows that every drop up to ``last_drop`` brings to the race-results
    table, with the drop date in ``__drop``; they depend on that drop alone."""
    results = results_batches(spark, raw_root, last_drop)
    races = dimension_by_drop(spark, raw_root, RACES, last_drop)
    circuits = dimension_by_drop(spark, raw_root, CIRCUITS, last_drop)
    drivers = dimension_by_drop(spark, raw_root, DRIVERS, last_drop)
    constructors = dimension_by_drop(spark, raw_root, CONSTRUCTORS, last_drop)
    if circuit_id_below is not None:
        circuits = circuits.filter(F.col("circuit_id") < F.lit(circuit_id_below))
    r = results.select(
        "__drop", "result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date", "ingestion_date",
    )
    ra = races.select(
        "__drop", "race_id", "race_year", "circuit_id", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
    )
    ci = circuits.select("__drop", "circuit_id", F.col("location").alias("circuit_location"))
    dr = drivers.select(
        "__drop", "driver_id", F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
    )
    co = constructors.select("__drop", "constructor_id", F.col("name").alias("team"))
    wide = (
        r.join(ra, ["__drop", "race_id"])
        .join(ci, ["__drop", "circuit_id"])
        .join(dr, ["__drop", "driver_id"])
        .join(co, ["__drop", "constructor_id"])
        .withColumn("created_date", F.col("ingestion_date"))
    )
    order = [F.col("result_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in derived.RACE_RESULTS_TIE_BREAK
    ]
    return dedup_by_key(wide, ["__drop", *derived.RACE_RESULTS_KEYS], order)


def race_results_after(
    spark: SparkSession,
    raw_root: str,
    last_drop: str = LAST_DROP,
    circuit_id_below: int | None = derived.CIRCUIT_ID_LIMIT,
) -> DataFrame:
    """Rows of the stored race-results table after processing every drop up to
    ``last_drop``: per (race, driver name) the row of its latest drop; rows
    with a NULL part of that key from every drop."""
    batches = race_results_batches(spark, raw_root, last_drop, circuit_id_below)
    current = latest_per_key(batches, list(derived.RACE_RESULTS_KEYS), "__drop")
    return current.select(*derived.RACE_RESULTS_SCHEMA.fieldNames())


def calculated_after(
    spark: SparkSession,
    raw_root: str,
    last_drop: str = LAST_DROP,
    tenth_place_points: int = 0,
) -> DataFrame:
    """Rows of the stored calculated-results table after processing every drop
    up to ``last_drop``.  A key keeps the season, names and creation time of
    the drop that first inserted it and the position, points and update time
    of the latest drop that carried it; rows with a NULL key part are kept
    from every drop."""
    results = results_batches(spark, raw_root, last_drop).filter(F.col("position") <= 10)
    drivers = dimension_by_drop(spark, raw_root, DRIVERS, last_drop)
    constructors = dimension_by_drop(spark, raw_root, CONSTRUCTORS, last_drop)
    races = dimension_by_drop(spark, raw_root, RACES, last_drop)
    scored = (
        results.select("__drop", "result_id", "race_id", "driver_id", "constructor_id", "position",
                       "points", "ingestion_date")
        .join(drivers.select("__drop", "driver_id", F.col("name").alias("driver_name")), ["__drop", "driver_id"])
        .join(constructors.select("__drop", "constructor_id", F.col("name").alias("team_name")),
              ["__drop", "constructor_id"])
        .join(races.select("__drop", "race_id", "race_year"), ["__drop", "race_id"])
        .withColumns(
            {
                "points": truncate_to_int(F.col("points")),
                "calculated_points": top_ten_score(F.col("position"), tenth_place_points),
            }
        )
    )
    order = [F.col("result_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("position", "points", "driver_name", "team_name", "race_year")
    ]
    batches = dedup_by_key(scored, ["__drop", *derived.CALCULATED_KEYS], order)
    keys = list(derived.CALCULATED_KEYS)
    first_cols = ["race_year", "team_name", "driver_name", "ingestion_date"]
    last_cols = ["position", "points", "calculated_points", "ingestion_date"]
    keyed = batches.filter(all_not_null(keys)).groupBy(*keys).agg(
        F.min_by(F.struct(*first_cols), F.col("__drop")).alias("first"),
        F.max_by(F.struct(*last_cols), F.col("__drop")).alias("last"),
    )
    keyed = keyed.select(
        F.col("first.race_year").alias("race_year"),
        F.col("first.team_name").alias("team_name"),
        "driver_id",
        F.col("first.driver_name").alias("driver_name"),
        "race_id",
        F.col("last.position").alias("position"),
        F.col("last.points").alias("points"),
        F.col("last.calculated_points").alias("calculated_points"),
        F.col("first.ingestion_date").alias("created_date"),
        F.col("last.ingestion_date").alias("updated_date"),
    )
    unkeyed = batches.filter(~all_not_null(keys)).withColumns(
        {"created_date": F.col("ingestion_date"), "updated_date": F.col("ingestion_date")}
    )
    out = keyed.unionByName(unkeyed.select(*keyed.columns))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in derived.CALCULATED_SCHEMA.fields])


def results_after(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Rows of the processed results table after every drop up to ``last_drop``."""
    return processed_facts(spark, raw_root, RESULTS, last_drop)
