"""Loaders: shape one raw drop into its processed table.

Dimensions (circuits, races, constructors, drivers) are full snapshots in
every drop and replace their table.  Facts (results, pit stops, lap times,
qualifying) are incremental and upsert on their keys.

:func:`shape_drop` and :func:`fact_batch` are pure DataFrame transforms;
:func:`processed_facts` is the closed form of loading every drop in date
order, used where a job only needs the processed rows and not the stored
table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.datasets import DRIVERS, RACES, RESULTS, Dataset
from pitwall.functions.columns import (
    audit_time,
    drop_time,
    full_name,
    race_timestamp,
)
from pitwall.operators.merge import (
    all_not_null,
    dedup_by_key,
    fail_if,
    latest_per_key,
)
from pitwall.sources.raw import read_raw


def shape_drop(
    dataset: Dataset,
    raw_rows: DataFrame,
    data_source: str = "",
    now: dt.datetime | None = None,
) -> DataFrame:
    """Processed rows of one drop: snake_case names, derived columns and lineage.

    One output row per input row; values are copied unchanged.  ``file_date``
    is kept from the raw rows for datasets that store it.
    """
    df = raw_rows
    if dataset is RACES:
        df = df.withColumn("race_timestamp", race_timestamp(F.col("date"), F.col("time")))
    if dataset is DRIVERS:
        df = df.withColumn("name", full_name(F.col("name")))
    df = df.withColumnsRenamed(dataset.renames)
    df = df.withColumns(
        {
            "data_source": F.lit(data_source),
            "ingestion_date": audit_time(now),
        }
    )
    return df.select(*dataset.columns)


def latest_lines(rows: DataFrame, keys: Sequence[str], what: str, drop: str | None = None) -> DataFrame:
    """The fact rows that upserting every drop in date order leaves: those of the latest
    drop for every key without a NULL, those of all drops for other keys.

    Without a ``drop`` column, all rows are of one.  Repeated lines of a drop count once,
    and two different ones for a key stop the job.  Rows are sorted once, by key, drop and
    the other values: a repeated line ties with the one before it.  The order by key also
    serves windows that follow.
    """
    others = [c for c in rows.columns if c not in (*keys, drop, "data_source", "ingestion_date")]
    newest_first = Window.partitionBy(*keys).orderBy(*([F.desc(drop)] if drop else []), *others)
    placed = rows.withColumns({
        "__place": F.row_number().over(newest_first),
        "__tied": F.rank().over(newest_first),
        "__same_drop": F.lag(drop or keys[0]).over(newest_first) == F.col(drop or keys[0]),
    })
    keyed, repeated = all_not_null(keys), F.col("__tied") < F.col("__place")
    checked = fail_if(placed, keyed & ~repeated & F.col("__same_drop"), f"{what} holds several rows for one key {tuple(keys)}")
    return checked.filter(F.when(keyed, F.col("__place") == 1).otherwise(~repeated)).drop("__place", "__tied", "__same_drop")


def fact_batch(dataset: Dataset, shaped: DataFrame) -> DataFrame:
    """The rows one drop contributes to a fact table's upsert.

    Results keep one row per (race, driver), NULLs grouping together: the
    lowest result id (NULLs last), then the smallest other values.  Other facts
    count exact repeated lines once and reject two different rows for one key.
    """
    if dataset is RESULTS:
        others = [c for c in dataset.columns if c not in ("result_id",)]
        order = [F.col("result_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]
        return dedup_by_key(shaped, ["race_id", "driver_id"], order)
    # All keys hold the race.
    return latest_lines(shaped.repartition("race_id"), dataset.merge_keys, f"drop of {dataset.name}")


def race_by_race(dataset: Dataset, raw: DataFrame) -> DataFrame:
    """Landed fact rows with the columns that the processed table takes from them, and
    every race's rows in one task.

    All keys of the facts hold the race, so whatever is grouped by one of them, or
    by race, afterwards needs no further shuffle.
    """
    taken = [c for c in raw.columns if c == "file_date" or dataset.renames.get(c, c) in dataset.columns]
    return raw.select(*taken).repartition("raceId")


def drop_batch(
    spark: SparkSession,
    raw_root: str,
    dataset: Dataset,
    file_date: str,
    data_source: str = "",
) -> DataFrame:
    """Shaped rows of one drop at that drop's load time (midnight UTC)."""
    raw = read_raw(spark, raw_root, dataset).filter(F.col("file_date") == F.lit(file_date))
    shaped = shape_drop(dataset, raw, data_source, drop_time(file_date))
    return fact_batch(dataset, shaped) if dataset.is_fact else shaped


def drop_start(file_date: Column) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` drop date column, whatever the session zone."""
    return F.to_timestamp(F.concat(file_date, F.lit(" 00:00:00+00:00")), "yyyy-MM-dd HH:mm:ssXXX")


def shape_drops(dataset: Dataset, raw: DataFrame, data_source: str) -> DataFrame:
    """Shaped rows of many drops, each stamped with its own drop's load time,
    with the drop date kept in ``__drop``."""
    df = raw.withColumn("__drop", F.col("file_date"))
    if dataset is RACES:
        df = df.withColumn("race_timestamp", race_timestamp(F.col("date"), F.col("time")))
    if dataset is DRIVERS:
        df = df.withColumn("name", full_name(F.col("name")))
    df = df.withColumnsRenamed(dataset.renames).withColumns(
        {"data_source": F.lit(data_source), "ingestion_date": drop_start(F.col("__drop"))}
    )
    return df.select(*dataset.columns, "__drop")


def processed_facts(
    spark: SparkSession,
    raw_root: str,
    dataset: Dataset,
    last_drop: str,
    data_source: str = "",
) -> DataFrame:
    """The fact table after loading every drop up to ``last_drop`` in date order,
    computed in one pass instead of one upsert per drop.

    Each drop is shaped and de-duplicated on its own, stamped with its own load
    time; then every fully non-NULL key keeps the rows of its latest drop,
    while rows with a NULL key part are kept from every drop, exactly as
    repeated upserts leave them.  The same conflicts stop the job.
    """
    raw = read_raw(spark, raw_root, dataset).filter(F.col("file_date") <= F.lit(last_drop))
    shaped = shape_drops(dataset, race_by_race(dataset, raw), data_source)
    keys = list(dataset.merge_keys)
    if dataset is not RESULTS:
        return latest_lines(shaped, keys, f"drop of {dataset.name}", "__drop").drop("__drop")
    others = [c for c in dataset.columns if c != "result_id"]
    order = [F.col("result_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]
    batches = dedup_by_key(shaped, ["__drop", "race_id", "driver_id"], order)
    # Several rows of one drop for a key already stored by an earlier drop.
    per_key = Window.partitionBy(*keys)
    per_drop_key = Window.partitionBy(*keys, "__drop")
    batches = fail_if(
        batches.withColumns(
            {"__n": F.count(F.lit(1)).over(per_drop_key), "__first": F.min("__drop").over(per_key)}
        ),
        all_not_null(keys) & (F.col("__n") > 1) & (F.col("__first") < F.col("__drop")),
        f"several source rows match one stored row on {tuple(keys)}",
    ).drop("__n", "__first")
    return latest_per_key(batches, keys, "__drop").drop("__drop")


def current_dimension(
    spark: SparkSession,
    raw_root: str,
    dataset: Dataset,
    file_date: str,
    data_source: str = "",
) -> DataFrame:
    """Distinct shaped rows of one drop of a dimension, as its loader stores them."""
    return drop_batch(spark, raw_root, dataset, file_date, data_source).distinct()
