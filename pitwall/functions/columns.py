"""Column expressions shared by the loaders and reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text layout of a race start, after joining the date and the time of day.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def drop_time(file_date: str) -> dt.datetime:
    """Midnight UTC of a drop date, the audit time of a load of that drop."""
    day = dt.date.fromisoformat(file_date)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def audit_time(now: dt.datetime | None) -> Column:
    """``now`` as a timestamp literal, or the query's current time when absent."""
    return F.current_timestamp() if now is None else F.lit(now).cast(T.TimestampType())


def with_ingestion_date(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one audit time for the whole query."""
    return df.withColumn("ingestion_date", audit_time(now))


def with_lineage(df: DataFrame, data_source: str, file_date: str | None) -> DataFrame:
    """Add the constant lineage columns ``data_source`` and, if given, ``file_date``."""
    columns = {"data_source": F.lit(data_source).cast(T.StringType())}
    if file_date is not None:
        columns["file_date"] = F.lit(file_date).cast(T.StringType())
    return df.withColumns(columns)


def race_timestamp(date: Column, time: Column) -> Column:
    """Race start from a date and an ``HH:mm:ss`` text, read in UTC whatever the
    session zone; NULL when either is missing, when the time is the raw null
    marker, or when it does not parse."""
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time, F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT + " XXX"))


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp's UTC calendar day, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast(T.IntegerType()))
    return F.date_format(day, "yyyy-MM-dd")


def full_name(name: Column) -> Column:
    """``forename surname`` from the nested name; NULL if the struct or a part is NULL.

    ``concat`` (not ``concat_ws``) keeps a missing part NULL, and nothing is trimmed.
    """
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def clock_to_ms(text: Column) -> Column:
    """Milliseconds from ``m:ss.mmm`` or ``ss.mmm`` text; NULL if unparseable.

    Seconds may carry up to three decimals.  Empty strings and the raw null
    marker do not match and give NULL.
    """
    pattern = r"^(?:(\d+):)?(\d{1,2})(?:\.(\d{1,3}))?$"
    trimmed = F.trim(text)
    matched = trimmed.rlike(pattern)
    minutes = F.regexp_extract(trimmed, pattern, 1)
    seconds = F.regexp_extract(trimmed, pattern, 2)
    fraction = F.regexp_extract(trimmed, pattern, 3)
    minute_ms = F.when(minutes == "", F.lit(0)).otherwise(minutes.cast("int")) * 60000
    second_ms = seconds.cast("int") * 1000
    fraction_ms = F.when(fraction == "", F.lit(0)).otherwise(
        F.rpad(fraction, 3, "0").cast("int")
    )
    return F.when(matched, minute_ms + second_ms + fraction_ms).cast(T.IntegerType())


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of a qualifying or lap time written ``m:ss.mmm``."""
    pattern = r"^\d+:\d{1,2}(?:\.\d{1,3})?$"
    return F.when(F.trim(text).rlike(pattern), clock_to_ms(text))


def truncate_to_int(value: Column) -> Column:
    """Drop the fraction toward zero (5.5 gives 5, -5.5 gives -5)."""
    return value.cast(T.IntegerType())


def top_ten_score(position: Column, tenth_place_points: int = 0) -> Column:
    """Era-neutral score of a top-ten finish: places 1 to 9 score ``11 - position``;
    tenth place scores ``tenth_place_points`` (0 by default)."""
    return (
        F.when(position == 10, F.lit(tenth_place_points))
        .when(position.isNotNull(), F.lit(11) - position)
        .cast(T.IntegerType())
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast columns to a stored table's schema, by name."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
