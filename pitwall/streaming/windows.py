"""Weekly batch windows: label rows with the weekly batch their file landed in.

Windows are consecutive 168-hour intervals anchored at a Sunday 20:00 UTC, so
every window starts on a Sunday evening.  A row exactly at a window start
belongs to the window that starts then.  ``assign_batch`` is a plain column
expression on ``window()``, so it works on a table and on a stream alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import ALL_DATASETS
from pitwall.functions.columns import utc_date_text
from pitwall.sources.raw import read_raw

#: Start of one weekly window; all others follow at 168-hour steps.
WINDOW_ANCHOR = dt.datetime(2021, 3, 14, 20, 0, tzinfo=dt.timezone.utc)
WINDOW_HOURS = 168


def window_offset(anchor: dt.datetime = WINDOW_ANCHOR, hours: int = WINDOW_HOURS) -> str:
    """``window()`` start offset that aligns its windows with ``anchor``
    (windows count from the Unix epoch)."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    seconds = int((anchor - epoch).total_seconds()) % (hours * 3600)
    return f"{seconds} seconds"


def assign_batch(df: DataFrame, ts: str = "landed_at", anchor: dt.datetime = WINDOW_ANCHOR,
                 hours: int = WINDOW_HOURS) -> DataFrame:
    """Add ``batch_date``: the UTC date of the end of the row's weekly window."""
    length = f"{hours} hours"
    weekly = F.window(F.col(ts), length, length, window_offset(anchor, hours))
    return df.withColumn("batch_date", utc_date_text(weekly.getField("end")))


def weekly_batch_windows(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows per raw dataset, drop and weekly landing batch, over all eight tables."""
    out = None
    for dataset in ALL_DATASETS:
        rows = assign_batch(read_raw(spark, raw_root, dataset).select("file_date", "landed_at"))
        counted = rows.groupBy("file_date", "batch_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(dataset.raw_name).alias("dataset"), "file_date", "batch_date", "rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out
