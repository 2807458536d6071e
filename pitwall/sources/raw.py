"""Landed raw drops: one Parquet table per raw dataset, every row tagged with
the drop folder it came from (``file_date``) and when its file landed.

Reads always use the dataset's explicit schema, so a filter on ``file_date``
is pushed into the Parquet scan and only the needed columns are read.

Every job takes its raw input as ``raw_root``: the folder of landed Parquet
tables, or a source object with the methods ``read(spark, dataset)``,
``read_drop(spark, dataset, drop)`` and ``drops(spark)``, such as
:class:`pitwall.sources.files.DropFolders` for dated folders of CSV and JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import ALL_DATASETS, Dataset


def raw_path(root: str, dataset: Dataset) -> str:
    return f"{root.rstrip('/')}/{dataset.raw_name}.parquet"


def read_raw(spark: SparkSession, root, dataset: Dataset) -> DataFrame:
    """Every landed row of a raw dataset, all drops."""
    if not isinstance(root, str):
        return root.read(spark, dataset).select(*dataset.raw_schema.fieldNames())
    return spark.read.schema(dataset.raw_schema).parquet(raw_path(root, dataset))


def read_drop(spark: SparkSession, root: str, dataset: Dataset, file_date: str) -> DataFrame:
    """The rows of one drop of a raw dataset (empty when the drop has none)."""
    if not isinstance(root, str):
        return root.read_drop(spark, dataset, file_date).select(*dataset.raw_schema.fieldNames())
    return read_raw(spark, root, dataset).filter(F.col("file_date") == F.lit(file_date))


def drops_up_to(spark: SparkSession, root, last_drop: str | None = None,
                datasets: Sequence[Dataset] = ALL_DATASETS) -> list[str]:
    """Drop dates present in any of ``datasets``, in date order, up to
    ``last_drop``.  The result is one short string per weekly drop."""
    if not isinstance(root, str):
        return [d for d in root.drops(spark) if last_drop is None or d <= last_drop]
    dates = None
    for dataset in datasets:
        part = read_raw(spark, root, dataset).select("file_date")
        dates = part if dates is None else dates.unionByName(part)
    if last_drop is not None:
        dates = dates.filter(F.col("file_date") <= F.lit(last_drop))
    rows = dates.distinct().orderBy("file_date").collect()
    return [row.file_date for row in rows if row.file_date is not None]
