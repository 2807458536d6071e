"""Raw rows kept as they land, so that results can be derived from all of them.

Every micro-batch replaces its own partition, so one that runs again after a
failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import Dataset


class LandedTables:
    """Landed rows below ``root``, one table per dataset; jobs read it like a folder of raw tables.

    With ``range_of``, a table is also partitioned by that integer column
    (``range``), and :meth:`touched_by` narrows reads to the ranges of one batch.
    """

    def __init__(self, root: str, range_of: Column | None = None):
        self.root = root.rstrip("/")
        self.range_of = range_of if range_of is not None else F.lit(0)
        self.batch: int | None = None
        self.drop: str | None = None

    def path(self, dataset: Dataset) -> str:
        return f"{self.root}/{dataset.raw_name}"

    def land(self, dataset: Dataset, rows: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch's rows."""
        tagged = rows.withColumns({"batch": F.lit(batch_id).cast(T.LongType()), "range": self.range_of})
        writer = tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch", "range").parquet(self.path(dataset))

    def touched_by(self, batch_id: int) -> LandedTables:
        """The same tables, read only where the batch has rows."""
        narrowed = LandedTables(self.root, self.range_of)
        narrowed.batch = batch_id
        return narrowed

    def of_drop(self, drop: str) -> LandedTables:
        """The same tables, with the rows of one drop only."""
        narrowed = LandedTables(self.root, self.range_of)
        narrowed.drop = drop
        return narrowed

    def read(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        fields = [*dataset.raw_schema.fields, T.StructField("batch", T.LongType()), T.StructField("range", T.IntegerType())]
        try:
            rows = spark.read.schema(T.StructType(fields)).parquet(self.path(dataset))
        except AnalysisException:
            return spark.createDataFrame([], T.StructType(fields))
        if self.drop is not None:
            rows = rows.filter(F.col("file_date") == F.lit(self.drop))
        if self.batch is None:
            return rows
        return rows.join(rows.filter(F.col("batch") == self.batch).select("range").distinct(), "range", "left_semi")
