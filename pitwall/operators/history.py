"""Row history: past versions of a keyed table as ordinary rows.

Each row version carries the table's data columns plus ``from_version``,
``to_version``, ``from_ts``, ``to_ts``, ``from_op`` and ``to_op``.  Intervals
are half-open and the ``to_*`` columns are NULL on current rows.  Recording
a snapshot closes changed and vanished rows and opens new ones; reading as
of a version or a time is a filter on the validity columns.

:class:`RowHistory` stores a history in two folders: closed row versions,
which only ever grow by appends, and current rows, the only part a new
snapshot is compared with.  A small version log and the purge cutoff sit
beside them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.merge import require_unique_keys

VALIDITY = T.StructType(
    [
        T.StructField("from_version", T.IntegerType()),
        T.StructField("to_version", T.IntegerType()),
        T.StructField("from_ts", T.TimestampType()),
        T.StructField("to_ts", T.TimestampType()),
        T.StructField("from_op", T.StringType()),
        T.StructField("to_op", T.StringType()),
    ]
)
VERSION_LOG = T.StructType(
    [T.StructField("version", T.IntegerType()), T.StructField("ts", T.TimestampType())]
)
CUTOFF = T.StructType([T.StructField("cutoff", T.TimestampType())])


def _ts(value: dt.datetime) -> F.Column:
    return F.lit(value).cast(T.TimestampType())


def start_history(snapshot: DataFrame, ts: dt.datetime, version: int = 0) -> DataFrame:
    """Adopt a table as the first version of its history."""
    return snapshot.withColumns(
        {
            "from_version": F.lit(version).cast(T.IntegerType()),
            "to_version": F.lit(None).cast(T.IntegerType()),
            "from_ts": _ts(ts),
            "to_ts": F.lit(None).cast(T.TimestampType()),
            "from_op": F.lit("bootstrap"),
            "to_op": F.lit(None).cast(T.StringType()),
        }
    )


def record(current: DataFrame, snapshot: DataFrame, keys: Sequence[str], version: int,
           ts: dt.datetime) -> DataFrame:
    """Compare the current rows of a history with the next snapshot.

    Returns the changed part of the history: unchanged current rows, current
    rows closed at ``version`` (``to_op`` 'update' if the key is still there,
    'delete' if not) and rows opened at ``version`` ('insert' for a new key,
    'update' for a changed one).  Data columns compare NULL-safely.
    """
    data = snapshot.columns
    o = current.withColumn("__o", F.lit(True)).alias("o")
    n = snapshot.withColumn("__n", F.lit(True)).alias("n")
    on = None
    for k in keys:
        part = F.col(f"o.{k}") == F.col(f"n.{k}")
        on = part if on is None else on & part
    joined = o.join(n, on, "full_outer")
    in_old = F.col("o.__o").isNotNull()
    in_new = F.col("n.__n").isNotNull()
    same = F.struct(*[F.col(f"o.{c}") for c in data]).eqNullSafe(F.struct(*[F.col(f"n.{c}") for c in data]))
    closing = in_old & (~in_new | ~same)
    opening = in_new & (~in_old | ~same)
    v = F.lit(version).cast(T.IntegerType())
    old_row = F.struct(
        *[F.col(f"o.{c}").alias(c) for c in data],
        F.col("o.from_version").alias("from_version"),
        F.when(closing, v).alias("to_version"),
        F.col("o.from_ts").alias("from_ts"),
        F.when(closing, _ts(ts)).alias("to_ts"),
        F.col("o.from_op").alias("from_op"),
        F.when(closing, F.when(in_new, F.lit("update")).otherwise(F.lit("delete"))).alias("to_op"),
    )
    new_row = F.struct(
        *[F.col(f"n.{c}").alias(c) for c in data],
        v.alias("from_version"),
        F.lit(None).cast(T.IntegerType()).alias("to_version"),
        _ts(ts).alias("from_ts"),
        F.lit(None).cast(T.TimestampType()).alias("to_ts"),
        F.when(in_old, F.lit("update")).otherwise(F.lit("insert")).alias("from_op"),
        F.lit(None).cast(T.StringType()).alias("to_op"),
    )
    both = F.array(F.when(in_old, old_row), F.when(opening, new_row))
    return joined.select(F.inline(F.filter(both, lambda r: r.isNotNull())))


def as_of_version(history: DataFrame, version: int, data: Sequence[str]) -> DataFrame:
    """The table as it was at ``version``."""
    v = F.lit(version)
    alive = (F.col("from_version") <= v) & (F.col("to_version").isNull() | (v < F.col("to_version")))
    return history.filter(alive).select(*data)


def as_of_time(history: DataFrame, ts: dt.datetime, data: Sequence[str]) -> DataFrame:
    """The table as it was at time ``ts``: the latest version at or before it."""
    t = _ts(ts)
    alive = (F.col("from_ts") <= t) & (F.col("to_ts").isNull() | (t < F.col("to_ts")))
    return history.filter(alive).select(*data)


def summary(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Per recorded version: its time, row versions opened and closed."""
    opened = history.groupBy(F.col("from_version").alias("version")).agg(F.count(F.lit(1)).alias("rows_opened"))
    closed = (
        history.filter(F.col("to_version").isNotNull())
        .groupBy(F.col("to_version").alias("version"))
        .agg(F.count(F.lit(1)).alias("rows_closed"))
    )
    return (
        versions.join(opened, "version", "left")
        .join(closed, "version", "left")
        .select(
            "version", "ts",
            F.coalesce("rows_opened", F.lit(0)).cast(T.LongType()).alias("rows_opened"),
            F.coalesce("rows_closed", F.lit(0)).cast(T.LongType()).alias("rows_closed"),
        )
    )


def purge(history: DataFrame, retain_hours: float, now: dt.datetime) -> DataFrame:
    """Drop row versions closed at or before ``now - retain_hours``."""
    cutoff = now - dt.timedelta(hours=retain_hours)
    return history.filter(F.col("to_ts").isNull() | (F.col("to_ts") > _ts(cutoff)))


class RowHistory:
    """A stored row history of a keyed table."""

    def __init__(self, spark: SparkSession, path: str, data_schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_schema = data_schema
        self.keys = list(keys)
        self.schema = T.StructType(list(data_schema.fields) + list(VALIDITY.fields))

    @property
    def data_columns(self) -> list[str]:
        return self.data_schema.fieldNames()

    def _part(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _snapshot(self, snapshot: DataFrame) -> DataFrame:
        rows = snapshot.select(*self.data_columns).distinct()
        return require_unique_keys(rows, self.keys, "snapshot")

    def start(self, snapshot: DataFrame, ts: dt.datetime) -> None:
        """Adopt ``snapshot`` as version 0, replacing any earlier history."""
        first = start_history(self._snapshot(snapshot), ts)
        first.write.mode("overwrite").parquet(f"{self.path}/current")
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.path}/closed")
        self.spark.createDataFrame([(0, ts)], VERSION_LOG).write.mode("overwrite").parquet(f"{self.path}/versions")
        self.spark.createDataFrame([], CUTOFF).write.mode("overwrite").parquet(f"{self.path}/cutoff")

    def versions(self) -> DataFrame:
        return self._part("versions", VERSION_LOG)

    def apply(self, snapshot: DataFrame, version: int, ts: dt.datetime) -> None:
        """Record the next snapshot as ``version`` taken at ``ts``."""
        changed = record(self._part("current", self.schema), self._snapshot(snapshot), self.keys, version, ts)
        changed = changed.checkpoint(eager=True)
        changed.filter(F.col("to_version").isNotNull()).write.mode("append").parquet(f"{self.path}/closed")
        changed.filter(F.col("to_version").isNull()).write.mode("overwrite").parquet(f"{self.path}/current")
        self.spark.createDataFrame([(version, ts)], VERSION_LOG).write.mode("append").parquet(
            f"{self.path}/versions"
        )

    def read(self) -> DataFrame:
        """Every row version, closed and current."""
        return self._part("closed", self.schema).unionByName(self._part("current", self.schema))

    def cutoff(self) -> DataFrame:
        return self._part("cutoff", CUTOFF)

    def purge(self, retain_hours: float, now: dt.datetime) -> None:
        """Drop expired row versions and keep the cutoff, so that later reads
        of older points fail instead of returning a partial table."""
        cutoff = self.spark.createDataFrame([(now - dt.timedelta(hours=retain_hours),)], CUTOFF)
        # A later purge may retain more, but what an earlier one removed stays gone.
        latest = self.cutoff().unionByName(cutoff).agg(F.max("cutoff").alias("cutoff")).checkpoint(eager=True)
        latest.write.mode("overwrite").parquet(f"{self.path}/cutoff")
        kept = purge(self._part("closed", self.schema), retain_hours, now).checkpoint(eager=True)
        kept.write.mode("overwrite").parquet(f"{self.path}/closed")

    def _check_point(self, condition_ok: DataFrame, message: str) -> None:
        if condition_ok.isEmpty():
            raise ValueError(message)

    def as_of_version(self, version: int) -> DataFrame:
        """The table at ``version``; an unknown or purged version is an error."""
        known = self.versions().filter(F.col("version") == F.lit(version))
        self._check_point(known, f"version {version} was never recorded")
        cut = self.cutoff().join(known, F.col("ts") < F.col("cutoff"))
        if not cut.isEmpty():
            raise ValueError(f"version {version} is older than the purge cutoff")
        return as_of_version(self.read(), version, self.data_columns)

    def as_of_time(self, ts: dt.datetime) -> DataFrame:
        """The table at time ``ts``; a time before the first version or before
        the purge cutoff is an error."""
        t = _ts(ts)
        self._check_point(self.versions().filter(F.col("ts") <= t), f"{ts} is before the first version")
        if not self.cutoff().filter(t < F.col("cutoff")).isEmpty():
            raise ValueError(f"{ts} is older than the purge cutoff")
        return as_of_time(self.read(), ts, self.data_columns)

    def summary(self) -> DataFrame:
        return summary(self.read(), self.versions())
