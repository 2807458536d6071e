"""Stored tables of the processed and presentation layers, as partitioned
Parquet folders below one root: ``<root>/<layer>/<table>``.

Writes are whole-table replaces or keyed upserts.  A table whose spec names its
keys takes an upsert as a further load beside the stored ones, and a read keeps
each key's rows of its latest load, so a small drop with corrections all over the
table rewrites none of it.  For other tables an upsert reads only the
partitions the incoming rows touch, merges them and writes them back with
dynamic partition overwrite, so partitions outside the batch keep their
files; the old files of a touched partition are replaced only when the write
commits.  A table without partitions is merged into a reliable checkpoint
(in the shared ``spark.checkpoint.dir``) before its files are replaced.  Plain Parquet has no multi-writer isolation: one job at a time
may write a table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.merge import all_not_null
from pitwall.session import new_workspace

#: Races in the narrowest fact partitions.  One folder per race would give many
#: tiny files and a huge partition count at scale; id ranges keep files large
#: while a weekly batch still touches only a few partitions.
RACES_PER_PARTITION = 100

#: Partitions between one race id and its double, from which on ranges get wider.
PARTITIONS_PER_DOUBLING = 16

#: Partition value used for rows whose race id is NULL.
NO_RACE_PARTITION = -1

#: Outer partition column of tables with keys: 0 for the first load, then one more for every upsert.
LOAD = "load_number"

#: Partition value of all rows of later loads: they are few, and one folder for each range would cost more than it saves.
ALL_RACES = -2


def race_partition(race_id: Column, width: int = RACES_PER_PARTITION) -> Column:
    """Partition of a fact row: its race id range; NULL ids share one partition.

    Ranges hold ``width`` ids at first and twice as many after every doubling of the
    id, so the number of partitions grows with the logarithm of the number of races.
    """
    part = F.floor(race_id / F.lit(width))
    digits = F.length(F.bin(F.greatest(part, F.lit(0))))
    doublings = F.greatest(digits - F.length(F.bin(F.lit(PARTITIONS_PER_DOUBLING))), F.lit(0))
    wider = PARTITIONS_PER_DOUBLING * doublings + F.floor(part / F.pow(F.lit(2), doublings))
    return F.coalesce(wider, F.lit(NO_RACE_PARTITION)).cast(T.IntegerType())


def _partition_key(value: Column) -> Column:
    """A partition value as text, with NULL mapped to a marker no value takes."""
    return F.coalesce(value.cast(T.StringType()), F.lit("\u0000null"))


def by_partition(df: DataFrame, column: str) -> DataFrame:
    """Group rows by their output partition before a partitioned write, so each
    partition gets few files; adaptive execution splits a skewed partition
    across tasks and merges small ones."""
    return df.hint("rebalance", column)


@dataclass(frozen=True)
class TableSpec:
    """Layout of one stored table."""

    name: str
    layer: str
    schema: T.StructType
    partition_column: str | None = None
    # How to compute the partition column when it is not a data column.
    partition_expr: Callable[[], Column] | None = None
    # Merge keys of a table whose upserts are stored as further loads, and the column that
    # tells the drop a row came with: a later load of a drop replaces its rows without a key.
    keys: tuple[str, ...] = ()
    drop_column: str | None = None

    @property
    def helper_partition(self) -> bool:
        return self.partition_expr is not None

    def storage_schema(self) -> T.StructType:
        helpers = [LOAD] if self.keys else []
        if self.helper_partition:
            helpers.append(self.partition_column)
        return T.StructType(list(self.schema.fields) + [T.StructField(h, T.IntegerType()) for h in helpers])

    def partitioning(self) -> list[str]:
        return ([LOAD] if self.keys else []) + ([self.partition_column] if self.partition_column else [])


class Store:
    """The stored tables of one lakehouse root."""

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[TableSpec]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {s.name: s for s in specs}
        self._known: set[str] = set()

    def path(self, name: str) -> str:
        spec = self.specs[name]
        return f"{self.root}/{spec.layer}/{name}"

    def exists(self, name: str) -> bool:
        if name in self._known:
            return True
        try:
            self._read_stored(name)
        except AnalysisException:
            return False
        self._known.add(name)
        return True

    def _read_stored(self, name: str) -> DataFrame:
        spec = self.specs[name]
        return self.spark.read.schema(spec.storage_schema()).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Current rows of a stored table, in its declared column order."""
        spec = self.specs[name]
        return self._current(name)[0].select(*spec.schema.fieldNames())

    def _current(self, name: str) -> tuple[DataFrame, int]:
        """Stored rows, with their partition columns, that no later load has replaced; and the last load's number."""
        spec, rows = self.specs[name], self._read_stored(name)
        if not spec.keys:
            return rows, 0
        loads = {int(re.search(f"/{LOAD}=(\\d+)/", file)[1]) for file in rows.inputFiles()} - {0}
        if not loads:
            return rows, 0
        # Read by their own folders, the later loads have a known size, so Spark can send their
        # keys to the stored rows instead of shuffling these.
        reader = self.spark.read.schema(spec.storage_schema()).option("basePath", self.path(name))
        later = reader.parquet(*(f"{self.path(name)}/{LOAD}={n}" for n in sorted(loads)))
        keyed = all_not_null(spec.keys)
        by_key = later.filter(keyed).groupBy(*spec.keys).agg(F.max(LOAD).alias("__latest"))
        # One row per drop.
        by_drop = F.broadcast(later.groupBy(spec.drop_column).agg(F.max(LOAD).alias("__again")))
        joined = rows.join(by_key, list(spec.keys), "left").join(by_drop, spec.drop_column, "left")
        newest = F.coalesce(F.when(keyed, F.col("__latest")).otherwise(F.col("__again")), F.lit(0))
        return joined.filter(F.col(LOAD) >= newest).select(*rows.columns), max(loads)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def _with_partition(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        out = df.select(*spec.schema.fieldNames())
        if spec.helper_partition:
            out = out.withColumn(spec.partition_column, spec.partition_expr())
        return out

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (created if absent)."""
        self._write(name, df, "overwrite")

    def create(self, name: str, df: DataFrame) -> None:
        """Create the table from ``df``; fails if it already exists."""
        self._write(name, df, "errorifexists")

    def _write(self, name: str, df: DataFrame, mode: str, load: int = 0) -> None:
        spec = self.specs[name]
        rows = self._with_partition(spec, df)
        if spec.keys:
            rows = rows.withColumn(LOAD, F.lit(load))
        if load:
            rows = rows.withColumn(spec.partition_column, F.lit(ALL_RACES))
        if spec.partition_column:
            writer = by_partition(rows, spec.partition_column).write.mode(mode)
            writer = writer.partitionBy(*spec.partitioning())
        else:
            writer = rows.write.mode(mode)
        writer.parquet(self.path(name))
        self._known.add(name)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the partitions that ``df`` has rows in."""
        spec = self.specs[name]
        rows = self._with_partition(spec, df)
        if spec.keys:
            rows = rows.withColumn(LOAD, F.lit(0))
            if self.exists(name) and self._current(name)[1]:
                # Rows of later loads would outlive their partition: make all loads one first.
                self.replace(name, self.read(name).checkpoint(eager=True))
        writer = by_partition(rows, spec.partition_column).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*spec.partitioning())
        writer.parquet(self.path(name))
        self._known.add(name)

    def upsert(
        self,
        name: str,
        source: DataFrame,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        whole_rows: bool = False,
    ) -> None:
        """Apply ``merge(stored_rows, source)`` to the partitions ``source`` touches.

        ``merge`` receives only the stored rows of the touched partitions, in a
        table with keys only those with a key of ``source`` (or
        None when the table does not exist yet) and returns their next state.
        The partition has to follow from the merge key, so that a stored row
        with a matching key lies in a touched partition.  The source is
        computed once, into a new folder below the shared root.

        ``whole_rows`` says that ``merge`` replaces a matched row by the whole source
        row, as ``upsert_all`` does.  A further load does that by itself, so in a table
        with keys ``merge`` then receives only stored rows that several source rows match.
        """
        spec = self.specs[name]
        staged = self._with_partition(spec, source)
        if not self.exists(name):
            merged = merge(None, staged.drop(spec.partition_column) if spec.helper_partition else staged)
            self.create(name, merged)
            return
        # Read back from files, the source has a known size, so Spark can send a small
        # batch to the stored rows instead of shuffling them.
        folder = new_workspace(self.spark, "upsert")
        staged.write.parquet(folder)
        staged = self.spark.read.schema(staged.schema).parquet(folder)
        part = spec.partition_column
        if spec.keys:
            matching = staged.select(*spec.keys, part)
            if whole_rows:
                repeated = all_not_null(spec.keys) & (F.col("count") > 1)
                matching = matching.groupBy(*matching.columns).count().filter(repeated)
            # A list bounded by the table's partition count, not by its data.
            touched = [r[part] for r in matching.select(part).distinct().collect()]
            stored, last = self._current(name)
            # Without a partition to look into, the stored files are not read.
            known = stored.filter(F.col(part).isin([*touched, ALL_RACES] if touched else []))
            known = known.join(matching.select(*spec.keys).distinct(), list(spec.keys), "left_semi")
            merged = merge(known.select(*spec.schema.fieldNames()), staged.select(*spec.schema.fieldNames()))
            self._write(name, merged, "append", last + 1)
            return
        stored = self._read_stored(name)
        if part is None:
            narrowed = stored
        else:
            # One row per touched partition: bounded by the table's partition
            # count, not by its data, so it is safe to broadcast.
            touched = staged.select(part).distinct()
            # Plain equality on a NULL-aware key keeps dynamic partition
            # pruning (a null-safe comparison would disable it), so only the
            # touched partitions' files are read.
            narrowed = stored.join(
                F.broadcast(touched.select(_partition_key(F.col(part)).alias("__part"))),
                _partition_key(stored[part]) == F.col("__part"),
                "left_semi",
            )
        narrowed = narrowed.select(*spec.schema.fieldNames())
        merged = merge(narrowed, staged.select(*spec.schema.fieldNames()))
        # Dynamic overwrite replaces the touched partitions only when the job
        # commits, after every read of them, so the merge may read the
        # partitions it rewrites.  Lineage starts at the stored files.
        result = self._with_partition(spec, merged)
        if part is not None:
            writer = by_partition(result, part).write.mode("overwrite")
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(part)
        else:
            # A table without partitions is rewritten whole: materialize the
            # merge in the shared checkpoint folder before replacing its files.
            writer = result.checkpoint(eager=True).write.mode("overwrite")
        writer.parquet(self.path(name))
