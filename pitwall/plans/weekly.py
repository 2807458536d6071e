"""The weekly job: load one raw drop into the processed layer, then refresh
the presentation layer for what the drop touched.

:class:`Lakehouse` owns the twelve stored tables below one root.  A drop is
processed in dependency order: the eight loaders, then race results, then
driver and team standings of the seasons the drop touched, then calculated
results.  Each write touches only the partitions the drop reaches.

The module-level functions run the job over the landed raw tables in a
fresh folder below the shared root and return a stored table or the stored
row counts.  They read the whole raw tables and replay every drop up to the
requested one, in date order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from pitwall.datasets import (
    ALL_DATASETS,
    BY_NAME,
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    LAST_DROP,
    RACES,
    RESULTS,
    Dataset,
)
from pitwall.functions.columns import drop_time
from pitwall.operators.differences import changed_rows
from pitwall.operators.merge import merge_columns, upsert_all, without_reload
from pitwall.operators.quality import column_profile
from pitwall.plans import derived
from pitwall.plans.audits import split_results
from pitwall.plans.ingest import fact_batch, shape_drop
from pitwall.session import new_workspace
from pitwall.sources.raw import drops_up_to, read_drop
from pitwall.tables import Store, TableSpec, race_partition

PROCESSED_TABLES = tuple(d.name for d in ALL_DATASETS)
PRESENTATION_TABLES = ("race_results", "driver_standings", "team_standings", "calculated_race_results")
ALL_TABLES = PROCESSED_TABLES + PRESENTATION_TABLES

_EXTRA_TYPES = {
    "race_timestamp": T.TimestampType(),
    "ingestion_date": T.TimestampType(),
    "data_source": T.StringType(),
    "file_date": T.StringType(),
}


def processed_schema(dataset: Dataset) -> T.StructType:
    """Column types of a processed table, from its raw schema and renames."""
    raw_types = {f.name: f.dataType for f in dataset.data_schema.fields}
    by_new_name = {dataset.renames.get(n, n): t for n, t in raw_types.items()}
    if dataset is DRIVERS:
        by_new_name["name"] = T.StringType()
    by_new_name.update(_EXTRA_TYPES)
    return T.StructType([T.StructField(c, by_new_name[c]) for c in dataset.columns])


def _fact_partition() -> F.Column:
    return race_partition(F.col("race_id"))


def table_specs() -> list[TableSpec]:
    specs = []
    for dataset in ALL_DATASETS:
        schema = processed_schema(dataset)
        if dataset.is_fact:
            keys = tuple(dataset.merge_keys)
            specs.append(
                TableSpec(dataset.name, "processed", schema, "race_range", _fact_partition, keys, drop_column(schema.names))
            )
        else:
            specs.append(TableSpec(dataset.name, "processed", schema, dataset.partition_by))
    specs += [
        TableSpec(
            "race_results", "presentation", derived.RACE_RESULTS_SCHEMA, "race_range", _fact_partition,
            derived.RACE_RESULTS_KEYS, "file_date",
        ),
        TableSpec("driver_standings", "presentation", derived.DRIVER_STANDINGS_SCHEMA, "race_year"),
        TableSpec("team_standings", "presentation", derived.TEAM_STANDINGS_SCHEMA, "race_year"),
        TableSpec(
            "calculated_race_results", "presentation", derived.CALCULATED_SCHEMA,
            "race_range", _fact_partition, derived.CALCULATED_KEYS, "updated_date",
        ),
    ]
    return specs


def drop_column(columns: Sequence[str]) -> str:
    """The column that tells the drop a stored row came with: its drop date, or its load time where it has none."""
    return "file_date" if "file_date" in columns else "ingestion_date"


def of_drop(table: DataFrame, file_date: str) -> Column:
    """Whether a stored row came with the drop."""
    column = drop_column(table.columns)
    return F.col(column) == F.lit(file_date if column == "file_date" else drop_time(file_date))


def reloading_upsert(keys: Sequence[str], file_date: str) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """An upsert of one drop's rows that changes nothing when the drop is loaded again."""

    def merge(target: DataFrame | None, source: DataFrame) -> DataFrame:
        if target is not None:
            target = without_reload(target, keys, of_drop(target, file_date))
        return upsert_all(target, source, keys)

    return merge


class Lakehouse:
    """Processed and presentation tables of one root, kept current drop by drop."""

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        root: str,
        data_source: str = "",
        circuit_id_below: int | None = derived.CIRCUIT_ID_LIMIT,
        tenth_place_points: int = 0,
        quarantine: bool = False,
    ):
        self.spark = spark
        self.raw_root = raw_root
        self.store = Store(spark, root, table_specs())
        self.data_source = data_source
        self.circuit_id_below = circuit_id_below
        self.tenth_place_points = tenth_place_points
        self.quarantine = quarantine

    # -- processed layer -------------------------------------------------
    def load(self, dataset: Dataset, file_date: str, fresh: bool = False,
             has_rows: bool | None = None) -> bool:
        """Load one drop of one dataset.  Dimensions replace their table; facts
        upsert on their keys.  A drop without rows changes nothing (unless
        ``fresh``, which starts the table over).  Returns whether it had rows."""
        raw = read_drop(self.spark, self.raw_root, dataset, file_date)
        if dataset is RESULTS and self.quarantine:
            raw = self._set_aside_bad_results(raw, file_date)
        # A fact batch without rows touches no partition, so only a dimension
        # needs the probe: replacing it with an empty drop would wipe it.
        if dataset.is_fact or fresh:
            has_rows = True
        elif has_rows is None:
            has_rows = not raw.isEmpty()
        if not has_rows:
            return False
        shaped = shape_drop(dataset, raw, self.data_source, drop_time(file_date))
        if not dataset.is_fact:
            self.store.replace(dataset.name, shaped)
        elif fresh:
            self.store.replace(dataset.name, fact_batch(dataset, shaped))
        else:
            keys = dataset.merge_keys
            self.store.upsert(dataset.name, fact_batch(dataset, shaped), reloading_upsert(keys, file_date), whole_rows=True)
        return has_rows

    def _set_aside_bad_results(self, raw: DataFrame, file_date: str) -> DataFrame:
        """Store the drop's unloadable results in the quarantine table (its
        partition for this drop is replaced, so a re-run adds nothing) and
        return the good rows."""
        good, bad = split_results(raw)
        (
            bad.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_date")
            .parquet(self.quarantine_path)
        )
        return good

    @property
    def quarantine_path(self) -> str:
        return f"{self.store.root}/quarantine/results"

    def quarantined(self) -> DataFrame:
        """Raw results set aside by the loads, with the reason."""
        schema = T.StructType(list(RESULTS.raw_schema.fields) + [T.StructField("reason", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.quarantine_path).select(*schema.fieldNames())

    def _dimensions_with_rows(self, datasets: Sequence[Dataset], file_date: str) -> set[str]:
        """Names of the dimensions whose drop has rows, found in one small job
        (at most one row per dimension reaches the Spark driver)."""
        probes = [
            read_drop(self.spark, self.raw_root, d, file_date).limit(1).select(F.lit(d.name).alias("name"))
            for d in datasets
            if not d.is_fact
        ]
        if not probes:
            return set()
        union = probes[0]
        for probe in probes[1:]:
            union = union.unionByName(probe)
        return {r.name for r in union.collect()}

    def ingest(self, file_date: str, fresh: bool = False, datasets: Iterable[Dataset] = ALL_DATASETS) -> None:
        """Run the loaders for one drop, dimensions first."""
        datasets = list(datasets)
        present = set() if fresh else self._dimensions_with_rows(datasets, file_date)
        for dataset in datasets:
            self.load(dataset, file_date, fresh, has_rows=dataset.name in present)

    # -- presentation layer ----------------------------------------------
    def _dimension(self, dataset: Dataset, file_date: str) -> DataFrame:
        """The drop's own rows of a dimension; none if the drop left the stored table as it was."""
        stored = self.store.read(dataset.name)
        return stored.filter(of_drop(stored, file_date)).distinct()

    def refresh_race_results(self, file_date: str, fresh: bool = False) -> None:
        batch = derived.race_results(
            self.store.read("results"),
            self._dimension(RACES, file_date),
            self._dimension(CIRCUITS, file_date),
            self._dimension(DRIVERS, file_date),
            self._dimension(CONSTRUCTORS, file_date),
            file_date=file_date,
            circuit_id_below=self.circuit_id_below,
            now=drop_time(file_date),
        )
        if fresh:
            self.store.replace("race_results", batch)
            return
        keys = derived.RACE_RESULTS_KEYS
        self.store.upsert("race_results", batch, reloading_upsert(keys, file_date), whole_rows=True)

    def refresh_standings(self, file_date: str, fresh: bool = False) -> None:
        """Recompute the seasons the drop touched, in full, and upsert them."""
        touched = derived.affected_seasons(self.store.read("race_results"), file_date)
        # Both standings are made from these rows: kept on disk, they are derived once.
        touched = touched.select(*derived.STANDINGS_INPUT).persist(StorageLevel.DISK_ONLY)
        try:
            for name, rows, keys in (
                ("driver_standings", derived.driver_standings(touched), derived.DRIVER_STANDINGS_KEYS),
                ("team_standings", derived.team_standings(touched), derived.TEAM_STANDINGS_KEYS),
            ):
                if fresh:
                    self.store.replace(name, rows)
                else:
                    self.store.upsert(name, rows, lambda t, s, k=keys: upsert_all(t, s, k, null_safe=True))
        finally:
            touched.unpersist()

    def refresh_calculated(self, file_date: str, fresh: bool = False) -> None:
        now = drop_time(file_date)
        batch = derived.calculated_batch(
            self.store.read("results"),
            self._dimension(DRIVERS, file_date),
            self._dimension(CONSTRUCTORS, file_date),
            self._dimension(RACES, file_date),
            file_date=file_date,
            now=now,
            tenth_place_points=self.tenth_place_points,
        )
        if fresh:
            self.store.replace("calculated_race_results", batch)
            return

        def merge(target: DataFrame | None, source: DataFrame) -> DataFrame:
            if target is None:
                return source
            return merge_columns(
                target, source, derived.CALCULATED_KEYS,
                update=derived.calculated_update(now), insert=derived.calculated_insert(now),
            )

        self.store.upsert("calculated_race_results", batch, merge)

    # -- whole job ---------------------------------------------------------
    def process(self, file_date: str, fresh: bool = False) -> None:
        """Ingest one drop, then refresh the presentation tables for it."""
        self.ingest(file_date, fresh)
        self.refresh_race_results(file_date, fresh)
        self.refresh_standings(file_date, fresh)
        self.refresh_calculated(file_date, fresh)

    def rebuild(self, file_dates: Sequence[str]) -> None:
        """Start every table over, then replay the drops in date order."""
        for i, file_date in enumerate(sorted(file_dates)):
            self.process(file_date, fresh=(i == 0))

    def row_counts(self, names: Sequence[str] = ALL_TABLES) -> DataFrame:
        """Stored row count of each table, as a lazy DataFrame."""
        counts = None
        for name in names:
            one = self.store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            counts = one if counts is None else counts.unionByName(one)
        return counts


def _open(spark: SparkSession, raw_root: str, data_source: str = "") -> Lakehouse:
    return Lakehouse(spark, raw_root, new_workspace(spark, "lakehouse"), data_source)


def _replay(house: Lakehouse, last_drop: str, step, datasets: Sequence[Dataset] = ALL_DATASETS) -> None:
    drops = drops_up_to(house.spark, house.raw_root, last_drop, datasets)
    for i, file_date in enumerate(drops):
        step(file_date, i == 0)


def load_dimension(spark: SparkSession, raw_root: str, name: str, file_date: str = LAST_DROP,
                   data_source: str = "") -> DataFrame:
    """Load one drop of a dimension into a fresh processed table and read it back."""
    house = _open(spark, raw_root, data_source)
    house.load(BY_NAME[name], file_date, fresh=True)
    return house.store.read(name)


def load_circuits(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """The processed circuits table after loading one drop."""
    return load_dimension(spark, raw_root, "circuits", file_date)


def load_races(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """The processed races table after loading one drop (stored by season)."""
    return load_dimension(spark, raw_root, "races", file_date)


def load_constructors(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """The processed constructors table after loading one drop."""
    return load_dimension(spark, raw_root, "constructors", file_date)


def load_drivers(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """The processed drivers table after loading one drop."""
    return load_dimension(spark, raw_root, "drivers", file_date)


def load_fact(spark: SparkSession, raw_root: str, name: str, last_drop: str = LAST_DROP,
              data_source: str = "") -> DataFrame:
    """Upsert every drop up to ``last_drop`` into a fresh fact table and read it back."""
    house = _open(spark, raw_root, data_source)
    dataset = BY_NAME[name]
    _replay(house, last_drop, lambda d, first: house.load(dataset, d, fresh=first), [dataset])
    return house.store.read(name)


def load_results(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """The processed results table after upserting every drop up to ``last_drop``."""
    return load_fact(spark, raw_root, "results", last_drop)


def load_pit_stops(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """The processed pit-stop table after upserting every drop up to ``last_drop``."""
    return load_fact(spark, raw_root, "pit_stops", last_drop)


def load_lap_times(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """The processed lap-time table after upserting every drop up to ``last_drop``."""
    return load_fact(spark, raw_root, "lap_times", last_drop)


def load_qualifying(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """The processed qualifying table after upserting every drop up to ``last_drop``."""
    return load_fact(spark, raw_root, "qualifying", last_drop)


def ingest_batch(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Stored row counts of the eight processed tables after loading ``file_date``
    on top of every earlier drop."""
    house = _open(spark, raw_root)
    _replay(house, file_date, lambda d, first: house.ingest(d, fresh=first))
    return house.row_counts(PROCESSED_TABLES)


def loaded_columns(spark: SparkSession, raw_root, file_date: str = LAST_DROP) -> DataFrame:
    """A profile of every column of the eight processed tables after loading every
    drop up to ``file_date``; equal profiles show that two sources hold the same values."""
    house = _open(spark, raw_root)
    _replay(house, file_date, lambda d, first: house.ingest(d, fresh=first))
    profiles = [
        column_profile(house.store.read(name)).select(F.lit(name).alias("table_name"), "*") for name in PROCESSED_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


_RESULTS_AND_DIMENSIONS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS)


def _presentation_house(spark: SparkSession, raw_root: str, last_drop: str, with_standings: bool,
                        with_race_results: bool, with_calculated: bool) -> Lakehouse:
    house = _open(spark, raw_root)

    def step(file_date: str, first: bool) -> None:
        house.ingest(file_date, first, _RESULTS_AND_DIMENSIONS)
        if with_race_results:
            house.refresh_race_results(file_date, first)
        if with_standings:
            house.refresh_standings(file_date, first)
        if with_calculated:
            house.refresh_calculated(file_date, first)

    _replay(house, last_drop, step, _RESULTS_AND_DIMENSIONS)
    return house


def race_results_table(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Stored race results after processing every drop up to ``last_drop``."""
    house = _presentation_house(spark, raw_root, last_drop, False, True, False)
    return house.store.read("race_results")


def affected_season_rows(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Stored race-results rows of every season the drop touched."""
    house = _presentation_house(spark, raw_root, file_date, False, True, False)
    return derived.affected_seasons(house.store.read("race_results"), file_date)


def driver_standings_table(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Stored driver standings after processing every drop up to ``last_drop``."""
    house = _presentation_house(spark, raw_root, last_drop, True, True, False)
    return house.store.read("driver_standings")


def team_standings_table(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Stored team standings after processing every drop up to ``last_drop``."""
    house = _presentation_house(spark, raw_root, last_drop, True, True, False)
    return house.store.read("team_standings")


def standings_changes(spark: SparkSession, raw_root, file_date: str = LAST_DROP) -> DataFrame:
    """What one drop changed in the driver standings: new rows, and rows of any season
    whose points, wins or rank differ from those after the drop before it."""
    house = _open(spark, raw_root)
    before = None
    for i, drop in enumerate(drops_up_to(spark, raw_root, file_date, _RESULTS_AND_DIMENSIONS)):
        if drop == file_date and i:
            house.store.read("driver_standings").write.parquet(f"{house.store.root}/standings_before")
            before = spark.read.schema(derived.DRIVER_STANDINGS_SCHEMA).parquet(f"{house.store.root}/standings_before")
        house.ingest(drop, i == 0, _RESULTS_AND_DIMENSIONS)
        house.refresh_race_results(drop, i == 0)
        house.refresh_standings(drop, i == 0)
    after = house.store.read("driver_standings")
    if before is None:
        # The first drop has nothing before it; a drop that brought nothing changed nothing.
        before = after.where(F.lit(drop != file_date))
    changes = changed_rows(before, after, derived.DRIVER_STANDINGS_KEYS, ["total_points", "wins", "rank"])
    return changes.withColumnsRenamed({"total_points_before": "points_before", "total_points_after": "points_after"})


def calculated_results_table(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    """Stored calculated results after processing every drop up to ``last_drop``."""
    house = _presentation_house(spark, raw_root, last_drop, False, False, True)
    return house.store.read("calculated_race_results")


def process_batch(spark: SparkSession, raw_root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Run the weekly job for ``file_date`` on top of every earlier drop and
    report the stored row count of all twelve tables."""
    house = _open(spark, raw_root)
    _replay(house, file_date, lambda d, first: house.process(d, fresh=first))
    return house.row_counts()


def rebuild_layers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Start both layers over and replay every drop; report stored row counts."""
    house = _open(spark, raw_root)
    house.rebuild(drops_up_to(spark, raw_root))
    return house.row_counts()
