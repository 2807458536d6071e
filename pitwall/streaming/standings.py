"""Keep driver standings current while raw files stream in.

Five file streams (results, races, circuits, drivers, constructors) keep their
rows as they land.  What a drop brings to the race results follows from its own
rows, so these are joined once and stored, and joined again only when the drop
gains rows.  What it does to the standings follows from the results of that drop
and the ones before it, so each drop also has its own partition of standings:
those of the seasons it touched.  When rows arrive, the standings of their drop
and all later ones are derived again; a row may arrive any time after its drop.
The current standings take every driver's season from the latest drop that holds
it.  They depend only on the rows landed, not on how these were split into
micro-batches or where the stream was stopped.
"""

from __future__ import annotations

import threading
from collections import deque

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.datasets import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, Dataset
from pitwall.operators.merge import latest_per_key
from pitwall.plans import derived
from pitwall.plans.bulk import race_results_batches
from pitwall.streaming.landed import LandedTables

STREAMED = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS)

#: What the standings take from race results.
SCORED = [*dict.fromkeys([*derived.RACE_RESULTS_KEYS, *derived.DRIVER_STANDINGS_KEYS, "points", "position"])]


def with_drop(fields: list[T.StructField]) -> T.StructType:
    """Columns of a table stored by drop."""
    return T.StructType([*fields, T.StructField("drop_date", T.StringType())])


class StandingsStream:
    """Driver standings kept current from streaming raw files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed = LandedTables(f"{self.root}/landed")
        self.table = f"{self.root}/standings"
        self.results = f"{self.root}/results"
        self._lock = threading.Lock()
        self._waiting: deque[str] = deque()

    def _results(self) -> DataFrame:
        """The stored race results of every drop."""
        schema = with_drop([derived.RACE_RESULTS_SCHEMA[c] for c in SCORED])
        return self.spark.read.schema(schema).parquet(self.results)

    def refresh(self) -> None:
        """Derive the standings again from the earliest drop that gained rows.

        Streams that land rows while another refresh runs share the next one.
        """
        with self._lock:
            changed = {self._waiting.popleft() for _ in range(len(self._waiting))}
            if not changed:
                return
            try:
                for drop in sorted(changed):
                    brought = race_results_batches(self.spark, self.landed.of_drop(drop), drop).select(SCORED)
                    brought.write.mode("overwrite").parquet(f"{self.results}/drop_date={drop}")
                # Dates of the drops from the earliest changed one on: a handful of short strings.
                later = self._results().filter(F.col("drop_date") >= F.lit(min(changed)))
                for row in later.select("drop_date").distinct().collect():
                    self._derive(row.drop_date)
            except BaseException:
                self._waiting.extend(changed)
                raise

    def _derive(self, drop: str) -> None:
        """Store the standings of the seasons that a drop touched, as they stood after it."""
        rows = self._results().filter(F.col("drop_date") <= F.lit(drop))
        # A drop's own rows are all current after it, so they name the seasons: one short list.
        touched = rows.filter(F.col("drop_date") == F.lit(drop)).select("race_year").distinct()
        current = latest_per_key(rows, list(derived.RACE_RESULTS_KEYS), "drop_date")
        standings = derived.driver_standings(current.join(F.broadcast(touched), "race_year", "left_semi"))
        standings.write.mode("overwrite").parquet(f"{self.table}/drop_date={drop}")

    def start(self, landing: dict[str, str], checkpoints: str, files_per_batch: int | None = None,
              available_now: bool = True) -> list[StreamingQuery]:
        """Start one file stream per dataset; ``landing`` maps raw table names
        to the folders their files land in."""
        queries = []
        for dataset in STREAMED:
            reader = self.spark.readStream.schema(dataset.raw_schema)
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            stream = reader.parquet(landing[dataset.raw_name]).select(*dataset.raw_schema.fieldNames())

            def on_batch(batch: DataFrame, batch_id: int, ds: Dataset = dataset) -> None:
                self.landed.land(ds, batch, batch_id)
                gained = self.landed.read(self.spark, ds).filter(F.col("batch") == batch_id)
                self._waiting.extend(r.file_date for r in gained.select("file_date").distinct().collect() if r.file_date)
                self.refresh()

            writer = stream.writeStream.foreachBatch(on_batch).option(
                "checkpointLocation", f"{checkpoints}/{dataset.raw_name}"
            )
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            queries.append(writer.start())
        return queries

    def standings(self) -> DataFrame:
        """The standings after all rows landed so far."""
        schema = with_drop(derived.DRIVER_STANDINGS_SCHEMA.fields)
        try:
            rows = self.spark.read.schema(schema).parquet(self.table)
        except AnalysisException:
            rows = self.spark.createDataFrame([], schema)
        latest = F.max("drop_date").over(Window.partitionBy(*derived.DRIVER_STANDINGS_KEYS))
        current = rows.withColumn("latest", latest).filter(F.col("drop_date") == F.col("latest"))
        return current.select(*derived.DRIVER_STANDINGS_SCHEMA.fieldNames())
