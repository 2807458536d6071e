"""Stream newly landed result files into the processed results table.

A file ``readStream`` tracks the files already read in its checkpoint, so a
restart after a stop loads only new files.  Landed rows are kept by race range.
Each micro-batch derives the ranges it touches again from all their landed
rows, by the same rules as the batch loader: one row per race and driver within
a drop, then the latest drop for each key.  The table therefore does not depend
on the order of the files, on how a drop is split over them, or on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.datasets import RESULTS
from pitwall.plans.ingest import processed_facts
from pitwall.plans.weekly import Lakehouse
from pitwall.streaming.landed import LandedTables
from pitwall.tables import race_partition

#: Later than any drop.
ALL_DROPS = "9999-12-31"


def start_results_stream(
    spark: SparkSession,
    landing_dir: str,
    house: Lakehouse,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    data_source: str = "",
) -> StreamingQuery:
    """Start the stream from landed result files (Parquet with the raw results
    columns, ``file_date`` and ``landed_at``) into ``house``'s results table."""
    reader = spark.readStream.schema(RESULTS.raw_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.parquet(landing_dir).select(*RESULTS.raw_schema.fieldNames())
    landed = LandedTables(f"{house.store.root}/landed", race_partition(F.col("raceId")))

    def load(batch: DataFrame, batch_id: int) -> None:
        landed.land(RESULTS, batch, batch_id)
        rows = processed_facts(spark, landed.touched_by(batch_id), RESULTS, ALL_DROPS, data_source)
        house.store.replace_partitions("results", rows)

    writer = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
