"""Uniformly shuffled shards of a table too large for one machine's memory.

Two passes: rows are scattered into random buckets, as many as keep a bucket
small, and stored with them; then each bucket is shuffled in memory (Spark's
``shuffle`` is a Fisher-Yates shuffle) and its rows are dealt to the shards in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.components import Scratch

SHARDS = 16
BUCKET_BYTES = 8 << 20
SEED = 2027


def scattered(docs: DataFrame, buckets: int, seed: int) -> DataFrame:
    """``bucket`` and ``row``, the whole row, whatever its values; drawn anew by each run of the plan."""
    bucket = F.floor(F.rand(seed) * buckets).alias("bucket")
    return docs.select(bucket, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def shuffled_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``; shard sizes differ by one row at most.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none).  Slots
    number a shard's rows from 0 without gaps, in shuffled order.  Each row gets
    a slot of its own, also if rows share an id or have none.  An empty table
    stays empty; columns named like the new ones are replaced.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    total = docs.agg(F.sum(size)).first()[0] or 0
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), size.alias("size"))
    stored = Scratch(docs.sparkSession, "shards").store(scattered(rows, total // bucket_bytes + 1, seed), "scattered")

    # Where each bucket starts in the order of all rows.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    gathered = stored.groupBy("bucket").agg(F.collect_list("row").alias("rows"))
    places = gathered.join(starts, "bucket").select(
        "start", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "row")
    )
    place = F.col("start") + F.col("at")
    return places.select(
        "row.*", (place % shards).cast("int").alias("shard"), F.floor(place / shards).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where every document goes among the shards, with its size and checksum."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return shuffled_shards(docs).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
