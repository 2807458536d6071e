"""Repeat documents so that each source reaches its target share of the text.

A source's repetition rate is its target size over its present size.  Every
document draws its number of copies from a Poisson distribution with that mean,
by inverting the distribution at a hash of its id, so a document's draw depends
on nothing but its id, the seed and the rate.  A high rate is drawn in parts, as
the sum of independent Poisson draws.  Copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 2027
#: Without given weights, a source's share is its size to this power: small sources are raised.
BALANCE = 0.7
#: The highest mean of a single draw: far beyond it, exp(-mean) is no longer a number above 0.
DRAW_RATE = 500


def poisson_steps(rate: Column) -> Column:
    """P(N <= k) for k = 0, 1, ... until the rest is below what a draw can resolve."""
    terms = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int"))
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        total = F.element_at(state["sums"], -1) + p
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(total)).alias("sums"))

    return F.aggregate(terms, start, add, lambda state: state["sums"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """Per source: its bytes, target share of all bytes and repetition rate.

    ``epochs`` is the size of the mix over the size of ``docs``.  With given
    weights, a source that has none gets share 0; a null source is one of its own.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sizes = docs.groupBy("source").agg(F.sum(size).cast("double").alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(BALANCE))
    else:
        given = F.map_from_arrays(
            F.array(*(F.lit(k) for k in weights)).cast("array<string>"),
            F.array(*(F.lit(float(v)) for v in weights.values())).cast("array<double>"),
        )
        weight = F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0))
    weighted = sizes.withColumn("weight", weight)
    total = weighted.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    share = F.when(F.col("all_weights") > 0, F.col("weight") / F.col("all_weights")).otherwise(0.0)
    return (
        weighted.join(total)
        .select("source", "bytes", share.alias("share"), "all_bytes")
        .withColumn("rate", F.col("share") * F.col("all_bytes") * epochs / F.col("bytes"))
        .drop("all_bytes")
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, seed: int = SEED
) -> DataFrame:
    """The columns of ``docs`` plus ``copy`` (1, 2, ...), one row per drawn copy, shuffled.

    Rows that share an id draw the same number.  Null texts count one byte.  An
    empty table stays empty, and a column named ``copy`` is replaced.
    """
    columns = [F.col(f"d.`{c}`") for c in docs.columns if c.lower() != "copy"]
    rates = source_rates(docs, weights, epochs)
    draws = F.greatest(F.ceil(F.col("rate") / DRAW_RATE), F.lit(1)).cast("int")
    steps = rates.select("source", draws.alias("draws"), poisson_steps(F.col("rate") / draws).alias("steps"))

    def draw(*key: Column) -> Column:
        place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("d.doc_id"), *key), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("steps", lambda p: p <= place))

    others = F.aggregate(F.sequence(F.lit(2), F.col("draws")), F.lit(0), lambda n, k: n + draw(k))
    copies = draw() + F.when(F.col("draws") > 1, others).otherwise(0)
    drawn = docs.alias("d").join(steps.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    copied = drawn.withColumn("copies", copies).where("copies > 0").select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return copied.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated towards balanced sources: every drawn copy with its text."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
