"""Ranking over a whole table without funnelling it into one task.

``rank() OVER (ORDER BY x)`` with no partition moves every row to a single
task.  :func:`global_rank` instead ranks the *distinct* values of ``x``:

1. count the rows of each distinct value (a grouped aggregate, combined
   map-side, so a value shared by a third of all rows costs one row here);
2. split the distinct values into ranges at approximate quantiles, and give
   each value ``1 + rows with a larger value`` from a running sum inside its
   range plus the row count of the ranges before it;
3. join every row to its value's rank (an equi-join; adaptive execution
   broadcasts the ranks when they are small and splits a hot value otherwise).

The only data on the Spark driver is the list of range boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def global_rank(
    df: DataFrame,
    value: str,
    name: str,
    descending: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name`` = rank of each row by numeric column ``value`` over all
    rows: equal values share a rank and the next rank leaves a gap (1, 1, 3).
    NULL values rank after all others."""
    spark = df.sparkSession
    n = max(1, ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))
    x = F.col("__x")
    values = (
        df.select(F.col(value).cast(T.DoubleType()).alias("__x"))
        .groupBy("__x")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    fractions = [i / n for i in range(1, n)]
    bounds: list[float] = []
    if fractions:
        row = values.agg(F.percentile_approx(x, fractions, 10000).alias("b")).first()
        bounds = sorted({b for b in (row.b or []) if b is not None})
    bounds_col = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    if descending:
        # Range 0 holds the largest values.
        position = F.size(F.filter(bounds_col, lambda b: b >= x))
        order = x.desc_nulls_last()
    else:
        position = F.size(F.filter(bounds_col, lambda b: b < x))
        order = x.asc_nulls_last()
    ranged = values.withColumn("__range", F.when(x.isNull(), F.lit(len(bounds) + 1)).otherwise(position))
    before = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__above", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    sizes = ranged.groupBy("__range").agg(F.sum("__n").alias("__size"))
    # One row per value range, so this window and broadcast are tiny.
    offsets = sizes.select(
        "__range",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    ranks = local.join(F.broadcast(offsets), "__range").select(
        "__x", (F.col("__above") + F.col("__offset") + 1).cast(T.IntegerType()).alias(name)
    )
    keyed = df.withColumn("__x", F.col(value).cast(T.DoubleType()))
    return keyed.join(ranks, keyed["__x"].eqNullSafe(ranks["__x"])).drop("__x")
