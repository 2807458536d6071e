"""Additive effects of two overlapping groupings, e.g. of drivers and of cars.

Every row scores one member of each grouping.  The model is ``mean + left +
right``, fitted by least squares with a penalty on the effects, which gives one
solution even where groups never mix.  Rows are first summed up by pair, and the
equations are then solved by preconditioned conjugate gradients: each step is a
join of the pairs with the members and a grouped sum, whatever the number of
members, and only five sums a step reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import new_workspace

#: The solver stops once the residual has shrunk to this share of its first size.
TOLERANCE = 1e-6
MOST_STEPS = 500


def additive_levels(rows: DataFrame, left: str, right: str, value: str, penalty: float) -> DataFrame:
    """(member, n, level) for every value of ``left`` and ``right``: its row count and ``mean`` plus its own effect.

    Members are strings, so the two columns must not share values.  Rows with a
    null in any of the three columns take no part.
    """
    spark, folder = rows.sparkSession, new_workspace(rows.sparkSession, "levels")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    usable = rows.select(F.col(left).alias("a"), F.col(right).alias("b"), F.col(value).cast("double").alias("y")).dropna()
    one_way = usable.groupBy("a", "b").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    pairs = stored(one_way.unionByName(one_way.select(F.col("a").alias("b"), F.col("b").alias("a"), "n", "y")), "pairs")

    # By member: x is its effect so far, r what its equation still lacks, p the direction of the next step.
    own = F.col("n") + penalty
    state = pairs.groupBy("a").agg(F.sum("n").alias("n"), F.sum("y").alias("r"))
    state = state.select("a", "n", F.lit(0.0).alias("x"), "r", (F.col("r") / own).alias("p"))
    total, lacking = pairs.agg(F.sum("n") / 2, F.sum("y") / 2).first()
    mean, start = 0.0, None
    if not total:
        return state.select(F.col("a").alias("member"), "n", F.col("x").alias("level"))
    towards = lacking / total

    for step in range(MOST_STEPS):
        across = pairs.join(state.select(F.col("a").alias("b"), "p"), "b").groupBy("a").agg(F.sum(F.col("n") * F.col("p")).alias("q"))
        moved = state.join(across, "a").withColumn("q", F.col("q") + own * F.col("p") + F.col("n") * towards)
        state = stored(moved, f"step-{step}")
        r, p, q = F.col("r"), F.col("p"), F.col("q")
        rr, pq, rq, qq, weighted = state.agg(*map(F.sum, (r * r / own, p * q, r * q / own, q * q / own, F.col("n") * p))).first()
        # The mean has an equation of its own, without a penalty.
        q_mean = total * towards + weighted
        rr, pq = rr + lacking**2 / total, pq + towards * q_mean
        rq, qq = rq + lacking * q_mean / total, qq + q_mean**2 / total
        start = rr if start is None else start
        if rr <= TOLERANCE**2 * start or pq <= 0:
            return state.select(F.col("a").alias("member"), "n", (F.col("x") + mean).alias("level"))
        length = rr / pq
        turn = max(0.0, rr - 2 * length * rq + length**2 * qq) / rr
        left_over = r - length * q
        state = state.select("a", "n", (F.col("x") + length * p).alias("x"), left_over.alias("r"), (left_over / own + turn * p).alias("p"))
        mean, lacking = mean + length * towards, lacking - length * q_mean
        towards = lacking / total + turn * towards
    raise RuntimeError(f"no solution after {MOST_STEPS} steps")
