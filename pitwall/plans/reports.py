"""Dominance reports over calculated (era-neutral) race results.

Every report groups calculated results by a driver or team name and returns
``total_points`` (sum of calculated points), ``total_races`` (number of
top-ten finishes, each car counting) and ``avg_points``.  Thresholds on
``total_races`` are strict, and applied inside an era when one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import LAST_DROP
from pitwall.operators.ranking import global_rank
from pitwall.plans.bulk import calculated_after

#: Seasons of the two eras the reports compare.
RECENT_ERA = (2011, 2020)
EARLIER_ERA = (2001, 2010)


def _measures() -> list:
    return [
        F.sum("calculated_points").cast(T.LongType()).alias("total_points"),
        F.count(F.lit(1)).alias("total_races"),
        (F.sum("calculated_points") / F.count(F.lit(1))).cast(T.DoubleType()).alias("avg_points"),
    ]


def dominance(
    calculated: DataFrame,
    name: str,
    more_than: int = 50,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Per ``name`` (``driver_name`` or ``team_name``; a NULL name is one group):
    total points, top-ten finishes and average, for names with more than
    ``more_than`` finishes, optionally within seasons ``years`` (inclusive)."""
    rows = calculated
    if years is not None:
        rows = rows.filter(F.col("race_year").between(years[0], years[1]))
    return (
        rows.groupBy(name)
        .agg(*_measures())
        .filter(F.col("total_races") > F.lit(more_than))
    )


def ranked(calculated: DataFrame, name: str, rank_name: str, more_than: int = 50) -> DataFrame:
    """:func:`dominance` plus a rank over all kept names by average, descending;
    names at or below the threshold are removed first and take no rank.

    Ranking reads the totals several times, so they are stored first, in the
    session's checkpoint folder."""
    totals = dominance(calculated, name, more_than).checkpoint(eager=True)
    return global_rank(totals, "avg_points", rank_name)


def trend(calculated: DataFrame, name: str, rank_name: str, top: int, more_than: int) -> DataFrame:
    """Season by season measures of the all-time leaders: names ranked ``top``
    or better (ties at the boundary included).  No yearly threshold; a NULL
    name is never a leader."""
    leaders = (
        ranked(calculated, name, rank_name, more_than)
        .filter((F.col(rank_name) <= F.lit(top)) & F.col(name).isNotNull())
        .select(name)
    )
    return (
        calculated.join(leaders, name, "left_semi")
        .groupBy("race_year", name)
        .agg(*_measures())
    )


def presented(report: DataFrame, name: str) -> DataFrame:
    """A report in presentation order: by season if it has one, then by
    average descending, then by name (NULLs first) so the order is total."""
    order = [F.col("avg_points").desc(), F.col(name).asc_nulls_first()]
    if "race_year" in report.columns:
        order = [F.col("race_year").asc()] + order
    return report.orderBy(*order)


def leading(report: DataFrame, name: str, n: int) -> DataFrame:
    """The first ``n`` rows of a report in presentation order (a row limit,
    so ties at the cut are broken by name; use ``ranked`` to keep ties)."""
    return presented(report, name).limit(n)


def _calculated(spark: SparkSession, raw_root: str, last_drop: str = LAST_DROP) -> DataFrame:
    return calculated_after(spark, raw_root, last_drop)


def dominant_drivers(spark: SparkSession, raw_root: str, more_than: int = 50, last_drop: str = LAST_DROP) -> DataFrame:
    """All-time dominant drivers."""
    return dominance(_calculated(spark, raw_root, last_drop), "driver_name", more_than)


def dominant_drivers_by_era(spark: SparkSession, raw_root: str, years: tuple[int, int] = RECENT_ERA,
                            more_than: int = 50, last_drop: str = LAST_DROP) -> DataFrame:
    """Dominant drivers within one era, the threshold applied inside it."""
    return dominance(_calculated(spark, raw_root, last_drop), "driver_name", more_than, years)


def dominant_teams(spark: SparkSession, raw_root: str, more_than: int = 50, last_drop: str = LAST_DROP) -> DataFrame:
    """All-time dominant teams by name."""
    return dominance(_calculated(spark, raw_root, last_drop), "team_name", more_than)


def dominant_teams_by_era(spark: SparkSession, raw_root: str, years: tuple[int, int] = RECENT_ERA,
                          more_than: int = 50, last_drop: str = LAST_DROP) -> DataFrame:
    """Dominant teams within one era, the threshold applied inside it."""
    return dominance(_calculated(spark, raw_root, last_drop), "team_name", more_than, years)


def dominant_drivers_ranked(spark: SparkSession, raw_root: str, more_than: int = 50, last_drop: str = LAST_DROP) -> DataFrame:
    """All-time dominant drivers ranked by average calculated points."""
    return ranked(_calculated(spark, raw_root, last_drop), "driver_name", "driver_rank", more_than)


def dominant_teams_ranked(spark: SparkSession, raw_root: str, more_than: int = 100, last_drop: str = LAST_DROP) -> DataFrame:
    """All-time dominant teams ranked by average; note the higher threshold."""
    return ranked(_calculated(spark, raw_root, last_drop), "team_name", "team_rank", more_than)


def top_drivers_by_season(spark: SparkSession, raw_root: str, top: int = 10, more_than: int = 50, last_drop: str = LAST_DROP) -> DataFrame:
    """Season by season measures of the all-time top drivers, for trend charts."""
    return trend(_calculated(spark, raw_root, last_drop), "driver_name", "driver_rank", top, more_than)


def top_teams_by_season(spark: SparkSession, raw_root: str, top: int = 5, more_than: int = 100, last_drop: str = LAST_DROP) -> DataFrame:
    """Season by season measures of the all-time top teams, for trend charts."""
    return trend(_calculated(spark, raw_root, last_drop), "team_name", "team_rank", top, more_than)
