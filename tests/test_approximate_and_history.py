"""Approximate queries against exact answers, and row-history reads."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitwall.datasets import LAP_TIMES, LAST_DROP, RESULTS
from pitwall.plans import analytics
from pitwall.plans.ingest import processed_facts


def test_lap_percentiles_lie_within_the_stated_rank_error(spark, medium_dir):
    approx = {r.race_id: r for r in analytics.lap_time_percentiles(spark, medium_dir).collect()}
    laps = (
        processed_facts(spark, medium_dir, LAP_TIMES, LAST_DROP)
        .filter(F.col("race_id").isNotNull() & F.col("milliseconds").isNotNull())
        .groupBy("race_id").agg(F.sort_array(F.collect_list("milliseconds")).alias("times"))
        .collect()
    )
    assert len(laps) == len(approx)
    for race in laps:
        times = race.times
        n = len(times)
        got = approx[race.race_id]
        assert got.laps == n
        for q, value in ((0.5, got.p50_ms), (0.9, got.p90_ms)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, t in enumerate(times) if t == value]
            assert ranks, f"{value} is not a lap time of race {race.race_id}"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_distinct_drivers_within_five_percent(spark, medium_dir):
    approx = {r.race_year: r.drivers for r in analytics.distinct_drivers_per_season_approx(spark, medium_dir).collect()}
    exact = {
        r.race_year: r.n
        for r in processed_facts(spark, medium_dir, RESULTS, LAST_DROP)
        .join(analytics.season_of_races(spark, medium_dir), "race_id")
        .groupBy("race_year").agg(F.count_distinct("driver_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n
