"""Levels of drivers and cars, standings changes, and files that keep every value."""

from __future__ import annotations

import numpy as np
import pytest
from pitwall.operators.differences import changed_rows
from pitwall.plans import careers, seasons, weekly
from pitwall.plans.ingest import processed_facts
from pitwall.datasets import LAST_DROP, RESULTS


def solved(rows, penalty):
    """The same levels from one dense system of equations."""
    rows = [r for r in rows if None not in r]
    members = sorted({("driver", d) for d, *_ in rows} | {("car", c, y) for _, c, y, _ in rows}, key=str)
    at = {m: i + 1 for i, m in enumerate(members)}
    x = np.zeros((len(rows), len(members) + 1))
    x[:, 0] = 1
    for i, (d, c, y, _) in enumerate(rows):
        x[i, at["driver", d]] = x[i, at["car", c, y]] = 1
    ridge = np.diag([0.0] + [penalty] * len(members))
    levels = np.linalg.solve(x.T @ x + ridge, x.T @ np.array([r[3] for r in rows]))
    return {m: levels[0] + levels[i] for m, i in at.items()}


def test_levels_equal_a_dense_solution(spark, small_dir):
    results = processed_facts(spark, small_dir, RESULTS, LAST_DROP)
    scores = careers.finishing_scores(results, careers.season_of_races(spark, small_dir))
    want = solved([tuple(r) for r in scores.collect()], careers.LEVEL_PENALTY)
    got = careers.driver_and_car_levels(spark, small_dir).collect()
    named = {("driver", r.driver_id) if r.kind == "driver" else ("car", r.constructor_id, r.race_year): r for r in got}
    assert named.keys() == want.keys() and len(got) == len(want)
    assert max(abs(named[m].level - level) for m, level in want.items()) < 1e-3
    assert sum(r.starts for r in got) == 2 * scores.count()


def test_levels_of_no_rows(spark):
    assert careers.driver_car_levels(spark.createDataFrame([], "driver_id long, constructor_id long, race_year int, score double")).count() == 0


@pytest.mark.parametrize("drop", ["2021-03-21", "2021-04-04", "2021-04-18"])
def test_standings_changes_lead_from_one_version_to_the_next(spark, small_dir, drop):
    drops = ["2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11", "2021-04-18"]
    key, at = lambda r: tuple(r)[:3], drops.index(drop)
    before = {key(r): tuple(r)[3:] for r in weekly.driver_standings_table(spark, small_dir, drops[at - 1]).collect()} if at else {}
    after = {key(r): tuple(r)[3:] for r in weekly.driver_standings_table(spark, small_dir, drop).collect()}
    want = sorted(
        (*k, "changed" if k in before else "new", *(x for pair in zip(before.get(k, (None,) * 3), v) for x in pair))
        for k, v in after.items() if before.get(k) != v
    ) if None not in [x for k in after for x in k] else None
    got = [tuple(r) for r in weekly.standings_changes(spark, small_dir, drop).collect()]
    expected = {
        (*k, "changed" if k in before else "new", *(x for pair in zip(before.get(k, (None,) * 3), v) for x in pair))
        for k, v in after.items() if before.get(k) != v
    }
    assert set(got) == expected and len(got) == len(expected) and (want is None or len(want) == len(got))


def test_changed_rows_treat_nulls_as_equal(spark):
    before = spark.createDataFrame([(1, "a", None), (None, "b", 2), (3, "c", 3)], "k int, l string, v int")
    after = spark.createDataFrame([(1, "a", None), (None, "b", None), (4, None, 5)], "k int, l string, v int")
    rows = {tuple(r) for r in changed_rows(before, after, ["k", "l"], ["v"]).collect()}
    assert rows == {(None, "b", "changed", 2, None), (4, None, "new", None, 5)}


def test_round_standings_read_the_results_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # A scores in rounds 1 and 4; B, without a nationality, starts in round 2 and has no points in round 4.
    rows = [(1, 2020, "A", "x", 5.0, 1), (2, 2020, "B", None, 9.0, 1), (4, 2020, "A", "x", 4.0, 2), (4, 2020, "B", None, None, 3)]
    given = spark.createDataFrame(
        rows, "race_id long, race_year int, driver_name string, driver_nationality string, points float, position int"
    )
    rounds = spark.createDataFrame([(i, i) for i in range(1, 6)], "race_id long, round int")
    found = seasons.standings_by_round(given.mapInArrow(counted, given.schema), rounds).collect()
    assert {tuple(r) for r in found} == {
        (2020, 1, "A", "x", 5.0, 1, 1), (2020, 2, "A", "x", 5.0, 1, 2), (2020, 4, "A", "x", 9.0, 1, 1),
        (2020, 2, "B", None, 9.0, 1, 1), (2020, 4, "B", None, 9.0, 1, 1),
    }
    assert len(found) == 5 and read.value == len(rows)
