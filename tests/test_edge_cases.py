"""Edge cases on tiny raw tables written by the tests.

Every name, id and value below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.datasets import ALL_DATASETS, BY_RAW_NAME
from pitwall.plans import bulk, reports, seasons, weekly
from pitwall.streaming.windows import assign_batch

CUTOVER, WEEK2 = "2021-03-21", "2021-03-28"
LANDED = {CUTOVER: dt.datetime(2021, 3, 22, 6, tzinfo=dt.timezone.utc),
          WEEK2: dt.datetime(2021, 3, 29, 6, tzinfo=dt.timezone.utc)}


def write_lake(spark, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per raw table; absent tables are empty."""
    root = tempfile.mkdtemp(prefix="pitwall-edge-")
    for dataset in ALL_DATASETS:
        schema = dataset.raw_schema
        records = []
        for row in tables.get(dataset.raw_name, []):
            full = {f.name: row.get(f.name) for f in schema.fields}
            full["landed_at"] = full["landed_at"] or LANDED[full["file_date"]]
            records.append(tuple(full[f.name] for f in schema.fields))
        spark.createDataFrame(records, schema).write.parquet(f"{root}/{dataset.raw_name}.parquet")
    return root


def calendar(drop=CUTOVER, races=((1, 69), (2, 70))):
    out = {
        "raw_circuits": [
            {"circuitId": c, "name": f"Ring {c}", "location": f"Town {c}", "file_date": drop}
            for c in sorted({c for _, c in races})
        ],
        "raw_races": [
            {"raceId": r, "year": 2000, "round": r, "circuitId": c, "name": f"GP {r}",
             "date": dt.date(2000, 3, 1) + dt.timedelta(days=r), "time": "14:00:00", "file_date": drop}
            for r, c in races
        ],
        "raw_constructors": [{"constructorId": 1, "name": "Team A", "file_date": drop},
                             {"constructorId": 2, "name": "Team B", "file_date": drop}],
        "raw_drivers": [
            {"driverId": d, "name": {"forename": "Dri", "surname": f"Ver{d}"}, "nationality": "Testian",
             "file_date": drop}
            for d in range(1, 8)
        ],
    }
    return out


def result(rid, race, driver, position, points, team=1, drop=CUTOVER):
    return {"resultId": rid, "raceId": race, "driverId": driver, "constructorId": team,
            "position": position, "positionText": None if position is None else str(position),
            "positionOrder": position or 20, "points": points, "file_date": drop}


def collect(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def scoring_lake(spark):
    tables = calendar()
    tables["raw_results"] = [
        result(10, 1, 1, 1, 10.0), result(11, 1, 2, 9, 5.5), result(12, 1, 3, 10, 1.0),
        result(13, 1, 4, 11, 0.0), result(14, 1, 5, None, 0.0),
        # Two results for one race and driver: the lower id survives.
        result(16, 1, 6, 2, 8.0), result(15, 1, 6, 3, 6.0),
        # A race at circuit 70: out of standings, in calculated results.
        result(20, 2, 1, 1, 10.0),
    ]
    return write_lake(spark, tables)


def test_top_ten_scoring_and_truncated_points(spark, scoring_lake):
    calc = weekly.calculated_results_table(spark, scoring_lake, last_drop=CUTOVER)
    got = collect(calc, "race_id", "driver_id", "position", "points", "calculated_points")
    assert got == sorted([
        (1, 1, 1, 10, 10), (1, 2, 9, 5, 2), (1, 3, 10, 1, 0), (1, 6, 3, 6, 8), (2, 1, 1, 10, 10),
    ], key=str)


def test_circuit_limit_applies_to_standings_only(spark, scoring_lake):
    standings = weekly.driver_standings_table(spark, scoring_lake, last_drop=CUTOVER)
    by_name = {r.driver_name: (r.total_points, r.wins) for r in standings.collect()}
    assert by_name["Dri Ver1"] == (10.0, 1)      # race 2 at circuit 70 left out
    assert by_name["Dri Ver2"] == (5.5, 0)       # half points kept in standings
    assert by_name["Dri Ver6"] == (6.0, 0)       # result 15 beat result 16


def test_ties_share_a_rank_with_a_gap(spark):
    tables = calendar(races=((1, 1),))
    tables["raw_results"] = [
        result(1, 1, 1, 1, 10.0), result(2, 1, 2, 2, 10.0), result(3, 1, 3, 3, 10.0),
        result(4, 1, 4, 4, 5.0), result(5, 1, 5, 5, 5.0),
    ]
    lake = write_lake(spark, tables)
    ranks = {r.driver_name: r["rank"] for r in weekly.driver_standings_table(spark, lake, CUTOVER).collect()}
    # Equal points: wins decide; then equal points and wins share a rank.
    assert ranks == {"Dri Ver1": 1, "Dri Ver2": 2, "Dri Ver3": 2, "Dri Ver4": 4, "Dri Ver5": 4}


def test_missing_time_keeps_the_race_and_null_surname_gives_null_name(spark):
    tables = calendar(races=((1, 1), (2, 1)))
    tables["raw_races"][1]["time"] = "\\N"
    tables["raw_drivers"][0]["name"] = {"forename": "Solo", "surname": None}
    lake = write_lake(spark, tables)
    races = {r.race_id: r.race_timestamp for r in weekly.load_races(spark, lake, CUTOVER).collect()}
    assert races[1] is not None and races[2] is None
    drivers = {r.driver_id: r.name for r in weekly.load_drivers(spark, lake, CUTOVER).collect()}
    assert drivers[1] is None and drivers[2] == "Dri Ver2"


def test_correction_rescores_its_season_and_keeps_stale_calculated_rows(spark):
    tables = calendar(races=((1, 1), (2, 1)))
    week2 = calendar(drop=WEEK2, races=((1, 1), (2, 1)))
    for name, rows in week2.items():
        tables[name] += rows
    tables["raw_results"] = [
        result(1, 1, 1, 5, 2.0), result(2, 1, 2, 6, 1.0), result(3, 2, 2, 1, 10.0),
        # Next week result 1 is corrected from fifth to twelfth.
        result(1, 1, 1, 12, 0.0, drop=WEEK2),
    ]
    lake = write_lake(spark, tables)
    standings = {r.driver_name: r.total_points for r in weekly.driver_standings_table(spark, lake, WEEK2).collect()}
    assert standings == {"Dri Ver1": 0.0, "Dri Ver2": 11.0}
    stale = collect(weekly.calculated_results_table(spark, lake, WEEK2), "driver_id", "race_id", "position")
    assert (1, 1, 5) in stale
    fresh = collect(seasons.calculated_race_results_full(spark, lake, WEEK2), "driver_id", "race_id", "position")
    assert (1, 1, 5) not in fresh and (1, 1, 12) not in fresh


def test_missing_drop_changes_nothing(spark, scoring_lake):
    house = weekly.Lakehouse(spark, scoring_lake, tempfile.mkdtemp(prefix="pitwall-edge-"))
    house.process(CUTOVER, fresh=True)
    before = {r.table_name: r.row_count for r in house.row_counts().collect()}
    house.process("2021-05-02")
    after = {r.table_name: r.row_count for r in house.row_counts().collect()}
    assert before == after


def test_thresholds_are_strict(spark):
    races = tuple((r, 1) for r in range(1, 52))
    tables = calendar(races=races)
    # Driver 1 finishes 51 races in the top ten, driver 2 exactly 50.
    tables["raw_results"] = [result(1000 + r, r, 1, 1, 10.0) for r in range(1, 52)] + [
        result(2000 + r, r, 2, 2, 8.0) for r in range(1, 51)
    ]
    lake = write_lake(spark, tables)
    kept = {r.driver_name: r.total_races for r in reports.dominant_drivers(spark, lake).collect()}
    assert kept == {"Dri Ver1": 51}


def test_one_name_with_two_nationalities(spark):
    tables = calendar(races=((1, 1), (2, 1)))
    tables["raw_drivers"][1]["name"] = {"forename": "Dri", "surname": "Ver1"}
    tables["raw_drivers"][1]["nationality"] = "Otherian"
    tables["raw_results"] = [result(1, 1, 1, 1, 10.0), result(2, 2, 2, 2, 8.0)]
    lake = write_lake(spark, tables)
    standings = collect(weekly.driver_standings_table(spark, lake, CUTOVER), "driver_name", "driver_nationality")
    assert standings == sorted([("Dri Ver1", "Testian"), ("Dri Ver1", "Otherian")], key=str)
    calc = bulk.calculated_after(spark, lake, CUTOVER)
    report = reports.dominance(calc, "driver_name", more_than=0).collect()
    assert [(r.driver_name, r.total_races) for r in report] == [("Dri Ver1", 2)]


def test_top_k_includes_ties_at_the_boundary(spark):
    rows = [(f"D{i}", 9 - (i // 2) if i < 4 else 1, 1) for i in range(6)]
    calc = spark.createDataFrame(
        [(2000, n, p) for n, p, _ in rows], "race_year int, driver_name string, calculated_points int"
    )
    leaders = reports.trend(calc, "driver_name", "driver_rank", top=1, more_than=0)
    assert sorted(r.driver_name for r in leaders.collect()) == ["D0", "D1"]


def test_a_row_at_the_window_start_belongs_to_that_window(spark):
    at_start = dt.datetime(2021, 3, 21, 20, 0, tzinfo=dt.timezone.utc)
    just_before = at_start - dt.timedelta(microseconds=1)
    df = spark.createDataFrame([(at_start,), (just_before,)], "landed_at timestamp")
    got = {r.landed_at.replace(tzinfo=None): r.batch_date for r in assign_batch(df).collect()}
    assert got[at_start.replace(tzinfo=None)] == "2021-03-28"
    assert got[just_before.replace(tzinfo=None)] == "2021-03-21"


def test_raw_dataset_lookup_covers_every_table():
    assert set(BY_RAW_NAME) == {d.raw_name for d in ALL_DATASETS}


def test_reports_in_presentation_order_and_limited(spark):
    calc = spark.createDataFrame(
        [(2001, "B", 9), (2001, "A", 9), (2000, "C", 1), (2000, "A", 5)],
        "race_year int, driver_name string, calculated_points int",
    )
    report = reports.dominance(calc, "driver_name", more_than=0)
    assert [r.driver_name for r in reports.presented(report, "driver_name").collect()] == ["B", "A", "C"]
    assert [r.driver_name for r in reports.leading(report, "driver_name", 1).collect()] == ["B"]
    by_season = calc.groupBy("race_year", "driver_name").agg(
        F.sum("calculated_points").alias("total_points"), F.count(F.lit(1)).alias("total_races"),
        F.avg("calculated_points").alias("avg_points"),
    )
    ordered = [(r.race_year, r.driver_name) for r in reports.presented(by_season, "driver_name").collect()]
    assert ordered == [(2000, "A"), (2000, "C"), (2001, "A"), (2001, "B")]
