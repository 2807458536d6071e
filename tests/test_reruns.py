"""Late, split and repeated loads end with the tables that one clean load gives."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.datasets import RESULTS
from pitwall.plans import bulk, derived, weekly
from pitwall.session import new_workspace
from pitwall.sources.raw import read_raw
from pitwall.streaming.results import start_results_stream
from pitwall.streaming.standings import STREAMED, StandingsStream
from tests.test_weekly import same_bag


def test_standings_do_not_depend_on_when_rows_land(spark, small_dir):
    root = new_workspace(spark, "late-rows")
    stream, landing = StandingsStream(spark, f"{root}/state"), {d.raw_name: f"{root}/{d.raw_name}" for d in STREAMED}
    seen = []
    # Every drop lands in two parts, the second after all drops: rows arrive a month late.
    for part in (0, 1):
        for dataset in STREAMED:
            rows = read_raw(spark, small_dir, dataset)
            half = F.pmod(F.xxhash64("file_date", F.monotonically_increasing_id()), F.lit(2)) == part
            rows.filter(half).write.mode("append").parquet(landing[dataset.raw_name])
        for query in stream.start(landing, f"{root}/checkpoints"):
            query.awaitTermination()
        seen.append(stream.standings().agg(F.sum("total_points")).first()[0])
    assert seen[0] and seen[0] < seen[1]
    assert same_bag(stream.standings(), weekly.driver_standings_table(spark, small_dir))


def test_a_drop_split_over_files_loads_as_one(spark, odd_dir):
    root = new_workspace(spark, "split-drop")
    house = weekly.Lakehouse(spark, odd_dir, f"{root}/lake")
    rows = read_raw(spark, odd_dir, RESULTS)
    for part in (1, 0, 2):
        chosen = rows.filter(F.pmod(F.coalesce("resultId", F.lit(0)), F.lit(3)) == part)
        chosen.write.mode("append").parquet(f"{root}/landing")
        start_results_stream(spark, f"{root}/landing", house, f"{root}/checkpoint").awaitTermination()
    assert same_bag(house.store.read("results"), bulk.results_after(spark, odd_dir))


def test_processing_a_drop_again_changes_no_count(spark, odd_dir):
    house = weekly.Lakehouse(spark, odd_dir, new_workspace(spark, "again"))
    tables = [*(d.name for d in STREAMED), "race_results", "driver_standings", "team_standings"]

    def process(drop: str, first: bool = False) -> dict[str, int]:
        house.ingest(drop, first, STREAMED)
        house.refresh_race_results(drop, first)
        house.refresh_standings(drop, first)
        return {r.table_name: r.row_count for r in house.row_counts(tables).collect()}

    process("2021-03-21", first=True)
    before = process("2021-03-28")
    assert house.store.read("results").filter("race_id IS NULL").count() > 0
    assert process("2021-03-28") == before


def test_a_result_that_changes_season_leaves_one_row(spark):
    house = weekly.Lakehouse(spark, "", new_workspace(spark, "season"))
    columns = derived.RACE_RESULTS_SCHEMA.fieldNames()

    def row(year, drop):
        values = dict.fromkeys(columns) | {"race_id": 7, "race_year": year, "driver_name": "A B", "file_date": drop}
        return spark.createDataFrame([tuple(values[c] for c in columns)], derived.RACE_RESULTS_SCHEMA)

    for year, drop in ((None, "2021-03-21"), (2000, "2021-03-28")):
        house.store.upsert("race_results", row(year, drop), weekly.reloading_upsert(derived.RACE_RESULTS_KEYS, drop))
    assert [r.race_year for r in house.store.read("race_results").collect()] == [2000]
