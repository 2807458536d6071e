"""Laws of the weekly job on the smallest tables."""

from __future__ import annotations

import pandas as pd
import pytest

from pitwall.datasets import ALL_DATASETS, LAP_TIMES, PIT_STOPS, QUALIFYING, RESULTS
from pitwall.plans import bulk, derived, seasons, weekly
from pitwall.plans.ingest import processed_facts
from pitwall.session import new_workspace
from pitwall.sources.raw import drops_up_to


def same_bag(a, b, drop=()):
    a = a.drop(*drop)
    b = b.drop(*drop)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("dataset", [RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING], ids=lambda d: d.name)
def test_one_pass_load_equals_drop_by_drop_upserts(spark, small_dir, dataset):
    replayed = weekly.load_fact(spark, small_dir, dataset.name)
    assert same_bag(replayed, processed_facts(spark, small_dir, dataset, "2021-04-18"))


def test_one_pass_race_results_and_calculated_equal_the_replay(spark, small_dir):
    assert same_bag(weekly.race_results_table(spark, small_dir), bulk.race_results_after(spark, small_dir))
    assert same_bag(weekly.calculated_results_table(spark, small_dir), bulk.calculated_after(spark, small_dir))


def test_processing_a_drop_again_changes_no_count_and_rebuild_matches(spark, small_dir):
    house = weekly.Lakehouse(spark, small_dir, new_workspace(spark, "test"))
    drops = drops_up_to(spark, small_dir)
    house.rebuild(drops)
    first = {r.table_name: r.row_count for r in house.row_counts().collect()}
    house.process(drops[-1])
    again = {r.table_name: r.row_count for r in house.row_counts().collect()}
    assert first == again
    assert len(first) == 12
    batch = {r.table_name: r.row_count for r in weekly.process_batch(spark, small_dir).collect()}
    assert batch == first


def test_untouched_partitions_keep_their_files(spark, medium_dir):
    house = weekly.Lakehouse(spark, medium_dir, new_workspace(spark, "test"))
    drops = drops_up_to(spark, medium_dir)
    for i, d in enumerate(drops[:-1]):
        house.load(RESULTS, d, fresh=(i == 0))
    files_before = set(spark.read.parquet(house.store.path("results")).inputFiles())
    last_drop = (
        spark.read.schema(RESULTS.raw_schema).parquet(f"{medium_dir}/raw_results.parquet")
        .filter(f"file_date = '{drops[-1]}'")
    )
    touched = {
        f"race_range={-1 if r.p is None else int(r.p)}"
        for r in last_drop.selectExpr("floor(raceId / 100) AS p").distinct().collect()
    }
    house.load(RESULTS, drops[-1])
    files_after = set(spark.read.parquet(house.store.path("results")).inputFiles())
    kept = {f for f in files_before if not any(f"/{p}/" in f for p in touched)}
    assert kept and kept <= files_after


def test_corrections_all_over_a_table_rewrite_no_stored_file(spark):
    # Results made up for the test: the second drop corrects one race of every range, the third drop corrects it again.
    from pyspark.sql import functions as F

    house = weekly.Lakehouse(spark, "", new_workspace(spark, "corrections"))
    schema = weekly.processed_schema(RESULTS)
    files, found = [], []
    for points, drop, step in ((1, "2021-03-21", 1), (2, "2021-03-28", 100), (3, "2021-04-04", 200)):
        ids = spark.range(0, 1000, step).withColumns({"result_id": F.col("id"), "race_id": F.col("id"), "points": F.lit(points), "file_date": F.lit(drop)})
        rows = ids.select(*((F.col(f.name) if f.name in ids.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))
        house.store.upsert("results", rows, weekly.reloading_upsert(RESULTS.merge_keys, drop))
        files.append(set(spark.read.parquet(house.store.path("results")).inputFiles()))
        found.append({r.points: r["count"] for r in house.store.read("results").groupBy("points").count().collect()})
    assert found == [{1: 1000}, {1: 990, 2: 10}, {1: 990, 2: 5, 3: 5}]
    assert files[0] < files[1] < files[2]


def test_touched_seasons_are_derived_once_for_both_standings(spark, monkeypatch):
    from pyspark.sql import functions as F

    # Race results made up for the test: a driver and a team without a name, a result that comes twice and one without a season.
    columns = derived.RACE_RESULTS_SCHEMA.fieldNames()
    results = [(2000, "A", "X", 8.0, 1), (2000, None, "X", 6.0, 2), (2000, None, "X", 6.0, 2), (2000, "B", None, None, None), (None, "A", "X", 9.0, 1)]
    rows = [dict(zip(("race_year", "driver_name", "team", "points", "position"), r), file_date="2021-03-21") for r in results]
    house = weekly.Lakehouse(spark, "", new_workspace(spark, "standings"))
    house.store.replace("race_results", spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], derived.RACE_RESULTS_SCHEMA))

    derivations, affected_seasons = spark.sparkContext.accumulator(0), derived.affected_seasons

    def counted(points):
        derivations.add(1)
        return points

    monkeypatch.setattr(derived, "affected_seasons", lambda *of: affected_seasons(*of).withColumn("points", F.udf(counted, "float")("points")))
    house.refresh_standings("2021-03-21", fresh=True)
    assert derivations.value == 4
    drivers = {(r.driver_name, r.total_points, r.wins, r["rank"]) for r in house.store.read("driver_standings").collect()}
    teams = {(r.team, r.total_points, r.wins, r["rank"]) for r in house.store.read("team_standings").collect()}
    assert drivers == {(None, 12.0, 0, 1), ("A", 8.0, 1, 2), ("B", None, 0, 3)}
    assert teams == {("X", 20.0, 1, 1), (None, None, 0, 2)}


def test_an_upsert_reads_stored_rows_only_for_keys_that_come_twice(spark, monkeypatch):
    from pitwall.tables import Store

    # Results made up for the test; those without an id match no stored row.
    schema = weekly.processed_schema(RESULTS)

    def rows(drop, *results):
        given = [{"result_id": i, "race_id": 1, "points": p, "file_date": drop} for i, p in results]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in given], schema)

    def load(drop, *results):
        merge = weekly.reloading_upsert(RESULTS.merge_keys, drop)
        house.store.upsert("results", rows(drop, *results), merge, whole_rows=True)

    def stored():
        return sorted(((r.result_id, r.points) for r in house.store.read("results").collect()), key=str)

    house = weekly.Lakehouse(spark, "", new_workspace(spark, "twice"))
    plans, write = [], Store._write

    def planned(store, name, df, *how):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(store, name, df, *how)

    monkeypatch.setattr(Store, "_write", planned)
    load("2021-03-21", (1, 1.0), (2, 1.0), (None, 1.0))
    load("2021-03-28", (2, 2.0), (3, 2.0), (3, 2.5), (None, 2.0), (None, 2.0))
    load("2021-04-04", (1, 3.0), (None, 3.0))
    expected = [(1, 3.0), (2, 2.0), (3, 2.0), (3, 2.5), (None, 1.0), (None, 2.0), (None, 2.0), (None, 3.0)]
    assert stored() == sorted(expected, key=str)
    assert plans[1].count("Relation") > 1 and plans[2].count("Relation") == 1
    load("2021-04-04", (1, 3.0), (None, 3.0))
    assert stored() == sorted(expected, key=str)
    with pytest.raises(Exception, match="several source rows match one stored row"):
        load("2021-04-11", (2, 4.0), (2, 5.0))
    assert stored() == sorted(expected, key=str)


def test_a_weekly_drop_reads_no_stored_fact(spark, small_dir, monkeypatch):
    from pitwall.tables import Store

    house = weekly.Lakehouse(spark, small_dir, new_workspace(spark, "batch"))
    first, second = drops_up_to(spark, small_dir)[:2]
    house.ingest(first, fresh=True)
    reads, write = {}, Store._write

    def planned(store, name, df, *how):
        reads[name] = df._jdf.queryExecution().optimizedPlan().toString().count("Relation")
        write(store, name, df, *how)

    monkeypatch.setattr(Store, "_write", planned)
    house.ingest(second)
    assert reads == {d.name: 1 for d in ALL_DATASETS}


def test_race_partitions_grow_far_slower_than_races(spark):
    from pyspark.sql import functions as F

    from pitwall.tables import race_partition

    parts = spark.range(3_000_000).groupBy(race_partition(F.col("id")).alias("part")).agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")
    ).orderBy("part").collect()
    assert [p.part for p in parts] == list(range(len(parts))) and len(parts) < 200
    assert all(p.high - p.low + 1 == p.n and p.n <= 3_000_000 / 16 for p in parts)


def test_facts_are_shuffled_once_for_reports_by_race(spark, small_dir):
    from pitwall.plans.analytics import overtakes_per_lap

    plan = overtakes_per_lap(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_laps_stay_in_place_for_the_fastest_lap_and_the_cost_of_stops(spark, small_dir):
    from pitwall.plans.analytics import fastest_laps_per_race
    from pitwall.plans.races import pit_stop_loss

    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for report, facts in ((fastest_laps_per_race, 1), (pit_stop_loss, 2)):
            plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == facts
    finally:
        spark.conf.set(limit, usual)


def test_stints_follow_from_laps_sorted_once(spark, small_dir):
    from pitwall.plans.analytics import stints_between_stops

    plan = stints_between_stops(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan and plan.count("Window [") == 2


def test_facts_are_sorted_once_and_keep_each_keys_latest_drop(spark):
    from pitwall.plans.ingest import latest_lines

    rows = spark.createDataFrame(
        [(1, 1, "a", "d1"), (1, 1, "a", "d1"), (1, 1, "b", "d2"), (1, 2, None, "d1"), (1, 2, None, "d1"),
         (1, None, "a", "d1"), (1, None, "a", "d1"), (1, None, "b", "d1"), (1, None, "a", "d2")],
        "race_id int, lap int, time string, drop string",
    )
    left = latest_lines(rows, ["race_id", "lap"], "drop", "drop")
    assert left._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    expected = [(1, 1, "b", "d2"), (1, 2, None, "d1"), (1, None, "a", "d1"), (1, None, "a", "d2"), (1, None, "b", "d1")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)
    assert [tuple(r) for r in left.filter("time = 'b' AND lap = 1").collect()] == [(1, 1, "b", "d2")]

    both = spark.createDataFrame([(1, 1, "a"), (1, 1, "b")], "race_id int, lap int, time string")
    with pytest.raises(Exception, match="several rows for one key"):
        latest_lines(both, ["race_id", "lap"], "drop").collect()


def _brute_force_standings(rr_after: dict[str, pd.DataFrame], drops: list[str]) -> dict:
    """Replay the standings rule in plain pandas."""
    table: dict = {}
    for d in drops:
        rr = rr_after[d]
        years = set(rr.loc[rr.file_date == d, "race_year"].dropna())
        season_rows = rr[rr.race_year.isin(years)]
        groups: dict = {}
        for row in season_rows.itertuples(index=False):
            key = (row.race_year, row.driver_name, row.driver_nationality)
            pts, wins = groups.get(key, (None, 0))
            if row.points is not None and not pd.isna(row.points):
                pts = (pts or 0.0) + float(row.points)
            wins += 1 if row.position == 1 else 0
            groups[key] = (pts, wins)
        for (year, name, nat), (pts, wins) in groups.items():
            better = [
                1 for (y2, _, _), (p2, w2) in groups.items()
                if y2 == year and (
                    (p2 is not None and (pts is None or p2 > pts)) or (p2 == pts and w2 > wins)
                )
            ]
            table[(year, name, nat)] = (pts, wins, 1 + len(better))
    return table


def test_driver_standings_equal_a_brute_force_replay(spark, small_dir):
    drops = drops_up_to(spark, small_dir)
    rr_after = {
        d: bulk.race_results_after(spark, small_dir, d).toPandas() for d in drops
    }
    expected = _brute_force_standings(rr_after, drops)
    stored = weekly.driver_standings_table(spark, small_dir).collect()
    got = {(r.race_year, r.driver_name, r.driver_nationality): (r.total_points, r.wins, r["rank"]) for r in stored}
    assert len(stored) == len(got)
    assert got == expected


def test_full_recompute_equals_incremental_on_groups_that_still_exist(spark, small_dir):
    full = seasons.driver_standings_full(spark, small_dir)
    incremental = weekly.driver_standings_table(spark, small_dir)
    keys = ["race_year", "driver_name", "driver_nationality"]
    present = incremental.join(full.select(*keys), [incremental[k].eqNullSafe(full[k]) for k in keys], "left_semi")
    assert same_bag(full, present)


def test_standings_after_last_round_equal_season_standings(spark, small_dir):
    by_round = seasons.standings_after_each_round(spark, small_dir)
    last = by_round.groupBy("race_year").agg({"round": "max"}).withColumnRenamed("max(round)", "round")
    final = by_round.join(last, ["race_year", "round"]).drop("round").withColumnsRenamed(
        {"points_to_date": "total_points", "wins_to_date": "wins"}
    )
    full = seasons.driver_standings_full(spark, small_dir)
    # Seasons whose races all carry a round in the latest calendar.
    assert same_bag(final.select(*full.columns), full.join(final.select("race_year").distinct(), "race_year", "left_semi"))


def test_every_dataset_loads_from_every_drop(spark, small_dir):
    counts = {r.table_name: r.row_count for r in weekly.ingest_batch(spark, small_dir).collect()}
    assert set(counts) == {d.name for d in ALL_DATASETS}
    assert all(v > 0 for v in counts.values())


def test_quarantine_keeps_bad_results_out_of_the_results_table(spark, small_dir):
    from pitwall.plans.audits import split_results
    from pitwall.sources.raw import read_raw

    house = weekly.Lakehouse(spark, small_dir, new_workspace(spark, "test"), quarantine=True)
    for i, d in enumerate(drops_up_to(spark, small_dir)):
        house.load(RESULTS, d, fresh=(i == 0))
    bad = house.quarantined()
    _, expected_bad = split_results(read_raw(spark, small_dir, RESULTS))
    assert same_bag(bad, expected_bad)
    stored = house.store.read("results")
    assert stored.filter("result_id IS NULL OR race_id IS NULL OR driver_id IS NULL OR points IS NULL").count() == 0
