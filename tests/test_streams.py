"""The results stream: restarts load only new files, late drops lose to newer rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pitwall.datasets import RESULTS
from pitwall.plans import weekly
from pitwall.plans.bulk import race_results_batches
from pitwall.sources.raw import read_raw
from pitwall.streaming import standings
from pitwall.streaming.results import start_results_stream


def land(spark, sf_dir, landing, rows_filter):
    # Each call lands one file, like one delivery of a drop.
    read_raw(spark, sf_dir, RESULTS).filter(rows_filter).coalesce(1).write.mode("append").parquet(landing)


def test_out_of_order_drops_and_restarts_end_with_the_batch_table(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pitwall-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    house = weekly.Lakehouse(spark, small_dir, f"{root}/lake")
    drops = ["2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11", "2021-04-18"]
    # The newest drop lands first, the cutover last; the stream restarts in between.
    for chunk in (drops[3:], drops[1:3], drops[:1]):
        for d in chunk:
            land(spark, small_dir, landing, F.col("file_date") == d)
        start_results_stream(spark, landing, house, checkpoint, files_per_batch=1).awaitTermination()
    streamed = house.store.read("results").drop("ingestion_date")
    expected = weekly.load_results(spark, small_dir).drop("ingestion_date")
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
    # A restart with no new files changes nothing.
    before = house.store.read("results").count()
    start_results_stream(spark, landing, house, checkpoint).awaitTermination()
    assert house.store.read("results").count() == before


def test_results_are_joined_again_only_for_drops_that_gain_rows(spark, small_dir, tmp_path, monkeypatch):
    joined = []

    def joining(spark, landed, drop):
        joined.append(drop)
        return race_results_batches(spark, landed, drop)

    monkeypatch.setattr(standings, "race_results_batches", joining)
    stream = standings.StandingsStream(spark, str(tmp_path))
    # The middle drop lands last.
    for batch, drops in enumerate((["2021-03-21", "2021-04-18"], ["2021-03-28"])):
        for dataset in standings.STREAMED:
            stream.landed.land(dataset, read_raw(spark, small_dir, dataset).filter(F.col("file_date").isin(drops)), batch)
        stream._waiting.extend(drops)
        stream.refresh()
    assert joined == ["2021-03-21", "2021-04-18", "2021-03-28"]
    given = tmp_path / "given"
    for dataset in standings.STREAMED:
        rows = read_raw(spark, small_dir, dataset).filter(F.col("file_date").isin(joined))
        rows.write.parquet(f"{given}/{dataset.raw_name}.parquet")
    expected = weekly.driver_standings_table(spark, str(given))
    assert sorted(map(str, stream.standings().collect())) == sorted(map(str, expected.collect()))
