"""Raw drops delivered as dated folders of CSV and JSON files."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pitwall.sources.raw import read_raw

DROPS = ("2021-03-21", "2021-03-28")


def _plain(value):
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return value


def _records(spark, sf_dir, dataset, drop):
    rows = read_raw(spark, sf_dir, dataset).filter(F.col("file_date") == drop).drop("file_date", "landed_at")
    return [_plain(r.asDict(recursive=True)) for r in rows.collect()], rows.columns


def test_published_objects_answer_sql(spark, small_dir):
    from pitwall.plans import publish

    counts = {r.kind: r.row_count for r in publish.publish_views(spark, small_dir).collect()}
    assert counts["session view"] == counts["global view"] == counts["table over a location"] > 0
    assert counts["stored view"] == counts["created-as-select table"]
    assert spark.sql(f"SELECT count(*) AS n FROM {publish.SESSION_VIEW}").first().n == counts["session view"]


def test_parameterized_season_query(spark, small_dir):
    from pitwall.plans import publish

    counts = publish.publish_views(spark, small_dir).collect()
    database = next(r.object_name for r in counts if r.kind == "table over a location").split(".")[0]
    season = publish.season_rows(spark, database, 2020)
    assert season.count() == next(r.row_count for r in counts if r.kind == "stored view")
    name = season.select("driver_name").filter("driver_name IS NOT NULL").first().driver_name
    one = publish.season_rows(spark, database, 2020, driver_name=name)
    assert one.count() >= 1 and {r.driver_name for r in one.collect()} == {name}
