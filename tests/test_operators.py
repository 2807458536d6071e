"""Row-change, ranking and quality operators on small hand-built tables.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pitwall.operators.merge import (
    dedup_by_key,
    delete_where,
    insert_missing,
    latest_per_key,
    merge_columns,
    update_where,
    upsert_all,
)
from pitwall.operators.ranking import global_rank


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_upsert_replaces_matches_inserts_new_and_keeps_null_keys(spark):
    target = spark.createDataFrame(
        [(1, 10, "a"), (2, 10, "b"), (None, 10, "n")], "id long, race long, v string"
    )
    source = spark.createDataFrame(
        [(1, 10, "A"), (3, 10, "c"), (None, 10, "n")], "id long, race long, v string"
    )
    out = upsert_all(target, source, ["id", "race"])
    expected = [(1, "A"), (2, "b"), (3, "c"), (None, "n"), (None, "n")]
    assert sorted(rows(out, "id", "v"), key=str) == sorted(expected, key=str)


def test_upsert_fails_when_two_source_rows_match_one_stored_row(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "id long, v string")
    with pytest.raises(Exception, match="several source rows match one stored row"):
        upsert_all(target, source, ["id"]).collect()


def test_upsert_inserts_unmatched_duplicates(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    source = spark.createDataFrame([(2, "x"), (2, "y")], "id long, v string")
    assert sorted(rows(upsert_all(target, source, ["id"]), "id", "v")) == [(1, "a"), (2, "x"), (2, "y")]


def test_null_safe_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([(None, "a"), (1, "b")], "k string, v string").selectExpr("cast(k as string) k", "v")
    source = spark.createDataFrame([(None, "z")], "k string, v string")
    out = upsert_all(target, source, ["k"], null_safe=True)
    assert sorted(rows(out, "k", "v"), key=str) == sorted([(None, "z"), ("1", "b")], key=str)


def test_merge_columns_keeps_created_time_and_advances_updated_time(spark):
    t0 = dt.datetime(2021, 3, 28, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2021, 3, 28, 2, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame(
        [Row(id=1, name="ann", created=t0, updated=t0)], "id long, name string, created timestamp, updated timestamp"
    )
    source = spark.createDataFrame([Row(id=1, name="ANN"), Row(id=2, name="bo")], "id long, name string")
    now = F.lit(t1).cast("timestamp")
    out = merge_columns(
        target, source, ["id"],
        update={"name": F.col("s.name"), "updated": now},
        insert={"id": F.col("s.id"), "name": F.col("s.name"), "created": now, "updated": now},
    )
    got = {r.id: r for r in out.collect()}
    assert got[1].name == "ANN" and got[1].created.replace(tzinfo=None) < got[1].updated.replace(tzinfo=None)
    assert got[2].created == got[2].updated


def test_insert_missing_never_changes_stored_rows(spark):
    target = spark.createDataFrame([(1, "old")], "id long, v string")
    source = spark.createDataFrame([(1, "new"), (2, "two"), (None, "loose")], "id long, v string")
    out = insert_missing(target, source, ["id"])
    assert sorted(rows(out, "id", "v"), key=str) == sorted([(1, "old"), (2, "two"), (None, "loose")], key=str)


def test_insert_missing_fails_on_two_rows_for_one_new_key(spark):
    source = spark.createDataFrame([(2, "a"), (2, "b")], "id long, v string")
    with pytest.raises(Exception, match="several rows for one key"):
        insert_missing(None, source, ["id"]).collect()


def test_update_sees_the_old_row_and_skips_unknown_conditions(spark):
    df = spark.createDataFrame([(1, 5.0), (None, 7.0), (12, 1.0)], "position int, points float")
    out = update_where(df, F.col("position") <= 10, {"points": F.lit(21) - F.col("position")})
    assert sorted(rows(out, "position", "points"), key=str) == sorted([(1, 20.0), (None, 7.0), (12, 1.0)], key=str)
    assert dict(out.dtypes)["points"] == "float"


def test_delete_keeps_rows_whose_condition_is_null(spark):
    df = spark.createDataFrame([(11,), (None,), (3,)], "position int")
    assert sorted(rows(delete_where(df, F.col("position") > 10), "position"), key=str) == [(3,), (None,)]


def test_dedup_keeps_lowest_id_with_null_keys_grouped(spark):
    df = spark.createDataFrame(
        [(5, 1, 1), (3, 1, 1), (None, 1, 1), (9, None, None), (8, None, None)], "rid long, race long, drv long"
    )
    out = dedup_by_key(df, ["race", "drv"], [F.col("rid").asc_nulls_last()])
    assert sorted(rows(out, "rid")) == [(3,), (8,)]


def test_latest_per_key_keeps_latest_version_and_all_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "2021-03-21", "a"), (1, "2021-04-04", "b"), (None, "2021-03-21", "x"), (None, "2021-03-28", "y")],
        "id long, drop string, v string",
    )
    assert sorted(rows(latest_per_key(df, ["id"], "drop"), "v")) == [("b",), ("x",), ("y",)]


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_global_rank_matches_a_single_window(spark, ranges):
    values = [9.5, 9.5, 7.0, 3.0, 3.0, 3.0, 1.0, None, 0.5, 12.0, 7.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, avg double")
    got = {r.id: r.r for r in global_rank(df, "avg", "r", ranges=ranges).collect()}
    ordered = sorted(((v is None, -(v or 0)) for v in values))
    expected = {}
    for i, v in enumerate(values):
        key = (v is None, -(v or 0))
        expected[i] = 1 + sum(1 for k in ordered if k < key)
    assert got == expected


def test_store_creates_once_and_upserts_after(spark, tmp_path):
    from pyspark.sql import types as T

    from pitwall.tables import Store, TableSpec

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    store = Store(spark, str(tmp_path), [TableSpec("t", "demo", schema)])
    first = spark.createDataFrame([(1, "a")], schema)
    store.upsert("t", first, lambda t, s: s if t is None else upsert_all(t, s, ["id"]))
    with pytest.raises(Exception):
        store.create("t", first)
    store.upsert("t", spark.createDataFrame([(1, "b"), (2, "c")], schema),
                 lambda t, s: s if t is None else upsert_all(t, s, ["id"]))
    assert rows(store.read("t"), "id", "v") == [(1, "b"), (2, "c")]
