"""Properties: generated tables against plain-Python rules, and stated laws.

Generated rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.datasets import ALL_DATASETS
from pitwall.operators.merge import delete_where, insert_missing, upsert_all
from pitwall.plans import audits
from pitwall.sources.raw import read_raw
from pitwall.streaming import windows

KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
ROWS = st.lists(st.tuples(KEYS, st.integers(min_value=0, max_value=9)), max_size=6)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_upsert(target, source):
    """The upsert rule spelled out: a stored key takes the source row, other
    stored rows stay, source rows are inserted; NULL keys never match."""
    source_keys = {k for k, _ in source if k is not None}
    kept = [r for r in target if r[0] is None or r[0] not in source_keys]
    return sorted(kept + list(source), key=repr)


@SETTINGS
@given(target=ROWS, source=ROWS)
def test_upsert_matches_the_rule(spark, target, source):
    # A stored table holds each non-NULL key once; NULL keys may repeat.
    seen: set = set()
    target = [r for r in target if r[0] is None or not (r[0] in seen or seen.add(r[0]))]
    source_counts = {}
    for k, _ in source:
        source_counts[k] = source_counts.get(k, 0) + 1
    conflict = any(k is not None and n > 1 and any(t[0] == k for t in target) for k, n in source_counts.items())
    t = spark.createDataFrame(target, "k int, v int")
    s = spark.createDataFrame(source, "k int, v int")
    if conflict:
        try:
            upsert_all(t, s, ["k"]).collect()
        except Exception as error:
            assert "several source rows" in str(error)
            return
        raise AssertionError("a conflicting source did not stop the upsert")
    got = sorted(((r.k, r.v) for r in upsert_all(t, s, ["k"]).collect()), key=repr)
    assert got == python_upsert(target, source)


@SETTINGS
@given(rows=ROWS)
def test_delete_only_removes_rows_where_the_condition_holds(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int")
    got = sorted(((r.k, r.v) for r in delete_where(df, F.col("k") > 2).collect()), key=repr)
    assert got == sorted((r for r in rows if r[0] is None or not r[0] > 2), key=repr)


@SETTINGS
@given(target=ROWS, source=ROWS)
def test_insert_missing_never_changes_stored_rows(spark, target, source):
    source = list({(k, v) for k, v in source})
    new_keys = [k for k, _ in source if k is not None and all(t[0] != k for t in target)]
    if len(new_keys) != len(set(new_keys)):
        return
    t = spark.createDataFrame(target, "k int, v int")
    s = spark.createDataFrame(source, "k int, v int")
    got = sorted(((r.k, r.v) for r in insert_missing(t, s, ["k"]).collect()), key=repr)
    stored = {k for k, _ in target if k is not None}
    expected = list(target) + [r for r in source if r[0] is None or r[0] not in stored]
    assert got == sorted(expected, key=repr)


def test_weekly_windows_count_every_row_and_never_end_before_landing(spark, small_dir):
    counted = windows.weekly_batch_windows(spark, small_dir)
    total = sum(read_raw(spark, small_dir, d).count() for d in ALL_DATASETS)
    assert counted.agg(F.sum("rows")).first()[0] == total
    for dataset in ALL_DATASETS:
        labelled = windows.assign_batch(read_raw(spark, small_dir, dataset))
        early = labelled.filter(F.col("batch_date") < F.date_format(F.col("landed_at"), "yyyy-MM-dd"))
        assert early.count() == 0


def test_load_counts_cover_every_row_and_distinct_never_exceeds_rows(spark, small_dir):
    counts = audits.load_audit_counts(spark, small_dir).collect()
    assert all(r.rows >= r.distinct_rows for r in counts)
    for dataset in ALL_DATASETS:
        rows = sum(r.rows for r in counts if r.dataset == dataset.raw_name)
        assert rows == read_raw(spark, small_dir, dataset).count()
