"""The shared folder and the per-run workspaces below it."""

from __future__ import annotations

from pitwall.session import new_workspace, shared_root


def test_workspaces_are_unique_and_below_the_shared_folder(spark):
    root = shared_root(spark)
    first, second = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert first != second
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")


def test_session_runs_in_utc_with_adaptive_execution(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
