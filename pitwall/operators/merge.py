"""Row changes on plain DataFrames: upsert, column merge, insert-only merge,
conditional update and delete, and deterministic de-duplication.

Parquet has no MERGE, UPDATE or DELETE, so each change is expressed as a
join or a projection that yields the table's next state.  Keys match with
plain ``=`` unless ``null_safe`` is set, so a key with a NULL part never
matches and its rows are inserted again, as a SQL MERGE would do.

All operators are lazy DataFrame transforms; none collects rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COUNT = "__source_rows"
_IN_TARGET = "__in_target"
_IN_SOURCE = "__in_source"


def fail_if(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Pass rows through, but stop the job with ``message`` if ``condition``
    holds on any row.  The check is a filter, so it cannot be pruned away."""
    return df.filter(F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    parts = [
        left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        for k in keys
    ]
    condition = parts[0]
    for part in parts[1:]:
        condition = condition & part
    return condition


def all_not_null(keys: Sequence[str]) -> Column:
    """True where every key column is non-NULL."""
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(k).isNotNull()
    return condition


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """Fail if two rows share a key whose parts are all non-NULL.

    The window shuffles by the key, which a following join on the same key
    reuses, so the check costs no extra exchange there.
    """
    counted = df.withColumn(_COUNT, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    checked = fail_if(
        counted,
        all_not_null(keys) & (F.col(_COUNT) > 1),
        f"{what} holds several rows for one key {tuple(keys)}",
    )
    return checked.drop(_COUNT)


def upsert_all(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Next state of ``target`` after merging ``source`` on ``keys``:
    a matched target row is replaced by the whole source row, unmatched source
    rows are inserted, other target rows stay.

    Several source rows matching one stored row stop the job, while
    unmatched duplicates are all inserted (SQL MERGE semantics).  Without a
    target the result is the source.
    """
    columns = source.columns
    if target is None:
        return source
    source_keys = source.groupBy(*keys).agg(F.count(F.lit(1)).alias(_COUNT))
    joined = target.join(source_keys, _key_match(target, source_keys, keys, null_safe), "left")
    kept = fail_if(
        joined,
        F.col(_COUNT) > 1,
        f"several source rows match one stored row on {tuple(keys)}",
    ).filter(F.col(_COUNT).isNull())
    kept = kept.select([target[c] for c in columns])
    return kept.unionByName(source.select(*columns))


def without_reload(target: DataFrame, keys: Sequence[str], loaded: Column) -> DataFrame:
    """``target`` without the rows that loading a drop again inserts again: those the
    drop stored (``loaded``) with a NULL key part, which no merge can match."""
    return target.filter(all_not_null(keys) | ~F.coalesce(loaded, F.lit(False)))


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    null_safe: bool = False,
) -> DataFrame:
    """General merge: matched rows take the ``update`` expressions (columns not
    listed keep their stored values), unmatched source rows are inserted with
    the ``insert`` expressions (columns not listed are NULL).

    Expressions refer to the stored row as ``t.<column>`` and to the source
    row as ``s.<column>``.  Results are cast to the target's column types.
    """
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    s = source.withColumn(_IN_SOURCE, F.lit(True)).alias("s")
    counted = s.withColumn(_COUNT, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    counted = counted.alias("s")
    condition = None
    for k in keys:
        part = F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) if null_safe else F.col(f"t.{k}") == F.col(f"s.{k}")
        condition = part if condition is None else condition & part
    joined = t.join(counted, condition, "full_outer")
    matched = F.col(f"t.{_IN_TARGET}").isNotNull() & F.col(f"s.{_IN_SOURCE}").isNotNull()
    source_only = F.col(f"t.{_IN_TARGET}").isNull()
    joined = fail_if(
        joined,
        matched & (F.col(f"s.{_COUNT}") > 1),
        f"several source rows match one stored row on {tuple(keys)}",
    )
    out = []
    for field in target.schema.fields:
        name = field.name
        stored = F.col(f"t.{name}")
        on_update = update.get(name, stored)
        on_insert = insert.get(name, F.lit(None))
        value = F.when(matched, on_update).when(source_only, on_insert).otherwise(stored)
        out.append(value.cast(field.dataType).alias(name))
    return joined.select(out)


def insert_missing(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Insert-only merge: add source rows whose key is not stored; stored rows
    never change.  Several distinct source rows for one new non-NULL key stop
    the job.  Rows with a NULL key part never match, so they are inserted."""
    fresh = source if target is None else source.join(
        target.select(*keys), _key_match(source, target.select(*keys), keys, False), "left_anti"
    )
    fresh = require_unique_keys(fresh.dropDuplicates(), keys, "merge source")
    if target is None:
        return fresh
    return target.unionByName(fresh.select(*target.columns))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE condition`` as one projection.

    Right-hand sides see the row before the update; rows where the condition
    is false or NULL keep every value.  Column types are kept.
    """
    hit = F.coalesce(condition, F.lit(False))
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        [
            F.when(hit, assignments[c]).otherwise(F.col(c)).cast(types[c]).alias(c)
            if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE ... WHERE condition``: rows where it is NULL stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key (NULL key parts group together): the first row in
    ``order_by``, which should be a total order so the pick is repeatable."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("__pick", rank).filter(F.col("__pick") == 1).drop("__pick")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str, first: bool = False) -> DataFrame:
    """Closed form of replaying upserts in ``version`` order: for each key with
    all parts non-NULL keep the rows of its latest version (with ``first``, of
    its earliest, as insert-only merges do); rows with a NULL key part are all
    kept, since they never match."""
    latest = (F.min if first else F.max)(version).over(Window.partitionBy(*keys))
    return (
        df.withColumn("__latest", latest)
        .filter(~all_not_null(keys) | (F.col(version) == F.col("__latest")))
        .drop("__latest")
    )
