"""What changed between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or has with other ``values``.

    Each key may occur once in either table; null keys match each other, and so do
    null values.  Columns: the keys, ``change`` (``new`` or ``changed``), and each
    value as ``<value>_before`` (null for new rows) and ``<value>_after``.  Adding
    these rows to ``before``, in place of those they match, gives ``after``, but
    for rows that only ``before`` has.
    """
    old = before.select(F.struct(*keys).alias("old_key"), F.struct(*values).alias("old"))
    same_key = [F.col(k).eqNullSafe(F.col("old_key").getField(k)) for k in keys]
    same = [F.col(v).eqNullSafe(F.col("old").getField(v)) for v in values]
    is_new = F.col("old").isNull()
    both = after.join(old, reduce(lambda a, b: a & b, same_key), "left")
    return both.where(is_new | ~reduce(lambda a, b: a & b, same)).select(
        *keys,
        F.when(is_new, "new").otherwise("changed").alias("change"),
        *(c for v in values for c in (F.col("old").getField(v).alias(f"{v}_before"), F.col(v).alias(f"{v}_after"))),
    )
