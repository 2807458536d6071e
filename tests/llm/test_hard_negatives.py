"""Hard negatives, against every anchor compared with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives
from pitwall.llm.hard_negatives import MultiIndex, centres

SCHEMA = "vec_id long, embedding array<float>, label int"


def compared(rows):
    """The expected rows, by sorting all scores of every anchor."""
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows if complete(i, v, label)]
    out = []
    for anchor, q, label in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(map(lambda a, b: a * b, q, v)), i, own) for i, v, own in rows if len(v) == len(q))
        positives = [(s, i) for s, i, own in scores if own == label and i != anchor][:5]
        for bar, positive in positives:
            inside = [(s, i) for s, i, own in scores if own != label and 80 * -bar <= 100 * -s <= 100 * -bar]
            out += [(anchor, positive, rank, i, -bar, -s) for rank, (s, i) in enumerate(inside[:5], 1)]
    return sorted(out)


def complete(i, vector, label):
    return i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(6, 8))
    made = [(i, (middle[i % 6] + rng.normal(size=8) * 0.3).tolist(), int(rng.integers(3))) for i in range(600)]
    same = made[5][1]
    made += [(600 + i, same, i % 3) for i in range(60)]  # many equal vectors
    made += [(700, None, 1), (710, [1.0, None] * 4, 1), (720, [math.nan] * 8, 1), (730, [math.inf] * 8, 1), (740, same, None)]
    return [*made, (None, same, 1), (750, [0.0] * 8, 1), (760, [1.0, 2.0], 1), (761, [1.0, 1.9], 2), (762, [1.0, 2.5], 1), (770, [], 1)]


@pytest.mark.parametrize("at_once", [20_000, 25])
def test_equals_comparing_all_rows(spark, rows, at_once, monkeypatch):
    monkeypatch.setattr(hard_negatives, "INDEXED", 100)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    assert sorted(map(tuple, got.collect())) == compared(rows)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_search_skips_cells_that_cannot_matter():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.integers(-9, 9, size=(300, 6)) + 200 * m for m in rng.integers(-1, 2, size=(8, 6))])
    index = MultiIndex(np.arange(len(x)), np.zeros(len(x)), x, [centres(x[:, :3].astype(float)), centres(x[:, 3:].astype(float))])
    seen = []
    (best,) = index.search(x[0], lambda cell: seen.append(cell) or np.ones(cell.stop - cell.start, bool), [(-(2**63), 2**63 - 1)], 5)
    scores = x @ x[0]
    assert [s for s, _ in best] == sorted(scores.tolist(), reverse=True)[:5]
    assert sum(cell.stop - cell.start for cell in seen) < len(x) / 2


def test_empty_table_and_other_columns(spark):
    df = spark.createDataFrame([], f"{SCHEMA}, anchor int, x int, score int")
    assert hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).count() == 0
