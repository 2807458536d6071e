"""Text operators against brute-force versions on small, made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm import mixing, near_duplicates, recompression, shards, suffix_sort, vector_graph
from pitwall.llm.textblocks import add_columns


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, runs of one word, empty and null texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.randint(60, 200)) for _ in range(30)]
    passage = rng.choices(words, k=70)
    made = [" ".join(b) for b in base]
    made += [" ".join([*b[:20], *passage, *b[20:]]) for b in base[:8]]
    made += [" ".join([*b[:50], "changed", *b[51:]]) for b in base[10:20]]
    return [*made, *made[:4], "a " * 120, "a " * 90 + "b", "a b " * 70, "x", "", None, "é\n" * 130, made[0] + "\n" + made[0]]


def covered(n: int, starts: list[int], length: int) -> list[bool]:
    inside = {i for s in starts for i in range(s, s + length)}
    return [i in inside for i in range(n)]


def test_passages_of_earlier_documents_are_removed(documents, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        starts = []
        for s in range(len(words) - 49):
            if first.setdefault(tuple(words[s : s + 50]), i) < i:
                starts.append(s)
        gone = covered(len(words), starts, 50)
        rest = " ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (len(words), sum(gone), hashlib.sha256(rest.encode()).hexdigest())
    found = recompression.find_repeated_passages(documents(texts))
    rows = add_columns(found, recompression.kept_digests, "n long, removed long, digest string").collect()
    assert {r.doc_id: (r.n, r.removed, r.digest) for r in rows} == expected
    cut = {r.doc_id: r.text for r in recompression.cut_repeated_passages(documents(texts)).collect()}
    assert all(hashlib.sha256(" ".join((cut[i] or "").split()).encode()).hexdigest() == e[2] for i, e in expected.items())


def test_repeated_bytes_are_removed(documents, texts):
    encoded = [(t or "").encode() for t in texts]
    seen = Counter(t[s : s + 200] for t in encoded for s in range(len(t) - 199))
    found = suffix_sort.find_repeated_bytes(documents(texts))
    rows = add_columns(found, suffix_sort.kept_digests, "n long, removed long, spans long, digest string").collect()
    for row in rows:
        text = encoded[row.doc_id]
        gone = covered(len(text), [s for s in range(len(text) - 199) if seen[text[s : s + 200]] > 1], 200)
        rest = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.removed, row.digest) == (sum(gone), hashlib.sha256(rest).hexdigest())


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in root:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates.near_duplicate_groups(documents(texts), length=3, similarity="0.85").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in range(len(sets))}


def test_chains_of_near_copies_are_joined_beyond_their_first_text(documents):
    # Each text changes one more word of the one before it, so most are far from the first; the blocks hold several of them.
    words = [f"w{i}" for i in range(150)]
    chain = [" ".join([*(f"x{j}" for j in range(i)), *words[i:]]) for i in range(150)]
    other = [" ".join([*words[:75], *(f"y{j}" for j in range(75))])]
    rows = near_duplicates.near_duplicate_groups(documents(chain + other), length=3, similarity="0.85").collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: 0 if i < 150 else 150 for i in range(151)}


def test_shards_hold_every_row_once_and_evenly(documents, texts):
    rows = shards.shuffled_shards(documents(texts), shards=4, bucket_bytes=4000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_rows_without_an_id_are_scattered_too(spark):
    rows = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("x" * 99).alias("text"))
    per_bucket = [r["count"] for r in shards.scattered(rows, 8, seed=1).groupBy("bucket").count().collect()]
    assert len(per_bucket) == 8 and max(per_bucket) < 650
    placed = shards.shuffled_shards(rows, shards=4, bucket_bytes=50_000).select("shard", "slot").distinct()
    assert placed.count() == 4000 and placed.agg(F.max("slot")).first()[0] == 999


def test_mixing_reaches_the_weights(spark):
    rows = spark.range(8000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") < 6000, "big").alias("source")
    )
    mixed = mixing.mix_sources(rows, {"big": 1.0}).groupBy("source").count().collect()
    assert [r.source for r in mixed] == ["big"] and abs(mixed[0]["count"] - 8000) < 400
    even = {r.source: r["count"] for r in mixing.mix_sources(rows).groupBy("source").count().collect()}
    assert even["big"] < 6000 and even[None] > 2000


def test_mixing_repeats_a_tiny_source_as_often_as_its_weight_asks(spark):
    rows = spark.range(2001).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") > 0, "x" * 99).alias("text"), (F.col("id") > 0).cast("string").alias("source")
    )
    mixed = mixing.mix_sources(rows, {"false": 1.0, "true": 99.0}).where("source = 'false'")
    counts = mixed.agg(F.count("*").alias("n"), F.countDistinct("copy").alias("copies"), F.max("copy").alias("last")).first()
    assert abs(counts.n - 2000) < 250 and counts.n == counts.copies == counts.last


def test_high_rates_are_drawn_from_one_poisson_distribution(spark):
    rows = spark.range(401).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") == 400, "x" * 599_599).alias("text"), (F.col("id") < 400).cast("string").alias("source")
    )
    copies = mixing.mix_sources(rows, {"true": 1.0}).groupBy("doc_id").count()
    drawn = copies.agg(F.count("*").alias("n"), F.mean("count").alias("mean"), F.var_samp("count").alias("variance")).first()
    assert drawn.n == 400 and abs(drawn.mean - 1500) < 10 and 1100 < drawn.variance < 1900


def test_vectors_are_linked_within_labels(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.1], 1), (2, [1.0, 0.0], 2), (3, [0.0, 0.0], 1), (4, None, 1), (5, [1.0, None], 1),
            (6, [1.0, 0.0], None), (7, [float("nan"), 1.0], 1), (8, [0.0, 1.0], 1), (9, [5.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_graph.vector_groups(vectors).collect()}
    assert found == {i: (2, 0, i == 0) if i in (0, 1, 9) else (0, i, True) for i in range(10)}


def test_vector_groups_equal_all_pairs_and_list_no_pairs_of_copies(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    middles = rng.normal(size=(60, 16))
    points = np.concatenate([np.repeat(middles, 40, axis=0) + rng.normal(size=(2400, 16)) * 0.25, np.repeat(middles[:1], 600, axis=0)])
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = units @ units.T >= vector_graph.SIMILARITY
    root = np.arange(len(points))
    while True:
        lower = np.where(linked, root[None, :], len(root)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    vectors = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_graph.vector_groups(vectors).collect()}
    assert found == {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(len(points))}

    sizes = []
    store = vector_graph.Scratch.store

    def counting(scratch, df, name):
        stored = store(scratch, df, name)
        if name.startswith("links"):
            sizes.append(stored.count())
        return stored

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_graph.Scratch, "store", counting)
        vector_graph.vector_groups(vectors.where("vec_id >= 2400")).count()
    assert sizes == [599]
