"""Benchmark passages in documents, against a plain search of every window."""

from __future__ import annotations

import random
import re

import pytest

from pitwall.llm.decontamination import mark_items

#: Invented words; some differ only in case, some hold characters outside ASCII.
WORDS = ["sun", "Sun", "moon", "é", "É", "7", "tide", "x9", "日本", "rain"]


def parted(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def searched(text, items, window):
    """Hit words and items by comparing every window with every place."""
    words, hits, found = parted(text), set(), set()
    for item, content in items:
        own = parted(content)
        size = min(len(own), window)
        for start in range(len(own) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[start : start + size]:
                    hits.update(range(at, at + size))
                    found.add(item)
    return len(words), sorted(hits), sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    line = lambda n: rng.choice([" ", "-", "\n, "]).join(rng.choices(WORDS, k=n))
    items = [(i, line(rng.choice([1, 2, 3, 5, 6, 9]))) for i in range(8)]
    items += [(8, None), (9, ""), (None, line(7)), (0, line(5)), (10, items[3][1])]
    docs = [(i, line(rng.choice([0, 1, 4, 30, 200]))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "--"), (None, docs[7][1]), (None, None), docs[8], (8, line(30))]
    docs += [(60, f"{items[4][1]} {items[5][1]}"), (61, items[6][1].upper())]
    return docs, items


@pytest.mark.parametrize("part_bytes", [32 << 20, 700])
def test_marks_what_a_plain_search_finds(spark, tables, part_bytes):
    docs, items = tables
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = mark_items(df, spark.createDataFrame(items, "item_id int, text string"), window=5, part_bytes=part_bytes)
    rows = [(r.doc_id, r.text, r.n_words, r.hit_words, r.hit_items) for r in got.collect()]
    want = [(i, text, *searched(text, items, 5)) for i, text in docs]
    assert sorted(rows, key=repr) == sorted(want, key=repr)
    assert any(hits for *_, hits, _ in want)


def test_columns_pass_whatever_their_names(spark):
    names = ["id", "digest", "words", "key", "at", "row", "n", "window", "items", "hits", "spans", "n_words"]
    docs = spark.createDataFrame([(1, "one two three", *range(len(names)))], ["doc_id", "text", *names])
    items = spark.createDataFrame([(5, "two three", 0, 0)], "item_id int, text string, window int, item int")
    row = mark_items(docs, items).first().asDict()
    assert (row["hit_words"], row["hit_items"], row["n_words"]) == ([1, 2], ["5"], 3)
    assert [row[n] for n in names[:-1]] == [*range(len(names) - 1)]


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id int, text string"
    some = spark.createDataFrame([(1, "a b")], docs)
    assert mark_items(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).count() == 0
    assert mark_items(some, spark.createDataFrame([], items)).first()[2:] == (2, [], [])
