"""Benchmark items inside documents, found by a prefix-filtered join of word shingles.

An item is cut into windows of consecutive words, and a document holds a window
only if it holds every shingle of it.  So one shingle of each window is enough
to look for: the one that is rarest in the documents, which have to be counted
for that first.  Windows with a shingle that no document holds are left out.
Where a document has a window's rarest shingle, the place tells where the window
would begin; it counts if it fits between the text's ends and all words are equal.

The windows are sent to all tasks in parts of a fixed size, with one pass over
the documents for each part, so an item collection of any size can be searched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import Scratch

WINDOW = 10
SHINGLE = 3
#: Windows are broadcast in parts of about so many bytes.
PART_BYTES = 32 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of ASCII characters other than digits and lower-case letters part the words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order, with A-Z lower-cased; none for a null text."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(whole) == F.char_length(whole)
    lowered = F.when(ascii_only, F.lower(whole)).otherwise(F.translate(whole, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def shingle(sequence: Column, at: Column, length: int) -> Column:
    """The hash of the ``length`` words from ``at`` on; words past the end don't count."""
    return F.xxhash64(*(F.get(sequence, at + i) for i in range(length)))


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """(item, window) for every item and each of its windows; a shorter item is one window."""
    parted = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), words(F.col(f"`{text}`")).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    starts = parted.where(F.size("words") > 0).select(
        "item", "words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start")
    )
    return starts.select("item", F.slice("words", F.col("start"), F.col("size")).alias("window"))


def parts(table: DataFrame, size: Column, part_bytes: int) -> list[DataFrame]:
    """``table``, which has a ``key``, cut by its key into parts of about ``part_bytes``."""
    count = (table.agg(F.sum(size)).first()[0] or 0) // part_bytes + 1
    return [table.where(F.pmod(F.xxhash64("key"), F.lit(count)) == i) for i in range(count)]


def places(texts: DataFrame, keys: DataFrame, length: int) -> DataFrame:
    """The rows of ``keys`` that ``texts`` (with ``words``) hold a shingle of, once for each place ``at``."""
    spread = texts.select("*", F.posexplode("words").alias("at", "word"))
    return spread.withColumn("key", shingle(F.col("words"), F.col("at"), length)).join(F.broadcast(keys), "key")


def rarest_shingles(texts: DataFrame, windows: DataFrame, scratch: Scratch, length: int, part_bytes: int) -> DataFrame:
    """(key, offset, window_id, window): each window's rarest shingle, if ``texts`` hold all its shingles."""
    offsets = F.sequence(F.lit(0), F.size("window") - length)
    shingles = windows.select("*", F.explode(offsets).alias("offset"))
    shingles = shingles.withColumn("key", shingle(F.col("window"), F.col("offset"), length))
    keys = scratch.store(shingles.select("key").distinct(), f"keys-{length}")
    found = [places(texts, part, length).groupBy("key").count() for part in parts(keys, F.lit(32), part_bytes)]
    counted = shingles.join(reduce(DataFrame.unionByName, found), "key", "left")
    rarest = counted.groupBy("window_id").agg(
        F.min(F.struct("count", "key", "offset")).alias("least"), F.count("count").alias("present"), F.count("*").alias("all")
    )
    rarest = rarest.where("present = all").select("window_id", "least.key", "least.offset")
    return scratch.store(rarest.join(windows, "window_id"), f"rarest-{length}")


def mark_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` and ``hit_items``.

    ``hit_words`` lists, in order and from 0, the words inside any occurrence of
    any item's window of ``window`` words; ``hit_items`` lists the ids, as
    strings in their order, of the items with such a window.  An item with fewer
    words is a window of its own, and one without words has none.  Null texts
    have no words.  Repeated rows are each marked, as are rows without an id;
    items that share an id count as one, and items without an id mark words but
    aren't listed.  Other columns pass, whatever their names; those named like
    the new ones are replaced.  Empty tables are fine on either side.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    whole = F.col(f"`{text}`")
    identity = [F.col(f"`{doc_id}`").alias("id"), F.xxhash64(whole).alias("digest")]
    texts = docs.where(whole.isNotNull()).select(*identity, words(whole).alias("words"))

    owned = scratch.store(item_windows(items, item_id, text, window).distinct(), "owned")
    distinct = owned.select("window").distinct().withColumn("window_id", F.monotonically_increasing_id())
    windows = scratch.store(distinct, "windows")
    owners = owned.join(windows, "window").select("window_id", "item")

    least = F.least(F.size("window"), F.lit(SHINGLE))
    nothing = [F.lit(0).cast(kind).alias(name) for name, kind in (("window_id", "long"), ("begin", "int"), ("size", "int"))]
    found = texts.select(*nothing, "id", "digest").where(F.lit(False))
    for (length,) in windows.select(least).distinct().collect():
        rarest = rarest_shingles(texts, windows.where(least == length), scratch, length, part_bytes)
        held = F.aggregate("window", F.lit(64), lambda total, word: total + F.octet_length(word) + 16)
        for part in parts(rarest, held, part_bytes):
            begin, size = F.col("at") - F.col("offset"), F.size("window")
            fits = (begin >= 0) & (begin + size <= F.size("words"))
            equal = F.slice("words", F.greatest(begin, F.lit(0)) + 1, size) == F.col("window")
            hits = places(texts, part, length).where(fits & equal)
            found = found.unionByName(hits.select("window_id", begin.alias("begin"), size.alias("size"), "id", "digest"))

    marks = found.join(owners, "window_id").groupBy("id", "digest").agg(
        F.collect_set(F.struct("begin", "size")).alias("spans"), F.collect_set("item").alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["begin"] + s["size"] - 1)))
    marks = marks.select("id", "digest", F.array_sort(F.array_distinct(covered)).alias("hits"), F.array_sort("items").alias("items"))

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *identity, F.size(words(whole)).alias("n"))
    same = rows["id"].eqNullSafe(marks["id"]) & (rows["digest"] == marks["digest"])
    new = {"n_words": F.col("n").cast("long"), "hit_words": F.coalesce("hits", F.array().cast("array<int>"))}
    new["hit_items"] = F.coalesce("items", F.array().cast("array<string>"))
    passed = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in new]
    return rows.join(marks, same, "left").select(*passed, *(column.alias(name) for name, column in new.items()))


def decontaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in benchmark items, and in which."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return mark_items(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
