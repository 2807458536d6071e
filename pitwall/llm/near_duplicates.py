"""Near-duplicate texts by MinHash bands, sequential Bayesian pruning and exact checks.

1. Every text gets a digest of its set of word shingles and MinHash bands; equal
   sets are represented by their smallest document.
2. Texts that agree on a band belong to one family.  The number of bands keeps
   the chance that a pair at the threshold shares none below ``MISS``.
3. Every text is compared in full with its family's smallest text, the pivot.
   Most near copies are joined by this, one comparison each.
4. The texts that are left are compared with all others of their family.  The
   signatures are read batch by batch; a pair is dropped once the posterior chance
   that it reaches the threshold is below ``MISS``, and the shingle sets of the
   others are compared in full.
5. Components of the confirmed links name the groups.

The texts of step 4 are cut into blocks, and each pair of blocks is a task's work,
so no family has to fit into one task.  Two blocks of texts that their pivot has
joined need no comparison.  A pair of blocks reports links that join its texts, at
most one fewer than it has texts, and never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import Scratch, connected_components
from pitwall.llm.textblocks import Block, Sequence, Words, add_columns, hand_few_rows, mix, owners

BAND_ROWS = 6
MISS = 1e-5
BATCH = 32
BLOCK_TEXTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.default_rng(7).integers(0, 2**32, 1024, dtype=np.uint32) | np.uint32(1)


def band_count(similarity: float) -> int:
    """Bands needed so that a pair at the threshold misses all of them with a chance of ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity**BAND_ROWS))


class Shingles:
    """The distinct shingles of each text of a block, in order of the texts."""

    def __init__(self, block: Block, length: int):
        block.data = _LOWER[block.data]
        words = Words(block)
        per_text = np.where(words.counts >= length, words.counts - length + 1, np.minimum(words.counts, 1))
        ends = np.cumsum(per_text)
        text = np.repeat(np.arange(len(block)), per_text)
        start = np.arange(len(text)) + (words.first[:-1] - (ends - per_text))[text]
        stop = np.minimum(start + length, words.first[1:][text])
        hashes = Sequence(words.hashes).hash(start, stop)
        _, firsts = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
        firsts.sort()
        self.hashes, text = hashes[firsts], text[firsts]
        self.first = np.searchsorted(text, np.arange(len(block) + 1))
        self.counts = np.diff(self.first)

    def reduce(self, function: np.ufunc, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.counts), dtype=values.dtype)
        filled = self.counts > 0
        if filled.any():
            out[filled] = function.reduceat(values, self.first[:-1][filled])
        return out

    def signatures(self, size: int) -> np.ndarray:
        """One row of ``size`` minimum hashes for each text."""
        short = (self.hashes >> np.uint64(32)).astype(np.uint32)
        return np.stack([self.reduce(np.minimum, short * factor) for factor in _FACTORS[:size]], axis=1)


def measure(docs: DataFrame, length: int, similarity: float) -> DataFrame:
    """(doc_id, n_shingles, two digests of the shingle set, bands) of every text."""
    bands = band_count(similarity)

    def columns(block: Block) -> list[pa.Array]:
        found = Shingles(block, length)
        signature = found.signatures(bands * BAND_ROWS).astype(np.uint64).reshape(len(block), bands, BAND_ROWS)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(block), bands))
        for row in range(BAND_ROWS):
            keys = mix(keys * np.uint64(31) + signature[:, :, row])
        offsets = np.arange(0, (len(block) + 1) * bands, bands, dtype=np.int32)
        return [
            pa.array(found.counts.astype(np.int64)),
            pa.array(found.reduce(np.add, found.hashes).view(np.int64)),
            pa.array(found.reduce(np.add, mix(found.hashes)).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
        ]

    fields = "n_shingles long, set_a long, set_b long, bands array<long>"
    return add_columns(docs.select("doc_id", "text"), columns, fields).drop("text")


def least_matches(similarity: float, compared: int) -> int:
    """The fewest equal hashes of ``compared`` that leave a posterior chance of ``MISS`` (uniform prior)."""
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if chance >= MISS:
            return m
    return compared


def likely_pairs(signatures: np.ndarray, side: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs of texts (one of each side, or any if there is one side) that no batch of hashes rules out."""
    if side.all() or not side.any():
        a, b = np.triu_indices(len(side), 1)
    else:
        a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(~side), np.flatnonzero(side), indexing="ij"))
    matches = np.zeros(len(a), dtype=np.int64)
    for begin in range(0, signatures.shape[1], BATCH):
        batch = signatures[:, begin : begin + BATCH]
        matches += (batch[a] == batch[b]).sum(axis=1)
        keep = matches >= least_matches(similarity, min(begin + BATCH, signatures.shape[1]))
        a, b, matches = a[keep], b[keep], matches[keep]
    return np.stack([a, b], axis=1)


def confirmed_links(
    sets: list[np.ndarray], joined: np.ndarray, pairs: np.ndarray, similarity: Fraction
) -> Iterator[tuple[int, int]]:
    """Links among ``pairs`` that join texts not yet joined, confirmed on whole (sorted) sets.

    The texts marked in ``joined`` are joined with each other from the start.
    """
    root = np.where(joined, np.argmax(joined), np.arange(len(sets))).tolist()

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in pairs.tolist():
        ra, rb = find(a), find(b)
        if ra == rb:
            continue
        small, large = sorted((sets[a], sets[b]), key=len)
        if len(small) * similarity.denominator < len(large) * similarity.numerator:
            continue
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        common = int(np.count_nonzero(large[at] == small))
        if common * similarity.denominator >= (len(small) + len(large) - common) * similarity.numerator:
            root[rb] = ra
            yield a, b


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``keys`` in sorted batches, joined across batch borders."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
            key = tuple(values[begin])
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def shingle_sets(members: DataFrame, length: int, similarity: Fraction) -> DataFrame:
    """``members`` with their short ``signature`` and sorted set of ``shingles`` instead of their text."""
    bands = band_count(float(similarity))

    def sets(block: Block) -> list[pa.Array]:
        found = Shingles(block, length)
        text = owners(found.first)
        ordered = found.hashes[np.lexsort((found.hashes, text))]
        signature = found.signatures(bands * BAND_ROWS).astype(np.uint8)
        return [
            pa.array([row.tobytes() for row in signature], pa.binary()),
            pa.ListArray.from_arrays(pa.array(found.first.astype(np.int32)), pa.array(ordered.view(np.int64))),
        ]

    known = add_columns(members, sets, "signature binary, shingles array<long>").drop("text")
    return known.withColumn("row", F.monotonically_increasing_id())


def compared_with_pivots(known: DataFrame, pivots: DataFrame, similarity: Fraction) -> DataFrame:
    """(row, doc_id, family, joined): whether each text is linked with its family's pivot; the pivot itself is."""
    common = F.size(F.array_intersect("shingles", "pivot"))
    either = F.size("shingles") + F.size("pivot") - common
    return known.join(pivots, "family").select(
        "row", "doc_id", "family", (common * similarity.denominator >= either * similarity.numerator).alias("joined")
    )


def block_counts(compared: DataFrame) -> DataFrame:
    """Per family with texts that its pivot hasn't joined: how many blocks they fill (``open``), and the others (``closed``)."""
    blocks = lambda condition: F.ceil(F.count_if(condition) / BLOCK_TEXTS).cast("int")
    counts = compared.groupBy("family").agg(blocks(~F.col("joined")).alias("open"), blocks(F.col("joined")).alias("closed"))
    return counts.where("open > 0")


def block_links(known: DataFrame, compared: DataFrame, counts: DataFrame, similarity: Fraction) -> DataFrame:
    """Links (a, b) that join the texts their pivot hasn't joined with others of their family."""
    # Open texts lie in the first blocks and meet all of them, joined ones in the last and meet only open ones.
    some = lambda parts: F.pmod(F.xxhash64("row"), F.col(parts)).cast("int")
    part = F.when(F.col("joined"), F.col("open") + some("closed")).otherwise(some("open"))
    partners = F.when(F.col("joined"), F.col("open")).otherwise(F.col("open") + F.col("closed"))
    placed = compared.join(counts, "family").select("row", "joined", part.alias("part"), partners.alias("partners"))
    dealt = known.join(placed, "row").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    keys = ["family", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            together = group.combine_chunks()
            ids = together.column("doc_id").to_numpy()
            rows = np.frombuffer(b"".join(together.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            side = together.column("part").to_numpy() == together.column("high").to_numpy()
            two_blocks = together.column("low")[0] != together.column("high")[0]
            if two_blocks and (side.all() or not side.any()):
                continue
            pairs = likely_pairs(rows, side, float(similarity))
            if len(pairs):
                whole = [x.values.to_numpy().view(np.uint64) for x in together.column("shingles")]
                joined = together.column("joined").to_numpy()
                found = list(confirmed_links(whole, joined, pairs, similarity))
                if found:
                    a, b = np.array(found).T
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    dealt = dealt.select(*keys, "part", "joined", "doc_id", "signature", "shingles")
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, length: int = 5, similarity: str = "0.8") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    Words are lower-cased in A-Z.  Two texts are linked when the Jaccard
    similarity of their sets of ``length``-word shingles is at least
    ``similarity``; a text with fewer words has one shingle, all of them.  A
    component is named by its smallest doc_id, and the row with that id is kept.
    Null texts and texts without words are linked with nothing and kept.  Rows
    without an id are kept, with a null component.  An empty table gives an
    empty one.
    """
    spark, share = docs.sparkSession, Fraction(similarity)
    hand_few_rows(spark)
    scratch = Scratch(spark, "near-duplicates")
    measured = scratch.store(measure(docs, length, float(share)), "measured")
    key = ["set_a", "set_b", "n_shingles"]
    named = measured.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = scratch.store(
        named.groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "classes"
    )

    # Every text of a band points at the band's smallest text.
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(hubs, "band").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    families = scratch.store(connected_components(near, scratch, "families"), "families")
    members = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    # Members grow with the input, so their texts are shuffled to them at any size.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id")
    known = scratch.store(shingle_sets(texts, length, share), "sets")
    # Tables are stored before joins on the family, so that Spark may split large families.
    pivots = known.where("doc_id = family").groupBy("family").agg(F.min_by("shingles", "row").alias("pivot"))
    compared = scratch.store(compared_with_pivots(known, scratch.store(pivots, "pivots"), share), "compared")
    counts = scratch.store(block_counts(compared), "counts")
    by_pivot = compared.where("joined AND doc_id <> family").select(F.col("doc_id").alias("a"), F.col("family").alias("b"))
    links = scratch.store(by_pivot.unionByName(block_links(known, compared, counts, share)), "links")
    scratch.drop("sets")

    joined = scratch.store(connected_components(links, scratch, "groups"), "groups")
    named_groups = classes.select(*key, F.col("doc_id").alias("id")).join(joined, "id", "left")
    component = F.coalesce("component", "id").alias("component_id")
    by_set = named_groups.select(*key, component)
    found = measured.select("doc_id", *key).join(by_set, key, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 percent or more."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, length=3, similarity="0.85")
