"""Find every repeated window of a fixed length in a corpus, byte- or word-wise.

Hashing each window of each text would cost many times the input.  Instead each
window is assigned to an *anchor*, a position inside it that depends on the
window's content alone, so equal windows have equal anchors at equal places.
Neighbouring windows with the same anchor form a *run*, and three passes narrow
the runs down, each with digests of longer text than the one before:

1. the *core*, the text that all windows of a run share; most occur once, and
   then none of the run's windows is repeated;
2. the *hull*, all text of the run; if it occurs again, so do all its windows;
3. the runs left, mostly where a repeat begins or ends, are cut into pieces with
   longer cores and shorter hulls, down to single windows.

Every pass counts digests by grouping, so text that a large part of the corpus
shares is combined before it travels and never gathers in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import Scratch
from pitwall.llm.textblocks import Block, Sequence, add_columns, covered, whole_windows

#: Rows without an id count as later than all others.
NO_ID = 2**63 - 1

#: The lower bits of a priority hold the position, so the leftmost of equals is lowest.
PLACE_BITS = np.uint64(28)


@dataclass
class Symbols:
    """What windows are made of: the items of a block's texts and how they rank as anchors.

    With ``salt``, one value for each text, only texts with equal values have equal windows.
    """

    items: Sequence
    first: np.ndarray
    ranks: np.ndarray
    salt: np.ndarray | None = None

    def digests(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = self.items.hash(start, end)
        return found if self.salt is None else found ^ self.salt[text]


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` items; anchors are the lowest-ranked of ``zone`` items from ``margin`` on.

    ``pieces`` are the numbers of windows that runs are cut into, ending with 1.
    """

    length: int
    margin: int
    zone: int
    symbols: Callable[[Block], Symbols]
    pieces: tuple[int, ...] = (1,)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    tiles = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(tiles, axis=1).ravel()
    behind = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def find_runs(symbols: Symbols, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run, and its anchor."""
    starts = whole_windows(symbols.first, windows.length)
    if not len(starts):
        return starts, starts, starts
    places = np.arange(len(symbols.ranks), dtype=np.uint64)
    ranked = (symbols.ranks >> PLACE_BITS << PLACE_BITS) | places
    lowest = sliding_minimum(ranked, windows.zone)[starts + windows.margin]
    anchors = (lowest & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1)) + 1
    begin = np.concatenate([[0], new])
    return starts[begin], starts[np.append(new, len(starts)) - 1], anchors[begin]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def describe(
    symbols: Symbols, windows: Windows, text: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, size: int
) -> list[pa.Array]:
    """Per text, stretches of neighbouring windows: first window, number, anchor, digests of core and hull.

    Stretches are cut where a window's distance to the anchor is a multiple of
    ``size``, so the cores of equal windows are equal whatever surrounds them.
    """
    far = anchor - low - windows.margin
    pieces = far // size - (anchor - high - windows.margin) // size + 1
    of = np.repeat(np.arange(len(low)), pieces)
    step = far[of] // size - (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    text, anchor = text[of], anchor[of]
    zero = anchor - windows.margin
    first, last = zero - (step + 1) * size + 1, zero - step * size
    last_of_zone = np.maximum(first, zero - windows.zone + 1)
    cores = symbols.digests(text, last, last_of_zone + windows.length)
    low, high = np.maximum(first, low[of]), np.minimum(last, high[of])
    hulls = symbols.digests(text, low, high + windows.length)
    counts = np.bincount(text, minlength=len(symbols.first) - 1)
    start = symbols.first[text]
    columns = [(low - start).astype(np.int32), (high - low + 1).astype(np.int32), (anchor - start).astype(np.int32)]
    return [lists(values, counts) for values in (*columns, cores.view(np.int64), hulls.view(np.int64))]


def describe_runs(block: Block, windows: Windows) -> list[pa.Array]:
    symbols = windows.symbols(block)
    low, high, anchor = find_runs(symbols, windows)
    text = np.searchsorted(symbols.first, low, side="right") - 1
    return describe(symbols, windows, text, low, high, anchor, windows.zone)


def describe_pieces(block: Block, windows: Windows, size: int) -> list[pa.Array]:
    """Cut the stretches in the columns ``in_low``, ``in_n`` and ``in_anchor`` into pieces."""
    symbols = windows.symbols(block)
    text = np.repeat(np.arange(len(block)), np.diff(block.column("in_low").offsets.to_numpy()))
    low, n, anchor = (block.column(f"in_{c}").flatten().to_numpy().astype(np.int64) for c in ("low", "n", "anchor"))
    low, anchor = low + symbols.first[text], anchor + symbols.first[text]
    return describe(symbols, windows, text, low, low + n - 1, anchor, size)


STRETCH = ("low", "n", "anchor", "core", "hull")
FIELDS = "low array<int>, n array<int>, anchor array<int>, core array<long>, hull array<long>"


def exploded(df: DataFrame) -> DataFrame:
    """One row per stretch."""
    rows = df.select("doc", "mark", F.explode(F.arrays_zip(*STRETCH)).alias("x"))
    return rows.select("doc", "mark", *(F.col(f"x.{n}").alias(n) for n in STRETCH))


def judge(stretches: DataFrame, scratch: Scratch, label: str, earlier: bool, apart: bool) -> DataFrame:
    """The stretches that are repeated (``again``) or have to be cut further (``stands``)."""
    stretches = scratch.store(stretches, f"{label}-all")
    cores = stretches.groupBy("core").agg(F.count("*").alias("times")).where("times > 1").select("core")
    shared = scratch.store(stretches.join(cores, "core"), f"{label}-shared")
    scratch.drop(f"{label}-all")
    highest = [F.max("doc").alias("highest")] if apart else []
    hulls = shared.groupBy("core", "hull").agg(F.min("doc").alias("lowest"), F.count("*").alias("times"), *highest)
    hulls = scratch.store(hulls, f"{label}-hulls")
    several = hulls.groupBy("core").agg(F.count("*").alias("n_hulls")).where("n_hulls > 1")
    known = shared.join(hulls, ["core", "hull"]).join(several.select("core", F.lit(True).alias("open")), "core", "left")
    again = F.col("doc") > F.col("lowest") if earlier else F.col("times") > 1
    # One text stands for all that share a hull; its windows are compared with other hulls.
    stands = F.col("doc") == F.col("lowest")
    if apart:
        # Two texts stand for a hull that several have, so that its windows still count as theirs.
        again = F.col("lowest") < F.col("highest")
        stands = stands | (F.col("doc") == F.col("highest"))
    stands = stands & F.coalesce("open", F.lit(False))
    known = known.select("doc", "mark", "low", "n", "anchor", again.alias("again"), stands.alias("stands"))
    judged = scratch.store(known.where("again OR stands"), f"{label}-judged")
    scratch.drop(f"{label}-shared")
    scratch.drop(f"{label}-hulls")
    return judged


def repeated_ranges(
    docs: DataFrame, windows: Windows, scratch: Scratch, earlier: bool, apart: bool = False
) -> DataFrame:
    """Per row, the ranges of items (``low``, ``high``) that repeated windows cover.

    ``docs`` has ``doc``, ``mark`` (a digest of the text, which tells rows with
    equal ids apart) and ``text``.  With ``earlier``, a window counts as repeated
    if a smaller ``doc`` has it, with ``apart`` if any other ``doc`` has it, and
    otherwise if it starts anywhere else.
    """
    runs = add_columns(docs, lambda block: describe_runs(block, windows), FIELDS)
    judged = [judge(exploded(runs), scratch, "runs", earlier, apart)]
    for size in windows.pieces:
        left = judged[-1].where("stands").groupBy("doc", "mark").agg(F.collect_set(F.struct("low", "n", "anchor")).alias("x"))
        left = left.select("doc", "mark", *(F.col(f"x.{c}").alias(f"in_{c}") for c in ("low", "n", "anchor")))
        texts = docs.join(left, ["doc", "mark"])
        cut = add_columns(texts, lambda block, size=size: describe_pieces(block, windows, size), FIELDS)
        judged.append(judge(exploded(cut), scratch, f"pieces-{size}", earlier, apart))
    end = F.col("low") + F.col("n") - 1 + windows.length
    found = [part.where("again").select("doc", "mark", "low", end.alias("high")) for part in judged]
    return functools.reduce(DataFrame.unionByName, found)


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``docs`` with the arrays ``low`` and ``high`` of the ranges of each row (null: none)."""
    joined = ranges.groupBy("doc", "mark").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    return docs.join(joined, ["doc", "mark"], "left").select(
        *docs.columns, F.col("ranges.low").alias("low"), F.col("ranges.high").alias("high")
    )


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``doc`` and ``mark`` that tell its rows apart."""
    return docs.withColumn("doc", F.coalesce("doc_id", F.lit(NO_ID))).withColumn("mark", F.xxhash64("text"))


def removed_items(block: Block, first: np.ndarray) -> np.ndarray:
    """Which items of a block the rows' ranges cover."""
    counts = [len(x) if x.is_valid else 0 for x in block.column("low")]
    text = np.repeat(np.arange(len(block)), counts)
    low, high = (block.column(c).flatten().to_numpy().astype(np.int64) + first[text] for c in ("low", "high"))
    return covered(int(first[-1]), low, high)
