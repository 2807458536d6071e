"""Remove byte strings that occur more than once in a corpus.

The suffixes of all texts are sorted by radix passes, but only as deep as the
threshold: suffixes whose digits so far occur once leave the sort, and those
still equal at full depth are exactly the repeated strings.  The digits of a pass
are digests of longer and longer stretches, and neighbouring suffixes pass
together as a run while they can (see ``repeats``).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.components import Scratch
from pitwall.llm.repeats import Symbols, Windows, keyed, removed_items, repeated_ranges, with_ranges
from pitwall.llm.textblocks import Block, add_columns, sums

LENGTH = 200
#: Bytes that rank a position; they lie within the text all windows of a run share.
RANKED_BYTES = 16
#: Windows that runs are cut into after the first pass, and at the end.
PIECES = (12, 1)


def byte_symbols(block: Block) -> Symbols:
    items = block.bytes_sequence()
    ranks = np.full(len(block.data), np.iinfo(np.uint64).max, dtype=np.uint64)
    found = items.windows(RANKED_BYTES)
    ranks[: len(found)] = found
    return Symbols(items, block.offsets, ranks)


def byte_windows(length: int) -> Windows:
    """The first digit is two fifths of the length, at the windows' common middle."""
    zone = max(1, min(length - RANKED_BYTES, length * 3 // 5))
    return Windows(length, (length - zone) // 4, zone, byte_symbols, PIECES)


def find_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``low`` and ``high``: byte ranges covered by a string of ``length`` bytes that starts elsewhere too.

    Matches lie within one text.  Null texts are empty; equal rows repeat each
    other; an empty table gives an empty one.  ``length`` is at least 32.
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    rows = keyed(docs.drop("low", "high", "doc", "mark"))
    ranges = repeated_ranges(rows.select("doc", "mark", "text"), byte_windows(length), scratch, earlier=False)
    return with_ranges(rows, ranges).drop("doc", "mark")


def kept_digests(block: Block) -> list[pa.Array]:
    gone = removed_items(block, block.offsets)
    kept = np.concatenate([[0], np.cumsum(~gone)])
    rest = block.data[~gone]
    digests = [hashlib.sha256(rest[kept[a] : kept[b]]).hexdigest() for a, b in zip(block.offsets, block.offsets[1:])]
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    filled = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[filled] = gone[filled]
    counts = [np.diff(block.offsets), sums(gone, block.offsets), sums(begins, block.offsets)]
    return [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(digests, pa.string())]


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it lies in repeated strings of 200 bytes, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = add_columns(
        find_repeated_bytes(docs), kept_digests, "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return found.drop("text", "low", "high")
