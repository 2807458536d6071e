"""Vectorised views of text columns for functions that run inside Spark tasks.

``blocks`` cuts the record batches of a ``mapInArrow`` task into blocks of whole
texts of about a megabyte, so memory stays bounded whatever the batch size; one
text longer than a block is a block of its own.  A ``Block`` holds the texts'
UTF-8 bytes in one array, and ``Words`` the words in them: runs of bytes other
than 0x20 and 0x09-0x0D.

Substring hashes are differences of polynomial prefix sums modulo 2**64 over
random byte values, mixed at the end; equal substrings get equal hashes
anywhere in the data, and each hash costs constant time whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
#: Rows that Spark hands to a Python worker at once, where texts are long.
HANDED_ROWS = 2_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = n + n // 4
            for name, factor in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, factor, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self.up, self.down


_BYTES, _SYMBOLS = Powers(0x9E3779B97F4A7C13), Powers(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


class Sequence:
    """Prefix sums over 64-bit symbol values; hashes any slice in constant time."""

    def __init__(self, values: np.ndarray, powers: Powers = _SYMBOLS):
        up, self.down = powers.upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the slices ``[start, end)``; different lengths get different hashes."""
        slices = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(slices + (end - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all slices of one length, in order of their start."""
        n = max(0, len(self.sums) - length)
        slices = (self.sums[length : length + n] - self.sums[:n]) * self.down[:n]
        return mix(slices + np.uint64(length * 0x9E3779B97F4A7C15 % 2**64))


class Block:
    """Whole texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, batch: pa.RecordBatch, text: str = "text"):
        self.batch = batch
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        places = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        self.offsets = places - places[0]
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = whole[places[0] : places[-1]]

    def __len__(self) -> int:
        return len(self.batch)

    def column(self, name: str) -> pa.Array:
        return self.batch.column(name)

    def bytes_sequence(self) -> Sequence:
        return Sequence(_BYTE_VALUES[self.data], _BYTES)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


class Words:
    """The words of a block: byte ranges, hashes, and the first word of each text."""

    def __init__(self, block: Block):
        solid = np.zeros(len(block.data) + 2, dtype=bool)
        np.logical_not(_SPACE[block.data], out=solid[1:-1])
        begins, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        filled = block.offsets[:-1][block.offsets[1:] > block.offsets[:-1]]
        begins[filled] = solid[1:-1][filled]
        inner = filled[filled > 0]
        ends[inner - 1] = solid[1:-1][inner - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, block.offsets)
        self.counts = np.diff(self.first)
        self.hashes = block.bytes_sequence().hash(self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)


def owners(first: np.ndarray) -> np.ndarray:
    """The index of the text that each item belongs to, from the texts' first items."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def whole_windows(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` items that stay within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - before, counts)


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` items lie in any range ``[start, end)``."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def hand_few_rows(spark: SparkSession) -> None:
    """Bound the memory of batches of long texts, in the JVM and in Python workers, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", HANDED_ROWS)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[Block]:
    """Cut record batches into blocks of whole texts of about ``BLOCK_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < len(batch):
            before = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
            yield Block(batch.slice(begin, stop - begin), text)
            begin = stop


def add_columns(
    df: DataFrame, make: Callable[[Block], list[pa.Array]], fields: str, text: str = "text"
) -> DataFrame:
    """``df`` with new columns that ``make`` derives from whole texts, block by block.

    ``fields`` lists the new columns as DDL, e.g. ``"n long"``.  A column of
    ``df`` with the name of a new one (in any case) is replaced.
    """
    added = StructType.fromDDL(fields)
    taken = {name.lower() for name in added.names}
    kept = [name for name in df.columns if name.lower() not in taken or name == text]
    schema = StructType([df.schema[name] for name in kept if name.lower() not in taken] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            passed = [block.column(n) for n in kept if n.lower() not in taken]
            yield pa.RecordBatch.from_arrays(passed + make(block), names=schema.names)

    return df.select([F.col(f"`{name}`") for name in kept]).mapInArrow(run, schema)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the sum of its items' values."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(again, keys)
    return again[np.minimum(at, len(again) - 1)] == keys
