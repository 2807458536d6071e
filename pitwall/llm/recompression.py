"""Remove passages that earlier documents already contain, found by recompression.

Recompression shortens a sequence of words in rounds: runs of one symbol get a
name, then pairs chosen by a coin for each symbol do.  Names are digests of what
they stand for, so all tasks name equal runs and pairs alike, and equal passages
turn into equal symbols but for their edges.  The symbols deep inside a window
therefore mark equal windows wherever they occur: they are the anchors of
``repeats``, which reveals shared ones and verifies the windows around them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import Scratch
from pitwall.llm.repeats import Symbols, Windows, keyed, removed_items, repeated_ranges, with_ranges
from pitwall.llm.textblocks import Block, Sequence, Words, add_columns, covered, mix, owners, sums

LENGTH = 50
#: The most words that a symbol may stand for after each round.
ROUNDS = (2, 4)
#: How far the text outside a window can change the symbols inside it: by a run and a pair each round.
EDGE = 2 * sum(ROUNDS)


def merge_runs(names: np.ndarray, text: np.ndarray, size: np.ndarray, most: int) -> np.ndarray:
    """Name runs of one symbol that stand for ``most`` words at most; returns which symbols stay."""
    same = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    heads = np.flatnonzero(np.concatenate([[True], ~same]))
    counts = np.diff(np.append(heads, len(names)))
    merged = (counts > 1) & (counts * size[heads] <= most)
    names[heads[merged]] = mix(names[heads[merged]] * np.uint64(3) + counts[merged].astype(np.uint64))
    size[heads[merged]] *= counts[merged]
    stays = np.ones(len(names), dtype=bool)
    stays[np.repeat(merged, counts)] = False
    stays[heads[merged]] = True
    return stays


def merge_pairs(names: np.ndarray, text: np.ndarray, size: np.ndarray, most: int, turn: int) -> np.ndarray:
    """Name neighbours whose coins say left and right; returns which symbols stay."""
    coin = mix(names + np.uint64(turn)) & np.uint64(1) == 1
    pair = coin[:-1] & ~coin[1:] & (text[1:] == text[:-1]) & (size[:-1] + size[1:] <= most)
    at = np.flatnonzero(pair)
    names[at] = mix(mix(names[at]) * np.uint64(5) + names[at + 1])
    size[at] += size[at + 1]
    stays = np.ones(len(names), dtype=bool)
    stays[at + 1] = False
    return stays


def word_symbols(block: Block) -> Symbols:
    """Words as items; a position ranks by the name of the symbol that starts there, if one does."""
    words = Words(block)
    names, start = words.hashes.copy(), np.arange(len(words))
    text, size = owners(words.first), np.ones(len(words), dtype=np.int64)
    for turn, most in enumerate(ROUNDS):
        if len(names):
            stays = merge_runs(names, text, size, most)
            names, start, text, size = (x[stays] for x in (names, start, text, size))
            stays = merge_pairs(names, text, size, most, turn)
            names, start, text, size = (x[stays] for x in (names, start, text, size))
    ranks = np.full(len(words), np.iinfo(np.uint64).max, dtype=np.uint64)
    ranks[start] = mix(names)
    return Symbols(Sequence(words.hashes), words.first, ranks)


def word_windows(length: int) -> Windows:
    return Windows(length, EDGE, length - 2 * EDGE - ROUNDS[-1] + 1, word_symbols)


def find_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``low`` and ``high``: word ranges in windows of ``length`` words that an earlier row has.

    Earlier means a smaller ``doc_id``; rows without one come last, and rows that
    share one keep what they share.  Null texts have no words; an empty table
    gives an empty one.  ``length`` is at least 32.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    rows = keyed(docs.drop("low", "high", "doc", "mark"))
    ranges = repeated_ranges(rows.select("doc", "mark", "text"), word_windows(length), scratch, earlier=True)
    return with_ranges(rows, ranges).drop("doc", "mark")


def kept_words(block: Block) -> tuple[Words, np.ndarray, list[bytes]]:
    """The words of each text, which of them are covered, and the others joined by spaces."""
    words = Words(block)
    gone = removed_items(block, words.first)
    texts = []
    for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
        ends = zip(words.start[a:b][~gone[a:b]].tolist(), words.end[a:b][~gone[a:b]].tolist())
        texts.append(b" ".join([block.data[s:e].tobytes() for s, e in ends]))
    return words, gone, texts


def rest_of_texts(block: Block) -> list[pa.Array]:
    """The texts without the covered words and the white space behind them; null stays null."""
    words = Words(block)
    at = np.flatnonzero(removed_items(block, words.first))
    last = words.first[1:][owners(words.first)[at]] == at + 1
    after = np.where(last, words.end[at], words.start[np.minimum(at + 1, len(words) - 1)])
    kept = ~covered(len(block.data), words.start[at], after)
    ends = np.concatenate([[0], np.cumsum(kept)])[block.offsets]
    data = block.data[kept].tobytes()
    texts = [data[a:b].decode() for a, b in zip(ends, ends[1:])]
    return [pa.array(texts, pa.string(), mask=block.column("text").is_null().to_numpy(zero_copy_only=False))]


def cut_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the passages cut from ``text`` that ``find_repeated_passages`` finds."""
    cut = add_columns(find_repeated_passages(docs, length), rest_of_texts, "rest string")
    return cut.withColumn("text", F.col("rest")).select(docs.columns)


def kept_digests(block: Block) -> list[pa.Array]:
    words, gone, texts = kept_words(block)
    counts = [words.counts, sums(gone, words.first)]
    digests = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
    return [*(pa.array(c.astype(np.int64)) for c in counts), digests]


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in passages of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = add_columns(find_repeated_passages(docs), kept_digests, "n_words long, n_removed long, kept_sha256 string")
    return found.drop("text", "low", "high")
