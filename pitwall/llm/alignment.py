"""Alignment of two tokenizers' ids over the same text.

Token ends, counted in bytes, are put into a dictionary from end to index for
each tokenizer; as ends are small whole numbers, it is an array.  The ends that both have, in order, cut the two id lists into
groups that span the same bytes, and inside a group two tokens are linked if
their bytes overlap.  Links are counted over all texts by pair of ids, so each
link can say how common its pair is and whether its second id has a more common
partner.

Texts are encoded once and their ids stored; counting and scoring read these.
The pair counts, at most one for each pair of the two vocabularies' ids, are sent
to the tasks in parts of a fixed size, with one pass over the ids for each.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.llm.byte_pair import _byte_characters, tokenizer_path
from pitwall.llm.components import Scratch
from pitwall.llm.textblocks import Block, blocks, hand_few_rows, sums

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pair counts that are broadcast at once.
PART_PAIRS = 4_000_000
#: Stretches of text after which a task forgets those that it hasn't met again, and links that it gathers before adding them up.
REMEMBERED, GATHERED = 150_000, 1_000_000
#: Stretches that are encoded at once.
LEARNED = 4_000

#: A space or line break, and all up to the next one that follows something other than white space.
STRETCHES = re.compile(r"[ \n]\s*(?:\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?)?")

COLUMNS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def packed(lists: list[list[int]]) -> list[bytes]:
    """Each list of ids as 32-bit integers."""
    whole = array("i", chain.from_iterable(lists)).tobytes()
    ends = [0, *accumulate(4 * len(ids) for ids in lists)]
    return [whole[a:b] for a, b in pairwise(ends)]


class Encoder:
    """Both tokenizers' ids of whole texts, put together from those of stretches of text.

    No piece of the second vocabulary has a space or line break after another
    character, and the first splits texts there, so stretches are encoded alone.
    """

    def __init__(self, first: str, second: str):
        #: Packed ids by stretch, and the stretches of which either tokenizer loses a part.
        self.ids_a: dict[str, bytes] = {}
        self.ids_b: dict[str, bytes] = {}
        self.older = self.ids_a, self.ids_b
        self.lossy: set[str] = set()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.first = tokenizers.Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        with open(first, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        to_byte = _byte_characters()
        self.bytes_a = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items() if to_byte.keys() >= {*token}}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = {
            i: bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        }
        self.splits = not any(c in piece[1:] for piece in pieces for c in "▁\n" if piece.strip("▁"))
        #: By id: how many bytes a token has.
        self.lengths = [np.zeros(max(table) + 1, np.int64) for table in (self.bytes_a, self.bytes_b)]
        for lengths, table in zip(self.lengths, (self.bytes_a, self.bytes_b)):
            lengths[list(table)] = list(map(len, table.values()))
        self.letter = len(self.second.encode("a"))

    def learn(self, new: list[str]) -> None:
        # The library puts a space before each text; what can't spare one goes behind a letter.
        spare = [s[0] == " " and s.strip(" ") != "" for s in new]
        second = self.second.encode([s[1:] if one else "a" + s for s, one in zip(new, spare)], num_threads=1)
        second = [ids if one else ids[self.letter :] for ids, one in zip(second, spare)]
        first = [encoded.ids for encoded in self.first.encode_batch_fast(new, add_special_tokens=False)]
        self.ids_a.update(zip(new, packed(first)))
        self.ids_b.update(zip(new, packed(second)))
        for ids, table in ((first, self.bytes_a), (second, self.bytes_b)):
            if b"".join([table[i] for some in ids for i in some]) != "".join(new).encode():
                given = (b"".join([table[i] for i in some]) for some in ids)
                self.lossy.update(stretch for stretch, text in zip(new, given) if text != stretch.encode())

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Both tokenizers' packed ids of each text with a space before it; none if either loses text."""
        if len(self.ids_a) > REMEMBERED:
            self.older = self.ids_a, self.ids_b
            self.ids_a, self.ids_b = {}, {}
        parted = [(STRETCHES.findall(" " + t) if self.splits else [" " + t]) if t else [] for t in texts]
        new = set(chain.from_iterable(parted)) - self.ids_a.keys()
        again = new & self.older[0].keys()
        for known, older in zip((self.ids_a, self.ids_b), self.older):
            known.update(zip(again, map(older.__getitem__, again)))
        unknown = list(new - again)
        for i in range(0, len(unknown), LEARNED):
            self.learn(unknown[i : i + LEARNED])
        if self.lossy:
            parted = [stretches if self.lossy.isdisjoint(stretches) else [] for stretches in parted]
        return tuple([b"".join(map(known.__getitem__, stretches)) for stretches in parted] for known in (self.ids_a, self.ids_b))


@functools.lru_cache(maxsize=1)
def encoder(first: str, second: str) -> Encoder:
    return Encoder(first, second)


def encode_both(docs: DataFrame, first: str, second: str, text: str) -> DataFrame:
    """(row, ids_a, ids_b): the packed ids of each text, and the other columns of its row."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select((F.struct(*others) if others else F.lit(0)).alias("row"), F.col(f"`{text}`").alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL("ids_a binary, ids_b binary")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids = encoder(first, second).encode([block.text(i).decode() for i in range(len(block))])
            columns = [block.column("row"), *(pa.array(x, pa.binary()) for x in ids)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(encode, schema)


class Aligned:
    """The groups and links of a block of texts, given by their packed ids."""

    def __init__(self, block: Block, lengths: list[np.ndarray]):
        both = [Block(block.batch, "ids_a"), Block(block.batch, "ids_b")]
        self.ids = [b.data.view(np.int32).astype(np.int64) for b in both]
        self.first = [b.offsets // 4 for b in both]
        ends = [np.cumsum(table[ids]) for table, ids in zip(lengths, self.ids)]
        #: The dictionaries: at each end, how many tokens end there or before, or 0 if none ends there.
        index = [np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, np.int32) for _ in ends]
        for places, e in zip(index, ends):
            places[e] = np.arange(1, len(e) + 1)
        common = np.flatnonzero((index[0] > 0) & (index[1] > 0))
        #: Where each group ends in either list of ids.
        self.cuts = [places[common].astype(np.int64) for places in index]
        self.group_first = np.searchsorted(self.cuts[0], self.first[0], side="right")
        # The bytes between neighbouring ends of either kind lie in one token of each, which makes one link.
        pieces = np.flatnonzero((index[0] > 0) | (index[1] > 0))
        a, b = (ids[np.cumsum(places > 0)[pieces - 1]] for ids, places in zip(self.ids, index))
        self.links = a << 32 | b
        self.link_first = self.first[0] + self.first[1] - self.group_first

    def texts(self, names: dict[str, np.ndarray]) -> list[str]:
        """Per text, its groups: ids of the first tokenizer, ``|``, ids of the second; ``;`` between groups."""
        sizes = [np.diff(cuts, prepend=0) for cuts in self.cuts]
        shown = np.empty(len(self.ids[0]) + len(self.ids[1]), dtype=object)
        before = [np.repeat(self.cuts[1] - sizes[1], sizes[0]), np.repeat(self.cuts[0], sizes[1])]
        for ids, cuts, shift, mark in zip(self.ids, self.cuts, before, "|;"):
            parts = names[","][ids]
            parts[cuts - 1] = names[mark][ids[cuts - 1]]
            shown[np.arange(len(ids)) + shift] = parts
        ends, shown = (self.first[0] + self.first[1]).tolist(), shown.tolist()
        return ["".join(shown[a:b])[:-1] for a, b in zip(ends, ends[1:])]


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def pair_counts(encoded: DataFrame, lengths: list[np.ndarray]) -> DataFrame:
    """(pair, b, n): how many links of all texts join each pair of ids; ``b`` is the second of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # this worker may have encoded before, and needs the memory now
        none = np.zeros(0, np.int64)
        total, waiting, size = (none, none), [], 0
        for block in blocks(batches, "ids_a"):
            waiting.append(np.unique(Aligned(block, lengths).links, return_counts=True))
            size += len(waiting[-1][0])
            if size > GATHERED:
                total, waiting, size = added_up(*map(np.concatenate, zip(total, *waiting))), [], 0
                if len(total[0]) > GATHERED:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, total)], names=["pair", "n"])
                    total = none, none
        total = added_up(*map(np.concatenate, zip(total, *waiting)))
        yield pa.RecordBatch.from_arrays([*map(pa.array, total)], names=["pair", "n"])

    counted = encoded.select("ids_a", "ids_b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.select("pair", F.col("pair").bitwiseAND(2**32 - 1).alias("b"), "n")


def scored(rows: DataFrame, pairs: DataFrame, lengths: list[np.ndarray], last: bool) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` raised by the links among ``pairs``; the ``last`` time, all new columns instead of ids."""
    table = pairs.select("pair", "n", "best").toArrow().sort_by("pair")
    arrays = tuple(table.column(c).to_numpy().astype(np.int64) for c in ("pair", "best", "n"))
    shared = rows.sparkSession.sparkContext.broadcast(arrays)
    fields = COLUMNS if last else "ids_a binary, ids_b binary, n_best long, count_sum long"
    schema = StructType([rows.schema["row"], *StructType.fromDDL(fields)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()
        keys, *values = shared.value
        names = {mark: np.array([f"{i}{mark}" for i in range(max(map(len, lengths)))], dtype=object) for mark in ",|;" if last}
        for block in blocks(batches, "ids_a"):
            found = Aligned(block, lengths)
            at = np.searchsorted(keys, found.links)
            here = np.append(keys, -1)[at] == found.links
            new = {name: block.column(name) for name in ("row", "ids_a", "ids_b")}
            for name, value in zip(("n_best", "count_sum"), values):
                new[name] = block.column(name).to_numpy() + sums(np.append(value, 0)[np.where(here, at, len(keys))], found.link_first)
            if last:
                counts = zip(("n_a", "n_b", "n_groups", "n_links"), (*found.first, found.group_first, found.link_first))
                new |= {name: np.diff(first) for name, first in counts} | {"groups": pa.array(found.texts(names), pa.string())}
            columns = [new[name] if isinstance(new[name], pa.Array) else pa.array(new[name]) for name in schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(score, schema)


def align_tokens(docs: DataFrame, first: str, second: str, text: str = "text", part_pairs: int = PART_PAIRS) -> DataFrame:
    """``docs`` without their text, with the alignment of two tokenizers' ids over it.

    ``first`` is the path of a byte-level vocabulary, ``second`` that of a
    sentencepiece model; both read the text with one space before it, and special
    tokens' strings count as plain text.  New columns: ``n_a`` and ``n_b`` tokens,
    ``n_groups`` and ``n_links``; ``n_best``, the links whose pair is the most
    common one of its second id over all texts, ties included; ``count_sum``, how
    common the links' pairs are, added up; and ``groups``, like ``1,2|7;3|8,9``.

    Texts that are null or empty, or that either tokenizer doesn't give back, have
    zeros and no groups.  Repeated rows each count.  Other columns pass; those
    named like the new ones are replaced.  An empty table gives an empty one.
    """
    hand_few_rows(docs.sparkSession)
    scratch, lengths = Scratch(docs.sparkSession, "alignment"), encoder(first, second).lengths
    encoded = scratch.store(encode_both(docs, first, second, text), "encoded")
    counted = scratch.store(pair_counts(encoded, lengths), "counted")
    most = counted.groupBy("b").agg(F.max("n").alias("most"))
    pairs = scratch.store(counted.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")

    none = F.lit(0).cast("long")
    rows, parts = encoded.withColumns({"n_best": none, "count_sum": none}), pairs.count() // part_pairs + 1
    for i in range(parts):
        part = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == i)
        rows = scored(rows, part, lengths, last=i == parts - 1)
        if i < parts - 1:
            rows = scratch.store(rows, f"scored-{i}")
    new = [field.name for field in StructType.fromDDL(COLUMNS)]
    passed = [c for c in docs.columns if c != text and c.lower() not in new]
    return rows.select(*(F.col("row").getField(c).alias(c) for c in passed), *new)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """The alignment of the byte-level and the piece vocabulary over every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_path(FIRST), tokenizer_path(SECOND))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
