"""Byte-pair encoding and decoding of whole texts, by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that can end its
encoding.  An automaton over the vocabulary finds all tokens that end at a
position; the right one is the token that forms a valid pair with the last token
of the prefix before it.  Following the stored tokens back from the end gives
the ids, in time linear in the length of the piece.

Each task keeps the ids of the pieces it has met, up to a fixed number of them.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.textblocks import Block, add_columns

TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_PIECES = 250_000

#: White space as Unicode defines it, written out because ``\s`` differs between libraries.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A whole word or other run without white space, with one space before it, or white space that belongs to no such run.
CHUNKS = re.compile(rf" ?[^\W\d_]+(?!\w)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The split pattern of the byte-level vocabularies, for text inside one chunk.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+"
)


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary(dict):
    """A byte-level vocabulary; as a mapping, from chunks of text to their packed ids."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte, model = _byte_characters(), spec["model"]
        as_bytes = {name: bytes(to_byte[c] for c in name) for name in model["vocab"]}
        ids = {as_bytes[name]: i for name, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: b for b, i in ids.items()}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.bytes_of}
        #: Ranks of the merges by pair; of each token, the rank that made it and its two halves.
        self.merges: dict[tuple[int, int], int] = {}
        self.made = {ids[bytes([b])]: (-1, -1, -1) for b in range(256)}
        for rank, pair in enumerate(model["merges"]):
            left, right = (as_bytes[x] for x in (pair if isinstance(pair, list) else pair.split(" ")))
            self.merges[ids[left], ids[right]] = rank
            self.made.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self.fitting: dict[int, bool] = {}
        self.matches = ahocorasick.Automaton()
        for token, (rank, *halves) in self.made.items():
            if rank < 0 or self.fits(*halves, rank):
                self.matches.add_word(self.bytes_of[token].decode("latin-1"), (token, len(self.bytes_of[token])))
        self.matches.make_automaton()
        specials = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.splitter = regex.compile(f"({specials})") if specials else None

    def fits(self, left: int, right: int, before: int = 2**31) -> bool:
        """Whether no merge of a rank below ``before`` joins the two tokens when their texts are encoded together.

        Undoes the merges that made the tokens, latest first.  The parts that then
        meet were neighbours until the next merge took one of them, and would have
        been joined if their own merge came earlier; of equal ranks, the left goes first.
        """
        left_until = right_until = before
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            (left_rank, _, left_end), (right_rank, right_begin, _) = self.made[left], self.made[right]
            if left_rank > right_rank:
                left, left_until = left_end, left_rank
            elif right_rank >= 0:
                right, right_until = right_begin, right_rank
            else:
                return True

    def encode_piece(self, piece: bytes) -> bytes:
        """Packed ids of a piece; ``last`` and ``begins`` hold each prefix's last token and its start."""
        last, begins, fitting = [-1] * (len(piece) + 1), [0] * (len(piece) + 1), self.fitting
        for at, (token, length) in self.matches.iter(piece.decode("latin-1")):
            end = at + 1
            if last[end] < 0:
                begin = end - length
                if begin:
                    pair = last[begin] << 32 | token
                    fits = fitting.get(pair)
                    if fits is None:
                        fits = fitting[pair] = self.fits(last[begin], token)
                    if not fits:
                        continue
                last[end], begins[end] = token, begin
        ids, end = [], len(piece)
        while end:
            ids.append(self.packed[last[end]])
            end = begins[end]
        ids.reverse()
        return b"".join(ids)

    def __missing__(self, chunk: str) -> bytes:
        pieces = [chunk] if chunk.lstrip(" ").isalpha() else PIECES.findall(chunk)
        if len(pieces) == 1:
            packed = self.encode_piece(chunk.encode())
        else:
            packed = b"".join(map(self.__getitem__, pieces))
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(self.fitting) >= REMEMBERED_PIECES:
            self.fitting.clear()
        if len(chunk) <= 64:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        parts = self.splitter.split(text) if self.splitter else [text]
        return b"".join(
            self.special[part].to_bytes(4, "little")
            if i % 2
            else b"".join(map(self.__getitem__, CHUNKS.findall(part)))
            for i, part in enumerate(parts)
        )

    def decode(self, ids: list[int]) -> bytes:
        """The text of the ids in UTF-8; bytes that are no valid text become U+FFFD."""
        joined = b"".join(map(self.bytes_of.__getitem__, ids))
        return joined.decode("utf-8", "replace").encode()


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``token_ids`` (array of int).

    A null text counts as empty and has no ids.  Repeated rows are encoded each,
    an empty table gives an empty one, and a column of that name is replaced.
    """

    def ids(block: Block) -> list[pa.Array]:
        vocab = vocabulary(path)
        packed = [vocab.encode(block.text(i).decode()) for i in range(len(block))]
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        values = np.frombuffer(b"".join(packed), dtype="<i4")
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))]

    return add_columns(docs, ids, "token_ids array<int>", text)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """As ``encode``, with ``decoded``, the text that the ids stand for, from the same pass over the texts."""

    def both(block: Block) -> list[pa.Array]:
        vocab = vocabulary(path)
        packed = [vocab.encode(block.text(i).decode()) for i in range(len(block))]
        ids = [np.frombuffer(p, "<i4") for p in packed]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        decoded = [vocab.decode(i.tolist()).decode() for i in ids]
        values = pa.array(np.concatenate(ids), pa.int32())
        return [pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(decoded, pa.string())]

    return add_columns(docs, both, "token_ids array<int>, decoded string")


def decoded_digests(encoded: DataFrame, path: str) -> DataFrame:
    """Per document, the number of ids and SHA-256 digests of the ids and of the text they give.

    Ids count as little-endian unsigned 32-bit integers, text as UTF-8; null ids as none.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            rows = []
            for ids in batch.column("token_ids"):
                values = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                text = vocab.decode(values.tolist())
                packed = values.astype("<u4").tobytes()
                rows.append((len(values), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text).hexdigest()))
            counts, of_ids, of_text = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(of_ids, pa.string()),
                    pa.array(of_text, pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encoded.select("doc_id", "token_ids").mapInArrow(digest, schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; the digests show both sides of the round trip."""
    path = tokenizer_path(TOKENIZER)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decoded_digests(encode(docs, path), path)
