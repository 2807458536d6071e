"""Token counts of texts, kept in a cache keyed by digests of text and tokenizer.

The cache is a Parquet folder of (text digest, tokenizer digest, count).  A run
joins its texts' digests to it, encodes each distinct text that it lacks once,
appends the new counts and reads every document's count from the cache.  A text
counts as it stands: the only normal form that never changes a count is to take
a null text as empty.
"""

from __future__ import annotations

import functools
import hashlib
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.byte_pair import REMEMBERED_PIECES, tokenizer_path
from pitwall.llm.textblocks import Block, add_columns
from pitwall.session import new_workspace

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

CACHE_SCHEMA = "text_digest binary, tokenizer_digest binary, n_tokens long"


class Counter(dict):
    """Token counts by stretch of text: spaces and the characters up to the next space.

    No piece of the vocabulary has a space mark after another character, so
    stretches are encoded independently, and the library counts each new one.
    A vocabulary without that property has whole texts counted instead.
    """

    STRETCHES = re.compile(r" +[^ ]+| +$")

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def __missing__(self, stretch: str) -> int:
        count = len(self.model.encode(stretch[1:])) if len(stretch) > 1 else self.space_only(stretch)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(stretch) <= 64:
            self[stretch] = count
        return count

    def space_only(self, stretch: str) -> int:
        """The library adds one space before a text, so count it behind a letter."""
        return len(self.model.encode("a" + stretch)) - len(self.model.encode("a"))

    def count(self, text: str) -> int:
        if not text or not self.splits or "▁" in text:
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, self.STRETCHES.findall(" " + text)))


@functools.lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def file_digest(path: str) -> bytes:
    """The digest that names a tokenizer version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).digest()


def cached_counts(spark: SparkSession, cache: str, version: bytes) -> DataFrame:
    """One count per text digest for one tokenizer version; runs at the same time may add a digest twice."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    mine = stored.where(F.col("tokenizer_digest") == F.lit(bytearray(version)))
    return mine.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, path: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` without their text, with ``n_bytes`` and ``n_tokens``; new texts join the cache.

    A null text counts as empty (0 bytes, 0 tokens), repeated texts are encoded
    once, an empty table gives an empty one, and columns named like the new ones
    are replaced.
    """
    spark, version = docs.sparkSession, file_digest(path)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(whole, 256))

    known = cached_counts(spark, cache, version)
    texts = docs.select(digest.alias("text_digest"), whole.alias("text"))
    missing = texts.join(known, "text_digest", "left_anti").groupBy("text_digest").agg(F.first("text").alias("text"))

    def counts(block: Block) -> list[pa.Array]:
        count = counter(path).count
        return [pa.array([count(block.text(i).decode()) for i in range(len(block))], pa.int64())]

    counted = add_columns(missing, counts, "n_tokens long").select(
        "text_digest", F.lit(bytearray(version)).alias("tokenizer_digest"), "n_tokens"
    )
    counted.write.mode("append").parquet(cache)

    others = [c for c in docs.columns if c != text and c.lower() not in ("n_bytes", "n_tokens", "text_digest")]
    sized = docs.select(
        *(F.col(f"`{c}`") for c in others), F.octet_length(whole).cast("long").alias("n_bytes"), digest.alias("text_digest")
    )
    return sized.join(cached_counts(spark, cache, version), "text_digest").drop("text_digest")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, flagged where they exceed the context of ``TOKEN_LIMIT`` tokens.

    The cache starts empty in a new folder below the session's shared folder.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path(TOKENIZER), new_workspace(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
