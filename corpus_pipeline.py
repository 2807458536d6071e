"""From crawled documents to token ids for training, in five stages.

Each stage is a function of (spark, docs, root) whose result is written as
Parquet and read again as the next one's ``docs``.  All but the last return the
columns of ``documents``; documents that a stage rejects do not reach the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import byte_pair, mixing, near_duplicates, quality_rules, recompression
from pitwall.llm.components import Scratch
from pitwall.llm.textblocks import hand_few_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or lie outside their language's perplexity band."""
    hand_few_rows(spark)
    return quality_rules.judge(docs).where("kept").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document contains."""
    return recompression.cut_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight, and shuffle."""
    return mixing.mix_sources(docs).select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    path = byte_pair.tokenizer_path(byte_pair.TOKENIZER)
    return byte_pair.round_trip(docs, path).drop("text").withColumnRenamed("decoded", "text")


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", balance_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
