"""Byte-pair coding and token counts against the libraries that own the vocabularies."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitwall.llm import byte_pair, token_counts

#: Made up for the test: white space, contractions, digits, accents, other scripts, special strings.
ALPHABET = ["a", "b", " ", "  ", "\n", "\t", "'s", "'re", "the", " THE", "é", "ß", "漢字", "12", "½", "²", "\x1c", "\x85",
            "\xa0", " ", "🙂", "é", ",", ".", "-", "_", "▁", "<|endoftext|>", "<s>"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    made = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 30))) for _ in range(n)]
    return [*made, "", " ", "\n\n x", "x" * 3000, "ab" * 2000, "word " * 5000]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(byte_pair.tokenizer_path(byte_pair.TOKENIZER))
    found.no_truncation()
    found.no_padding()
    return found


def test_ids_and_texts_equal_the_library(library):
    vocab = byte_pair.vocabulary(byte_pair.tokenizer_path(byte_pair.TOKENIZER))
    for text in odd_texts(3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(vocab.encode(text), "<u4").tolist() == ids, text
        assert vocab.decode(ids).decode() == library.decode(ids, skip_special_tokens=False)
    broken = [i for i, b in vocab.bytes_of.items() if b[0] >= 128][:300]
    assert vocab.decode(broken).decode() == library.decode(broken, skip_special_tokens=False)


def test_counts_equal_the_library():
    path = byte_pair.tokenizer_path(token_counts.TOKENIZER)
    library, ours = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.counter(path)
    for text in odd_texts(3000):
        assert ours.count(text) == len(library.encode(text)), text


def test_encoding_a_table(documents, library):
    texts = [None, "", "Say <|endoftext|> it's", "same", "same"]
    path = byte_pair.tokenizer_path(byte_pair.TOKENIZER)
    encoded = byte_pair.encode(documents(texts), path)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].token_ids for i in range(5)] == [
        library.encode(t or "", add_special_tokens=False).ids for t in texts
    ]
    decoded = byte_pair.round_trip(documents(texts), path).orderBy("doc_id").collect()
    assert [r.decoded for r in decoded] == [t or "" for t in texts]
    digests = byte_pair.decoded_digests(encoded, path).orderBy("doc_id").collect()
    assert digests[2].decoded_sha256 == hashlib.sha256(texts[2].encode()).hexdigest()
    assert digests[0].n_tokens == 0


def test_only_unknown_texts_join_the_cache(documents, spark, tmp_path):
    path, cache = byte_pair.tokenizer_path(token_counts.TOKENIZER), str(tmp_path / "cache")
    first = token_counts.count_tokens(documents(["one text", None, "one text"]), path, cache).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens > 0) for r in first] == [(8, True), (0, False), (8, True)]
    assert spark.read.parquet(cache).count() == 2
    token_counts.count_tokens(documents(["one text", "another"]), path, cache).collect()
    assert spark.read.parquet(cache).count() == 3
    assert token_counts.count_tokens(documents([]), path, cache).count() == 0
