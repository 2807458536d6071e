"""Alignment of two tokenizers, against whole texts encoded and compared token by token."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitwall.llm.alignment import FIRST, SECOND, align_tokens

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (FIRST, SECOND)]
#: Invented pieces of text, with white space of several kinds and characters that need several tokens.
PIECES = ["word", "Words", "unfathomable", " ", "  ", "\n", "\n  ", "\t", " ", "é", "日本語", "🙂", "<|endoftext|>", "<0x41>", "123", "'s", "…", "\x1c", " ", "a"]


#: Byte-level vocabularies show most bytes as the character of that number, and the others from U+0100 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in SHOWN} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*SHOWN}))}


def by_hand(texts):
    """Per text: ids, groups and links, found by comparing the bytes of all neighbouring tokens."""
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    out = []
    for text in texts:
        whole = f" {text}".encode()
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [bytes(BYTES[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            out.append(([], [], "", []))
            continue
        spans = [[(sum(map(len, p[:i])), sum(map(len, p[: i + 1]))) for i in range(len(p))] for p in (bytes_a, bytes_b)]
        links = [(a[i], b[j]) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [
            "|".join(",".join(str(t) for t, (s, e) in zip(ids, own) if low <= s and e <= high) for ids, own in zip((a, b), spans))
            for low, high in zip([0, *cuts], cuts)
        ]
        out.append((a, b, ";".join(groups), links))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PIECES, k=rng.choice([1, 2, 5, 40]))) for _ in range(150)]
    return [*made, None, "", " ", "   ", "a▁b", made[4], made[4], "x" * 300, "lone  ", "\n"]


@pytest.mark.parametrize("part_pairs", [4_000_000, 60])
def test_equals_whole_texts_aligned_by_hand(spark, texts, part_pairs):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in align_tokens(df, *PATHS, part_pairs=part_pairs).collect()}
    want = by_hand(texts)
    counts = Counter(link for *_, links in want for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, (a, b, groups, links) in enumerate(want):
        r = rows[i]
        assert (r.n_a, r.n_b, r.groups) == (len(a), len(b), groups)
        assert (r.n_groups, r.n_links) == (groups.count("|"), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))


def test_clashing_columns_and_empty_tables(spark):
    names = ["row", "ids_a", "pair", "n_a", "best"]
    df = spark.createDataFrame([("two words", *range(5))], ["text", *names])
    for part_pairs in (4_000_000, 1):
        row = align_tokens(df, *PATHS, part_pairs=part_pairs).first()
        assert (row["row"], row.ids_a, row.pair, row.n_a, row.best) == (0, 1, 2, 2, 4)
        assert align_tokens(df.limit(0), *PATHS, part_pairs=part_pairs).count() == 0
