"""Byte-level BPE against tiktoken and against merging by full search."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shelfwatch.llm.byte_pairs import SPLIT_PATTERN, PairEncoder, digests, encode_texts, merge_pairs
from shelfwatch.llm.tokens import tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder():
    return PairEncoder(RANKS)


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    """Random characters, made up for the test: many kinds of white space, letters of several scripts and of new Unicode versions."""
    draw = random.Random(1)
    pool = " \n\t\r\x0b\x1c\x85 　 'stredm.,;:!?0129aàéßÀñ中文字²٣é€😀́ᲉꟋ\U00010d40\U0003fc3dthe and of"
    texts = ["".join(draw.choices(pool, k=draw.randint(0, 40))) for _ in range(4000)]
    return [*texts, None, "", "<|endoftext|> it'stop we'll", " à la  carte à   b", "a" * 5000, "one", "one"]


def test_ids_match_tiktoken_and_decode_to_the_text(encoder, reference):
    texts = odd_texts()
    ids, offsets = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == reference.encode_ordinary(text or "")
        assert encoder.decode(ids[a:b]) == (text or "").encode()


def test_lowest_rank_merges_first_and_the_leftmost_of_equals():
    draw = random.Random(2)
    for _ in range(300):
        ranks = {bytes([b]): b for b in range(97, 101)}
        while len(ranks) < 30:
            ranks.setdefault(b"".join(draw.choices(list(ranks), k=2)), 1000 + len(ranks))
        piece = bytes(draw.choices(range(97, 101), k=draw.randint(1, 60)))
        tokens = [piece] if piece in ranks else [bytes([b]) for b in piece]
        while found := min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in ranks), default=None):
            i = found[1]
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        assert merge_pairs(piece, ranks) == [ranks[t] for t in tokens]


def test_a_very_long_piece_is_encoded_whole(encoder, reference):
    piece = "".join(random.Random(3).choices("abcdefgh", k=100_000))
    assert merge_pairs(piece.encode(), encoder.ranks) == reference.encode_ordinary(piece)


def test_documents_with_nulls_repeats_and_clashing_columns(spark, reference):
    texts = odd_texts()[-300:]
    rows = [(None if k == 3 else k, t, 7, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, id long, ids string").repartition(4)
    encoded = encode_texts(docs, RANKS)
    expected = []
    for k, text, *_ in [*rows, rows[9]]:
        ids = reference.encode_ordinary(text or "")
        expected.append((k, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, digests(encoded, RANKS).collect()), key=repr) == sorted(expected, key=repr)
    assert digests(encode_texts(docs.limit(0), RANKS), RANKS).count() == 0
    assert np.array_equal(sorted(len(r.ids) for r in encoded.collect()), sorted(e[1] for e in expected))
