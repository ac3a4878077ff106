"""Token ids against the tokenizer library; texts are made up for the tests."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest

from flowmatrix.llm import token_ids
from flowmatrix.llm.token_counts import PIECES

#: Single bytes and a few merges, in the form of a rank file.
RANKS = b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(
    [*(bytes([b]) for b in range(256)), b"ab", b" a", b"ll", b"'ll", b"  ", b"abab", "ö".encode()]))
PARTS = ["a", "ab", "abab", " ", "  ", "   ", "\n", "\t", "'", "'ll", "'l", "'re", "12", "9", "ö", "漢字", "\xa0", " ", "\x1c", "\x85",
         "!?", "_", "l", "…", "<|endoftext|>", "🙂"]


def library(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("whole", pat_str=PIECES, mergeable_ranks=token_ids.read_ranks(ranks), special_tokens={})


def made_up(seed: int, count: int) -> str:
    return "".join(np.random.default_rng(seed).choice(PARTS, count))


def test_chunked_encoding_equals_encoding_whole_texts(spark):
    texts = [None, "", " ", "a", *(made_up(i, 5 * i) for i in range(60)), "ab" * 300, " " * 300 + "a", "x" + "'ll" * 90, "7" * 200 + " ab " * 50]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(7, texts[-1], "y"), (None, texts[40], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    whole = library(RANKS)
    expected = [(i, tuple(whole.encode_ordinary(text or "")), (text or "").encode()) for i, text, _ in rows]
    for step, overlap in ((20, 3), (64, 1), (1000, 10)):
        decoded = token_ids.decode_tokens(token_ids.encode_texts(docs, RANKS, step, overlap), RANKS).collect()
        found = [(r.doc_id, tuple(np.frombuffer(r.tokens, "<u4").tolist()), bytes(r.text_bytes)) for r in decoded]
        assert sorted(found, key=str) == sorted(expected, key=str)
    assert token_ids.decode_tokens(token_ids.encode_texts(docs.limit(0), RANKS), RANKS).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_real_vocabulary_gives_the_library_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoder, whole = token_ids.PieceEncoder(ranks), library(ranks)
    for seed in range(300):
        text = made_up(seed, 80)
        assert np.frombuffer(encoder.encode(token_ids.split_pieces(text)), "<u4").tolist() == whole.encode_ordinary(text)
