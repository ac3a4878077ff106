"""Token counts under a byte-level BPE vocabulary, merging only what is not a token itself.

Which vocabulary strings encode alone as one token is proven once, by
encoding each of them. In the texts, pieces of the split pattern that are such
strings count one without any merging; the tokenizer merges only the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flowmatrix.llm.text_batches import text_chunks

#: How byte-level BPE splits a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same split with the standard library's classes, which are faster. It is right for texts without UNUSUAL characters.
FAST_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
#: Any character but white space, ASCII, and Latin letters and punctuation, which both patterns class alike.
UNUSUAL = re.compile(r"[^\t-\r -~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]")
#: Merged pieces that a task remembers; beyond this number it forgets them all and goes on.
REMEMBERED = 400_000


def load_tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """The vocabulary strings that are one piece of the split pattern and encode alone as one token."""
    tokenizer = load_tokenizer(tokenizer_json)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    pattern = regex.compile(PIECES)
    strings = [s for s in strings if s and s not in special and pattern.fullmatch(s)]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1 and pattern.findall(s) == [s])


class PieceCounter:
    """Counts the tokens of texts; special strings in a text count as one token each."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.whole = whole
        self.known = dict.fromkeys(whole, 1)
        self.every_piece = regex.compile(PIECES).findall
        self.fast_piece = re.compile(FAST_PIECES).findall
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def pieces(self, text: str) -> list[str]:
        return self.every_piece(text) if UNUSUAL.search(text) else self.fast_piece(text)

    def count(self, texts: list[str]) -> list[int]:
        split, extra = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            extra.append(len(parts) - 1)
            split.append(self.pieces(text) if len(parts) == 1 else [p for part in parts for p in self.pieces(part)])
        if len(self.known) > REMEMBERED:
            self.known = dict.fromkeys(self.whole, 1)
        known = self.known
        rest = list(set().union(*split).difference(known))
        for piece, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[piece] = len(encoded)
        return [n + sum(map(known.__getitem__, pieces)) for n, pieces in zip(extra, split)]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row for each input row, repeated rows included: doc_id, n_bytes
    (UTF-8), n_tokens (without added begin or end tokens) and over_limit
    (more tokens than ``limit``). A null text counts as empty.
    ``tokenizer_json`` is the content of a byte-level BPE file of the
    tokenizers library; it travels to the executors with the job.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(*shared.value)
        for rows, texts in text_chunks(batches):
            tokens = pa.array(counter.count([t.decode() for t in texts]), pa.int64())
            size = pa.array(map(len, texts), pa.int64())
            over = pa.array([n > limit for n in tokens.to_pylist()])
            yield pa.RecordBatch.from_arrays([rows.column(0), size, tokens, over], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
