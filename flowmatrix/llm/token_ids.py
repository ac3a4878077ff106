"""Byte-level BPE encoding in overlapping chunks, and decoding.

A text is split into pieces by a pattern, and the pieces are encoded one by one.
A long text is cut into chunks that overlap, and Spark splits the chunks in
parallel. A chunk begins anywhere, so its first pieces may be wrong; from the
first place where it and the chunk before it both begin a piece, they agree.
The chunks are joined there, and only then are the pieces encoded.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix.llm.tables import numbered, saved
from flowmatrix.llm.text_batches import text_chunks
from flowmatrix.llm.token_counts import FAST_PIECES, PIECES, REMEMBERED, UNUSUAL

#: Characters from one chunk's beginning to the next one's, and how far a chunk reaches into the next at least.
CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 256
#: The pattern looks at most so many characters past the end of a piece (an apostrophe may begin 'll).
LOOK_AHEAD = 2
#: Every piece ends where white space follows another character.
SURE_END = re.compile(r"\S[ \t-\r]")

_every_piece, _fast_piece = regex.compile(PIECES).findall, re.compile(FAST_PIECES).findall


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Byte strings and their ids from the lines of a rank file (base64, a space, the rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def split_pieces(text: str) -> list[str]:
    return _every_piece(text) if UNUSUAL.search(text) else _fast_piece(text)


class PieceEncoder:
    """Encodes pieces as packed ids and remembers them; beyond REMEMBERED pieces it starts afresh."""

    def __init__(self, ranks: bytes):
        import tiktoken

        self.encoding = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=read_ranks(ranks), special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, pieces: list[str]) -> bytes:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, pieces))


def overlapping_chunks(text: str, step: int, overlap: int) -> Iterator[tuple[str, bool]]:
    """Chunks that begin every ``step`` characters, and whether a chunk is the last.

    Each one reaches at least ``overlap`` characters into the next and on to a
    sure end of a piece, so there is a place where both begin a piece.
    """
    for start in range(0, len(text), step):
        sure = SURE_END.search(text, start + step + overlap)
        end = sure.end() + LOOK_AHEAD if sure else len(text)
        yield text[start:end], end >= len(text)
        if end >= len(text):
            break


def piece_starts(chunk: str, last: bool) -> list[int]:
    """Where pieces of the chunk begin and the last one ends, except where text after the chunk might change that."""
    starts = [0, *accumulate(map(len, split_pieces(chunk)))]
    return starts if last else [s for s in starts if s + LOOK_AHEAD <= len(chunk)]


def split_chunks(docs: DataFrame, step: int, overlap: int) -> DataFrame:
    """row, doc_id, chunk (its number), text, starts, and first and end: the part of it that no other chunk covers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            for i, text in enumerate(texts):
                for number, (chunk, last) in enumerate(overlapping_chunks(text.decode(), step, overlap)):
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).slice(i, 1), rows.column(1).slice(i, 1), pa.array([number]), pa.array([last]), pa.array([chunk])],
                        ["row", "doc_id", "chunk", "last", "text"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            starts = [piece_starts(text.decode(), last) for text, last in zip(texts, rows["last"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(starts, pa.list_(pa.int64()))], [*rows.schema.names, "starts"])

    kind = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, chunk long, last boolean, text string"
    chunks = docs.select("row", "doc_id", "text").mapInArrow(cut, kind).repartition("row", "chunk")
    chunks = saved(chunks.mapInArrow(split, kind + ", starts array<long>"), "text-chunks")

    order = Window.partitionBy("row").orderBy("chunk")
    places = F.transform("starts", lambda s: s + F.col("chunk") * step)
    # chunks agree from the first place where both begin a piece, which is never before the last such place
    joins = (chunks.select("row", "chunk", places.alias("places"))
             .withColumn("join", F.array_min(F.array_intersect("places", F.lag("places").over(order))))
             .select("row", "chunk", F.coalesce(F.max("join").over(order), F.lit(0)).alias("first")))
    joins = joins.withColumn("end", F.lead("first").over(order))
    return chunks.join(joins, ["row", "chunk"]).withColumns({c: F.col(c) - F.col("chunk") * step for c in ("first", "end")})


def encode_long_texts(docs: DataFrame, ranks, step: int, overlap: int) -> DataFrame:
    """doc_id and tokens of texts whose chunks are split and encoded apart."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(ranks.value)
        for rows, texts in text_chunks(batches):
            tokens = []
            for text, starts, first, end in zip(texts, *(rows[c].to_pylist() for c in ("starts", "first", "end"))):
                chunk, edges = text.decode(), [s for s in starts if s >= first and (end is None or s <= end)]
                tokens.append(encoder.encode([chunk[a:b] for a, b in zip(edges, edges[1:])]))
            yield pa.RecordBatch.from_arrays([rows["row"], rows["doc_id"], rows["chunk"], pa.array(tokens, pa.binary())],
                                             ["row", "doc_id", "chunk", "tokens"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                parts = sorted(batch["parts"][i].as_py(), key=lambda part: part["chunk"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(i, 1), pa.array([b"".join(part["tokens"] for part in parts)])], ["doc_id", "tokens"])

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    chunks = split_chunks(docs, step, overlap).select("row", "doc_id", "chunk", "text", "starts", "first", "end")
    encoded = chunks.mapInArrow(encode, f"row long, {kind}, chunk long, tokens binary")
    whole = encoded.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.collect_list(F.struct("chunk", "tokens")).alias("parts"))
    return whole.select("doc_id", "parts").mapInArrow(join, f"{kind}, tokens binary")


def encode_texts(docs: DataFrame, ranks: bytes, step: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every whole text.

    ``docs`` needs doc_id and text; other columns are ignored. ``ranks`` is the
    content of a rank file of the tiktoken library; it travels to the executors
    with the job. Returns one row for each input row, repeated rows included:
    doc_id and tokens, the ids as unsigned 32-bit integers, lowest byte first. A
    null text counts as empty and has no tokens. Strings that look like special
    tokens are ordinary text. Texts of more than ``step`` characters are cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for rows, texts in text_chunks(batches):
            tokens = [encoder.encode(split_pieces(text.decode())) for text in texts]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text") > step, F.lit(False))
    short = docs.where(~long).mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens binary")
    return short.unionByName(encode_long_texts(numbered(docs.where(long), "long-texts"), shared, step, overlap))


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and text_bytes, the bytes that the ids in ``tokens`` stand for; null tokens give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = {rank: token for token, rank in read_ranks(shared.value).items()}
        for rows, tokens in text_chunks(batches, column="tokens"):
            texts = [b"".join(map(strings.__getitem__, np.frombuffer(t, "<u4").tolist())) for t in tokens]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, "text_bytes"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(decode, f"doc_id {kind}, tokens binary, text_bytes binary")
