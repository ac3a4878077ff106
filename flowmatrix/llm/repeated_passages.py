"""Removing long passages that stand elsewhere in the corpus too.

Positions are ranked by the string that starts there, as in building a suffix
array by prefix doubling: Spark sorts positions by a short string first, and
only those whose string is repeated are ranked again by a longer one, until
they are unique or the string has the full length. Neighbouring positions are
ranked together in runs with the same anchor (see ``window_runs``) as long as
they behave alike, so most of the corpus is one row for every 64 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix.llm.tables import numbered, rows_among, saved
from flowmatrix.llm.text_batches import text_chunks
from flowmatrix.llm.window_runs import SPREAD, window_runs


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).astype(np.int64))


def position_runs(docs: DataFrame, length: int, spread: int) -> DataFrame:
    """row, first and last start of each run, and hashes of its kernel and of its whole text."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for rows, texts in text_chunks(batches):
            parts, kernels, wholes = [], [], []
            for text in texts:
                firsts, lasts, starts = window_runs(text, length, spread)
                parts.append((firsts, lasts))
                kernels += [digest(text[k:k + length - spread + 1]) for k in starts.tolist()]
                wholes += [digest(text[a:b + length], k - a) for a, b, k in zip(firsts.tolist(), lasts.tolist(), starts.tolist())]
            owner = np.repeat(rows.column(0).to_numpy(), [len(f) for f, _ in parts])
            first, last = (np.concatenate(x).astype(np.int32) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(first), pa.array(last), _signed(kernels), _signed(wholes)],
                                             ["row", "first", "last", "kernel", "whole"])

    return docs.select("row", "text").mapInArrow(runs, "row long, first int, last int, kernel long, whole long")


def single_windows(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """row, position, kernel and hash of every window of the given runs."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for rows, texts in text_chunks(batches):
            for row, text, own in zip(rows.column(0).to_pylist(), texts, rows.column(2).to_pylist()):
                at = np.concatenate([np.arange(r["first"], r["last"] + 1, dtype=np.int32) for r in own])
                sizes = [r["last"] - r["first"] + 1 for r in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row)), pa.array(at), pa.array(np.repeat([r["kernel"] for r in own], sizes)),
                     pa.array(np.repeat([r["alone"] for r in own], sizes)), _signed([digest(text[p:p + length]) for p in at.tolist()])],
                    ["row", "at", "kernel", "alone", "window"])

    lists = saved(runs.groupBy("row").agg(F.collect_list(F.struct("first", "last", "kernel", "alone")).alias("runs")), "window-runs")
    texts = rows_among(docs, lists).join(lists, "row").select("row", "text", "runs")
    return texts.mapInArrow(windows, "row long, at int, kernel long, alone boolean, window long")


def cut_texts(docs: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    """The texts without the bytes that the repeated windows cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            out = []
            for text, own in zip(texts, rows.column(2).to_pylist()):
                spans: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"]) for r in own):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], last + length)
                    else:
                        spans.append([first, last + length])
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((kept, len(text) - len(kept), len(spans)))
            kept, removed, spans = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    lists = saved(repeats.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeats")
    touched = rows_among(docs, lists).join(lists, "row").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    touched = touched.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    text, none = F.coalesce("text", F.lit("")).cast("binary"), F.lit(0).cast("long")
    whole = docs.select("row", "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), none.alias("n_removed"),
                        none.alias("n_spans"), F.sha2(text, 256).alias("kept_sha256"), text.alias("kept"))
    return touched.unionByName(whole.join(lists.select("row"), "row", "left_anti").drop("row"))


def remove_repeats(docs: DataFrame, length: int = 400, spread: int = SPREAD) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    ``docs`` needs doc_id and text, taken as UTF-8 bytes. Returns one row per
    input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept (the remaining bytes, which may begin or end inside a
    character). Strings never cross texts, may overlap, and are judged on the
    input, so no copy survives. Null and empty texts, and those shorter than
    ``length``, stay as they are. ``spread`` is a power of two below ``length``.
    """
    docs = numbered(docs, "numbered-texts")
    same_kernel, same_whole = Window.partitionBy("kernel"), Window.partitionBy("kernel", "whole")
    ranked = (position_runs(docs, length, spread)
              .withColumn("copies", F.count("*").over(same_whole))
              .withColumn("place", F.row_number().over(same_whole.orderBy("row", "first")))
              .withColumn("mixed", F.min("whole").over(same_kernel) != F.max("whole").over(same_kernel))
              .where("copies > 1 or mixed"))
    ranked = saved(ranked.select("row", "first", "last", "kernel", "copies", "place", "mixed"), "repeated-runs")
    open_runs = ranked.where("mixed and place = 1").withColumn("alone", F.col("copies") == 1)
    windows = single_windows(docs, open_runs, length)
    found = (windows.withColumn("copies", F.count("*").over(Window.partitionBy("kernel", "window")))
             .where("copies > 1 and alone").select("row", F.col("at").alias("first"), F.col("at").alias("last")))
    repeats = ranked.where("copies > 1").select("row", "first", "last").unionByName(found)
    return cut_texts(docs, repeats, length)
