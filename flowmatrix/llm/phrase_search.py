"""Benchmark decontamination by Wu-Manber search over words.

All phrases are searched at once. A shift table tells from a block of three
words how far ahead the next possible end of a phrase is, so most positions
are never looked at. Where a phrase may end, the block selects a bucket of
phrases, and comparing the words themselves decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from flowmatrix.llm.tables import free_names, saved
from flowmatrix.llm.text_batches import Words, gram_hashes, text_chunks, words_of
from flowmatrix.session import small_side

BLOCK_WORDS = 3
TABLE_BITS = 20
#: Words that one cursor of the search covers; a task moves many cursors at once.
LANE_WORDS = 1024
#: Items travel to every executor, so at most so many bytes of their text are searched at a time.
MAX_ITEM_BYTES = 64 << 20


class PhraseTable:
    """Shift table and buckets for phrases of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.shifts = np.full(1 << TABLE_BITS, length - self.block + 1, np.int32)
        self.buckets: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))

    def slots(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def add_text(self, words: Words, item: int) -> None:
        """Add every run of ``length`` words of a text."""
        blocks = gram_hashes(words.hashes, self.block)
        slots = self.slots(blocks)
        windows = len(words.hashes) - self.length + 1
        last = self.length - self.block
        for back in range(last + 1):
            np.minimum.at(self.shifts, slots[last - back:last - back + windows], back)
        for start in range(windows):
            self.buckets[int(blocks[start + last])][words.text(start, self.length)].add(item)

    def ends(self, blocks: np.ndarray, count: int) -> np.ndarray:
        """Word positions where a phrase may end."""
        slots = self.slots(blocks)
        at = np.arange(self.length - 1, count, LANE_WORDS)
        stop = np.minimum(at + LANE_WORDS, count)
        found = []
        while at.size:
            shift = self.shifts[slots[at - self.block + 1]]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return np.sort(np.concatenate(found)) if found else at

    def search(self, words: Words) -> Iterator[tuple[int, set[int]]]:
        """First word of each occurrence, with the items that have the phrase."""
        blocks = gram_hashes(words.hashes, self.block)
        ends = self.ends(blocks, len(words.hashes))
        starts = ends - self.length + 1
        text = np.searchsorted(words.first, starts, "right")
        inside = words.first[np.minimum(text, len(words.first) - 1)] > ends
        for start, block in zip(starts[inside].tolist(), blocks[ends[inside] - self.block + 1].tolist()):
            bucket = self.buckets.get(block)
            if bucket and (items := bucket.get(words.text(start, self.length))):
                yield start, items


def phrase_tables(texts: list[str | None], length: int) -> list[PhraseTable]:
    """Tables for all runs of ``length`` words; a text with fewer words, but some, is one phrase."""
    tables: dict[int, PhraseTable] = {}
    for item, text in enumerate(texts):
        words = words_of([(text or "").encode()])
        if count := min(length, len(words.hashes)):
            tables.setdefault(count, PhraseTable(count)).add_text(words, item)
    return list(tables.values())


def item_sets(items: DataFrame) -> Iterator[list[Row]]:
    """Ids and texts of the items in sets of at most MAX_ITEM_BYTES of text, but one item at least."""
    own, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        length = len((row["text"] or "").encode())
        if own and size + length > MAX_ITEM_BYTES:
            yield own
            own, size = [], 0
        own.append(row)
        size += length
    yield own


def search_set(docs: DataFrame, rows: list[Row], length: int, hits_name: str) -> DataFrame:
    """Add n_words, hits (stretches of words inside any occurrence, as first word and end) under the given name, and items."""
    names = [r[0] for r in rows]
    shared = docs.sparkSession.sparkContext.broadcast([r[1] for r in rows])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = phrase_tables(shared.value, length)
        for rows, texts in text_chunks(batches):
            words = words_of(texts)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            found: dict[int, set[int]] = defaultdict(set)
            for table in tables:
                for start, which in table.search(words):
                    edges[start] += 1
                    edges[start + table.length] -= 1
                    found[int(np.searchsorted(words.first, start, "right")) - 1] |= which
            inside = np.cumsum(edges) > 0
            hits: list[list[dict[str, int]]] = [[] for _ in texts]
            for k in found:
                turns = np.flatnonzero(np.diff(inside[words.first[k]:words.first[k + 1]], prepend=False, append=False))
                hits[k] = [{"first": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
            named = [sorted({names[i] for i in found.get(k, ())} - {None}) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(np.diff(words.first), pa.int64()),
                 pa.array(hits, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                 pa.array(named, pa.list_(pa.string()))], [*rows.schema.names, "n_words", hits_name, "items"])

    stretch = StructType().add("first", LongType()).add("end", LongType())
    schema = StructType([*docs.schema.fields]).add("n_words", LongType()).add(hits_name, ArrayType(stretch))
    return docs.mapInArrow(search, schema.add("items", ArrayType(StringType())))


def words_inside(hits: Column) -> Column:
    """Words in any of the stretches, which may overlap."""
    state = lambda words, end: F.struct(words.alias("words"), end.alias("end"))
    nothing = F.lit(0).cast("long")
    return F.aggregate(
        F.array_sort(hits), state(nothing, nothing),
        lambda s, h: state(s["words"] + F.greatest(nothing, h["end"] - F.greatest(h["first"], s["end"])), F.greatest(s["end"], h["end"])),
        lambda s: s["words"])


def find_phrases(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Find runs of ``length`` words that documents share with test items.

    ``docs`` needs text, ``items`` item_id and text. Letters A-Z are
    lower-cased, and words are runs of letters and digits. Adds to every row of
    ``docs``, replacing columns of the same names: n_words, n_hit (words inside
    any occurrence) and items (ids of the items found, distinct, as sorted
    strings; items with a null id are found but not named). Null and empty
    texts have no words. Items with more than MAX_ITEM_BYTES of text are searched
    in sets, one after the other; the documents are then stored once.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    row, hits = free_names(docs, "row", "hits")
    sets = item_sets(items)
    first, second = next(sets), next(sets, None)
    if second is None:
        found = search_set(docs, first, length, hits)
    else:
        stored = saved(docs.withColumn(row, F.monotonically_increasing_id()), "phrase-documents")
        texts, parts = stored.select(row, "text"), []
        for own in chain([first, second], sets):
            part = search_set(texts, own, length, hits).drop("text")
            # the first set counts the words of all rows, the others add what they find
            parts.append(saved(part if not parts else part.where(F.size(hits) > 0), "phrase-hits"))
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        merged = every.groupBy(row).agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list(hits)).alias(hits),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = stored.join(small_side(saved(merged, "phrase-hits")), row)
    return found.select(*docs.columns, "n_words", words_inside(F.col(hits)).alias("n_hit"), "items")
