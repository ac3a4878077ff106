"""Near duplicates by SimHash fingerprints and vantage-point trees.

Two fingerprints of 64 bits with at most four differing bits have either a
quarter in common or one differing bit in each quarter; ``quarter_radii`` has the
general rule. For each quarter a vantage-point tree cuts the space of its values
into shards by Hamming distance. A fingerprint lives in one shard and is looked
up in every other shard that the triangle inequality cannot rule out; there,
whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatrix.llm.components import connected_components
from flowmatrix.llm.tables import saved
from flowmatrix.llm.text_batches import text_chunks

HASH_SEED = 42
QUARTERS, QUARTER_BITS = 4, 16
#: Trees are cut until a shard holds about so many fingerprints, or a single value.
SHARD_SIZE = 1000
#: A larger shard is compared in blocks of so many fingerprints, each pair of blocks in a group of its own.
BLOCK_SIZE = 16_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of each bit over the hashes of all word shingles, repeats included; 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist())], ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        counts += np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).astype(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def quarter_radii(max_bits: int) -> list[int]:
    """Radii so that any two fingerprints within ``max_bits`` are within the radius on one of the first quarters.

    If they were not, they would differ in at least the sum of all radii plus
    one bit for each quarter, which is ``max_bits`` + 1.
    """
    used = min(QUARTERS, max_bits + 1)
    spare = max_bits + 1 - used
    return [spare // used + (i < spare % used) for i in range(used)]


def shard_routes(weights: np.ndarray, radius: int, first_shard: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Shards of one quarter: number, values living there, and visiting values to be looked up there.

    ``weights`` has the number of fingerprints for each of the quarter's
    values. A node's vantage point is its heaviest value, and its ball holds
    about half of the node's fingerprints. Of a pair that a ball separates,
    only the one outside visits the other.
    """
    present = np.flatnonzero(weights)
    shards, open_nodes = [], [(present, present[:0])]
    while open_nodes:
        homes, guests = open_nodes.pop()
        load = weights[homes]
        if len(homes) > 1 and load.sum() > SHARD_SIZE:
            vantage = homes[np.argmax(load)]
            near, far = (np.bitwise_count(x ^ vantage).astype(int) for x in (homes, guests))
            mass = np.cumsum(np.bincount(near, load, QUARTER_BITS + 1))
            ball = min(int(np.argmin(np.abs(mass - mass[-1] / 2))), int(near.max()) - 1)
            crossing = homes[(near > ball) & (near <= ball + radius)]
            open_nodes += [(homes[near <= ball], np.concatenate([guests[far <= ball + radius], crossing])),
                           (homes[near > ball], guests[far > ball - radius])]
        else:
            shards.append((first_shard + len(shards), homes, guests))
    return shards


def tree_routes(prints: DataFrame, max_bits: int) -> tuple[list[tuple[np.ndarray, ...]], dict[int, int]]:
    """For each quarter, arrays that lead from a value to its shards; and the blocks of shards that have several.

    The driver sees how many fingerprints have each value of a quarter: at most
    65,536 numbers for each of the four.
    """
    quarter = lambda i: F.shiftrightunsigned("fingerprint", QUARTER_BITS * i).bitwiseAND((1 << QUARTER_BITS) - 1)
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("q"), quarter(i).alias("v")) for i in range(QUARTERS)]))
    weights = np.zeros((QUARTERS, 1 << QUARTER_BITS), np.int64)
    counted = prints.select(values.alias("x")).groupBy("x.q", "x.v").count().toArrow()
    weights[counted["q"].to_numpy(), counted["v"].to_numpy()] = counted["count"].to_numpy()
    routes, blocks, shards = [], {}, 0
    for number, radius in enumerate(quarter_radii(max_bits)):
        own = shard_routes(weights[number], radius, shards)
        shards += len(own)
        value = np.concatenate([x for _, homes, guests in own for x in (homes, guests)])
        shard = np.repeat([n for n, _, _ in own], [len(h) + len(g) for _, h, g in own]).astype(np.int64)
        home = np.repeat([True, False] * len(own), [len(x) for _, homes, guests in own for x in (homes, guests)])
        order = np.argsort(value, kind="stable")
        routes.append((np.searchsorted(value[order], np.arange((1 << QUARTER_BITS) + 1)), shard[order], home[order]))
        for n, homes, guests in own:
            if (load := int(weights[number][homes].sum() + weights[number][guests].sum())) > BLOCK_SIZE:
                blocks[n] = -(-load // BLOCK_SIZE)
    return routes, blocks


def spanning_links(homes: np.ndarray, seekers: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what the links within ``max_bits`` connect, at most one for each fingerprint and join.

    A cluster of n alike fingerprints gives about n links, not their n * n pairs.
    """
    group = np.arange(len(homes))
    links = []
    step = max(1, (1 << 20) // max(1, len(homes)))
    for i in range(0, len(seekers), step):
        part = seekers[i:i + step]
        close = np.bitwise_count(part[:, None] ^ homes[None, :]) <= max_bits
        linked = np.flatnonzero((close & (part[:, None] != homes[None, :])).any(1))
        for row in linked.tolist():
            joined = np.unique(group[close[row]])
            links += [(int(part[row]), int(homes[g])) for g in joined.tolist() if homes[g] != part[row]]
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all pairs with at most ``max_bits`` differing bits."""
    routes, blocks = tree_routes(prints, max_bits)
    shared = prints.sparkSession.sparkContext.broadcast((routes, blocks))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routes, blocks = shared.value
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for number, (begin, shards, homes) in enumerate(routes):
                value = (prints >> (QUARTER_BITS * number)) & ((1 << QUARTER_BITS) - 1)
                count = begin[value + 1] - begin[value]
                own = np.repeat(np.arange(len(prints)), count)
                at = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + begin[value][own]
                shard, home, row = shards[at], homes[at], prints[own]
                rows = [(shard, np.zeros_like(shard), row, home, np.ones(len(row), bool))]
                for big in set(np.unique(shard).tolist()) & blocks.keys():
                    keep = rows[0][0] != big
                    rows[0] = tuple(x[keep] for x in rows[0])
                    n, (r, h) = blocks[big], (row[shard == big], home[shard == big])
                    mine = (r.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % n
                    for other in range(n):
                        full = lambda block: (np.full(len(r), big), block, r)
                        rows.append((*full(mine * n + other), h, np.zeros(len(r), bool)))
                        rows.append((*full(other * n + mine), np.zeros(len(r), bool), np.ones(len(r), bool)))
                columns = [np.concatenate(c) for c in zip(*rows)]
                keep = columns[3] | columns[4]
                yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["shard", "block", "fingerprint", "home", "seeks"])

    def compare(group: pa.Table) -> pa.Table:
        prints = group["fingerprint"].to_numpy().astype(np.uint64)
        homes, seekers = np.unique(prints[group["home"].to_numpy()]), np.unique(prints[group["seeks"].to_numpy()])
        links = np.array(spanning_links(homes, seekers, max_bits), np.uint64).reshape(-1, 2).astype(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    routed = prints.select("fingerprint").mapInArrow(route, "shard long, block long, fingerprint long, home boolean, seeks boolean")
    return routed.groupBy("shard", "block").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    ``docs`` needs doc_id and text. Returns one row per input row: doc_id,
    fingerprint (a signed long) and component_id, the smallest doc_id that links
    lead to. Null and empty texts have the fingerprint 0, which is linked like any
    other. Null ids never name a group unless it has no other. All exact copies
    share one fingerprint, so only distinct fingerprints are searched.
    """
    printed = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    rooted = saved(rooted, "fingerprint-roots")
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return printed.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
