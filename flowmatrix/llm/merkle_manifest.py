"""A Merkle manifest of a dataset, built by time-forward processing.

Every node has a label, its level and its place in that level. A first sweep
goes through the labels from the leaves up: a priority queue brings each parent
the digests of its children. A second sweep goes down again and brings each child
the rest of its proof. A task holds the queue for one block of leaves; what goes
beyond the block waits, by label, in a table in the shared folder for the next
round. So no task holds more than a block, whatever the number of leaves.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from flowmatrix.llm.tables import saved
from flowmatrix.operators.ordering import global_positions
from flowmatrix.session import small_side

FAN_OUT = 8
#: Levels that one round goes up or down; a block has FAN_OUT to this power of leaves.
BLOCK_LEVELS = 4

STEP = StructType().add("before", StringType()).add("after", StringType())

Label = tuple[int, int]


def leaf_digest(*values: Column | str) -> Column:
    """Digest of the values, each with its length in bytes, so that no two rows of values look alike; null is "-"."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's root if the leaf is unchanged."""
    return F.reduce(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                    lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def levels_above(count: int) -> int:
    """Levels between so many nodes and the one that remains."""
    levels = 0
    while count > 1:
        count, levels = -(-count // FAN_OUT), levels + 1
    return levels


def sweep_up(nodes: list[Label], digests: list[str], levels: int) -> tuple[str, dict[Label, list[str]]]:
    """The block's digest, and the digests that each of its inner nodes gets from its children."""
    queue = [(*label, digest) for label, digest in zip(nodes, digests)]
    heapify(queue)
    received: dict[Label, list[str]] = {}
    while queue[0][0] < levels:
        level, place, digest = heappop(queue)
        parent = level + 1, place // FAN_OUT
        received.setdefault(parent, []).append(digest)
        if not queue or (queue[0][0] + 1, queue[0][1] // FAN_OUT) != parent:
            heappush(queue, (*parent, hashlib.sha256("".join(received[parent]).encode()).hexdigest()))
    return queue[0][2], received


def sweep_down(received: dict[Label, list[str]], top: Label, rest: list[dict[str, str]]) -> dict[int, list[dict[str, str]]]:
    """The proof of each leaf of the block, by place; ``rest`` leads from the block to the root."""
    queue, proofs = [(-top[0], -top[1], rest)], {}
    while queue:
        level, place, proof = heappop(queue)
        for i in range(len(run := received.get((-level, -place), []))):
            step = {"before": "".join(run[:i]), "after": "".join(run[i + 1:])}
            heappush(queue, (level + 1, place * FAN_OUT - i, [step, *proof]))
        if not level:
            proofs[-place] = proof
    return proofs


def block_of(levels: int) -> Column:
    return F.floor(F.col("place") / FAN_OUT ** levels)


def labels_of(nodes: pa.Table, most: int) -> tuple[list[Label], int]:
    """Labels of a block's nodes, and how many levels the block has."""
    return [(0, place) for place in nodes["place"].to_pylist()], min(most, levels_above(nodes["width"][0].as_py()))


def climb(nodes: DataFrame, most: int) -> DataFrame:
    """One node for each block of nodes of at most ``most`` levels."""

    def up(nodes: pa.Table) -> pa.Table:
        labels, levels = labels_of(nodes, most)
        digest, _ = sweep_up(labels, nodes["digest"].to_pylist(), levels)
        place, width = labels[0][1] // FAN_OUT ** most, -(-nodes["width"][0].as_py() // FAN_OUT ** most)
        return pa.table({"tree": nodes["tree"][:1], "place": [place], "width": [width], "digest": [digest]})

    blocks = nodes.select("tree", "place", "width", "digest").groupBy("tree", block_of(most))
    return blocks.applyInArrow(up, "tree long, place long, width long, digest string")


def descend(nodes: DataFrame, blocks: DataFrame, most: int) -> DataFrame:
    """Add subroot and proof to the nodes, given those of the blocks that they form."""

    def down(nodes: pa.Table, block: pa.Table) -> pa.Table:
        labels, levels = labels_of(nodes, most)
        _, received = sweep_up(labels, nodes["digest"].to_pylist(), levels)
        proofs = sweep_down(received, (levels, labels[0][1] // FAN_OUT ** levels), block["proof"][0].as_py())
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        subroot = pa.array([block["subroot"][0].as_py()] * len(labels), pa.string())
        nodes = nodes.append_column("subroot", subroot)
        return nodes.append_column("proof", pa.array([proofs[place] for _, place in labels], kind))

    schema = StructType([*nodes.schema.fields]).add("subroot", StringType()).add("proof", ArrayType(STEP))
    above = blocks.select("tree", "place", "subroot", "proof").groupBy("tree", "place")
    return nodes.groupBy("tree", block_of(most)).cogroup(above).applyInArrow(down, schema)


def rounds(nodes: DataFrame, width: int, most: int) -> list[DataFrame]:
    """The nodes, and those that remain after each round, down to one for each tree; ``width`` is the widest tree's."""
    found = [nodes]
    while width > 1:
        found.append(saved(climb(found[-1], most), "manifest-nodes"))
        width = -(-width // FAN_OUT ** most)
    return found


def build_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A tree over the leaves of each language, and one over the languages' roots.

    ``leaves`` needs doc_id, lang and leaf (see ``leaf_digest``). In each language
    they stand by doc_id, nulls first; rows with the same id stand by leaf. Every
    FAN_OUT nodes in a row become the digest of their digests, the last run of a
    level may be shorter, and so on until one node is left. A null language is one
    of its own and comes first. Adds to every row, replacing columns of these
    names: subroot, root, and proof, which has for each level the digests
    before and after the row's own node. Rows that repeat are leaves of their own.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    rows = saved(leaves.select("lang", "doc_id", "leaf", F.struct(*leaves.columns).alias("kept"),
                               F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("row")]
    placed = saved(global_positions(rows, order, "at").select("lang", "at", "leaf", "kept"), "manifest-places")
    langs = saved(placed.groupBy("lang").agg(F.min("at").alias("first"), F.count("*").alias("width")), "manifest-trees")
    trees = saved(global_positions(langs, [F.col("first")], "tree").withColumnRenamed("lang", "of"), "manifest-trees")
    count, widest = trees.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    nodes = placed.join(small_side(trees), F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "width", F.col("leaf").alias("digest"), "kept")

    lower = rounds(nodes, widest, block_levels)
    zero = F.lit(0).cast("long")
    over = lower[-1].select(zero.alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(count).cast("long").alias("width"), "digest")
    upper = rounds(over, count, block_levels)
    top = upper[-1].select("digest").first()
    proven = upper[-1].select("tree", "place", "digest", F.lit(None).cast("string").alias("subroot"),
                              F.array().cast(ArrayType(STEP)).alias("proof"))
    for step in reversed(upper[:-1]):
        proven = descend(step, proven, block_levels)
    proven = proven.select((F.col("place") + 1).alias("tree"), zero.alias("place"), F.col("digest").alias("subroot"), "proof")
    for step in reversed(lower[:-1]):
        proven = descend(step, proven, block_levels)
    if len(lower) == 1:  # every language has one leaf
        proven = nodes.join(proven.drop("place"), "tree")
    return proven.select("kept.*", "subroot", F.lit(top[0] if top else None).cast("string").alias("root"), "proof")
