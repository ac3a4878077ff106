"""The manifest against a plain recursive tree; texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from flowmatrix.llm import merkle_manifest as mm


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and every leaf's proof, by following each leaf up level by level."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    proofs = []
    for leaf in range(len(digests)):
        proof, at = [], leaf
        for level in levels[:-1]:
            run = at // 8 * 8
            proof.append(("".join(level[run:at]), "".join(level[at + 1:run + 8])))
            at //= 8
        proofs.append(proof)
    return levels[-1][0], proofs


def value(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


@pytest.mark.parametrize("counts", [{"en": 70, None: 9, "de": 1, "é": 8}, {"en": 1, "de": 1}, {"en": 5}, {f"l{i:02}": 2 for i in range(11)}])
def test_manifest_matches_a_plain_tree(spark, counts):
    rows = [(i * 7 % 101, lang, text, "x") for lang, n in counts.items() for i, text in zip(range(n), ["Zwölf", None, "", "a b"] * n)]
    rows += [(None, "en", "no number", "y"), (7, "en", "same number", "z"), (7, "en", "same number", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").withColumn("kept", F.lit(1))
    found = mm.build_manifest(docs.withColumn("leaf", mm.leaf_digest("doc_id", "lang", "text")), block_levels=1)
    assert found.columns == ["doc_id", "lang", "text", "kept", "leaf", "subroot", "root", "proof"]

    expected, subroots = [], []
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        own = [(r[0] is not None, r[0] or 0, sha("".join(map(value, r[:3])))) for r in rows if r[1] == lang]
        leaves = [leaf for _, _, leaf in sorted(own)]
        subroots.append((*plain_tree(leaves), leaves))
    root, upper = plain_tree([s for s, _, _ in subroots])
    for (subroot, proofs, leaves), rest in zip(subroots, upper):
        expected += [(leaf, subroot, root, tuple(proof + rest)) for leaf, proof in zip(leaves, proofs)]
    checked = found.withColumn("folded", mm.folded_root("leaf", "proof")).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in checked) == sorted(expected)
    assert all(r.folded == r.root for r in checked)


def test_changed_rows_do_not_verify(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), mm.leaf_digest("id").alias("leaf"))
    found = mm.build_manifest(docs).withColumn("other", mm.leaf_digest(F.col("doc_id") + 1))
    assert found.where(mm.folded_root("other", "proof") == F.col("root")).count() == 0
    assert mm.build_manifest(docs.limit(0)).count() == 0
