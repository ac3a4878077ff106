"""Stages from documents to a training mix on small rows with odd ids."""

from __future__ import annotations

import pytest

import corpus_pipeline

#: Names that the operators use for columns of their own.
CLASHING = ("toxicity", "n_words", "n_hit", "items", "hits", "row", "gone", "row_number", "of", "whole", "last", "size", "copies", "target",
            "source_size", "copy", "component_id", "fingerprint", "text_", "spans")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables with null and repeated ids, null and empty texts, and columns named like the operators' own."""
    root = str(tmp_path_factory.mktemp("corpus"))
    clean = [f"the {a} walks past the {b} and talks about {c}" for a in ("baker", "painter", "sailor") for b in ("mill", "school")
             for c in ("rain", "bread", "boats", "music")]
    rude = [f"you {a} {b}" for a in ("blithering", "utter", "total") for b in ("nitwit", "nitwits")]  # made up for the test
    shared = "one two three four five six seven eight nine ten eleven"
    texts = [*clean, *rude, None, "", " ", shared + " and more", "write to someone@example.org now", "write to someone@example.org now"]
    rows = [(i, text, "web" if i % 3 else None, *(f"{name} {i}" for name in CLASHING)) for i, text in enumerate(texts)]
    rows += [(None, "nobody gave this a number", "web", *CLASHING), (3, "another text under a used number", "web", *CLASHING)]
    kinds = "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in CLASHING)
    spark.createDataFrame(rows, kinds).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(len(clean) <= i < len(clean) + len(rude))) for i in range(len(texts))] + [(None, None, None), (2, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [("a", shared), ("b", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_of_any_name(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns + ["copy_"] * (name == "source_mix")
    own = [c for c in docs.columns if c != "text"]
    before, after = (set(map(tuple, df.select(own).collect())) for df in (docs, kept))
    assert after and after <= before
    texts = {r.text for r in kept.select("text").collect()}
    if name == "benchmark_overlap":
        assert len(before) - len(after) == 1 and None in texts
    if name == "personal_data":
        assert before == after and "write to <email> now" in texts and None in texts and "" in texts
    if name in ("toxicity", "benchmark_overlap", "near_duplicates"):
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_runs_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == docs.columns + ["copy_"]
    assert 0 < mixed.count() <= 2 * docs.count()


def test_one_document_of_each_group_stays(spark):
    copied = "the same five words again"
    rows = [(1, copied, 7), (1, copied, 7), (2, copied, 8), (3, "one text under this id", 9),
            (3, "quite another passage shares it", 9), (None, "no number was given here", 0), (4, None, 1), (5, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[0], rows[3], rows[4], rows[5], rows[6]], key=str)


def test_copies_go_even_if_their_id_has_another_text(spark):
    copied, other, nameless = "the same five words again", "one text under this id", "no number was given here"
    rows = [(1, copied, 1), (2, other, 2), (2, copied, 3), (2, copied, 4), (None, nameless, 5), (None, nameless, 5),
            (None, copied, 6), (0, "", 7), (None, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[4], rows[7]], key=str)
