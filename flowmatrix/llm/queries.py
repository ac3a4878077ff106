"""The corpus operators applied to a folder of tables: each query takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmatrix.llm import (license_scan, near_duplicates, personal_data, phrase_search, quality_rules, repeated_passages,
                            source_mixing, token_counts, token_ids, toxicity)

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    """Runs of characters without white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    found = license_scan.scan_licenses(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("places").alias("n_base"), F.col("first_place").alias("first_word"),
        F.col("last_place").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def ranked_weights(docs: DataFrame) -> DataFrame:
    """Weights dealt to the sources in order of their names, a null name last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), (order - 1) % len(SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = source_mixing.mix_sources(docs, ranked_weights(docs), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates that it belongs to."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for each document."""
    kept = quality_rules.apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return kept.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without strings of 400 bytes that the corpus has twice."""
    found = repeated_passages.remove_repeats(table(spark, folder, "documents"), length=400)
    # a cut may fall inside a character, which the remaining text then shows as U+FFFD
    return found.withColumn("kept", F.make_valid_utf8(F.col("kept").cast("string"))).withColumnRenamed("kept", "kept_text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in runs of ten words of a benchmark item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = phrase_search.find_phrases(docs, table(spark, folder, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and numbers of persons in each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))
    named = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(named("pattern_spans"), 256).alias("base_sha256"), named("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt without the fifth of the labels that is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Tokens of each document; the vocabulary file lies in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        return token_counts.count_tokens(table(spark, folder, "documents"), file.read())


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), "rb") as file:
        ranks = file.read()
    decoded = token_ids.decode_tokens(token_ids.encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))
