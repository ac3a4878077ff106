"""From raw documents to a training mix.

Each stage takes (spark, docs, folder), works on every document that the stage
before it kept, and returns the documents to go on with. ``folder`` holds the
tables documents, labels and benchmark. Run it with
``run(spark, folder)``. Documents may have further columns of any name, null
and repeated ids, and null texts; every stage tells what it does with those.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatrix.llm import near_duplicates, personal_data, phrase_search, source_mixing, toxicity
from flowmatrix.llm.queries import ranked_weights, table, word_count
from flowmatrix.llm.tables import free_names, saved
from flowmatrix.session import small_side


def beside_own_columns(docs: DataFrame, added: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that adds columns of the given names; return its rows with the documents' own columns only."""
    clashing = [c for c in docs.columns if c.lower() in added]
    moved = dict(zip(clashing, free_names(docs, *clashing)))
    return step(docs.withColumnsRenamed(moved)).select(*[F.col(moved.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; null and empty texts are scored like any other."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return beside_own_columns(docs, ("toxicity",), lambda own: toxicity.score_toxicity(own, model).where("toxicity < 0.5"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Where ids repeat or are null, every row gets a stored number of its own, which
    decides between rows of one id.
    """
    own = place = "doc_id"
    number, gone_place = free_names(docs, "row_number", "gone")
    rows, key = docs, F.col("doc_id")
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").head(1):
        own, place = number, f"doc_id.{number}"
        rows = saved(docs.withColumn(own, F.monotonically_increasing_id()), "numbered-rows")
        key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", own)
    groups = near_duplicates.near_duplicates(rows.select(key.alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    first = F.col(place.replace("doc_id", "component_id", 1))
    gone = saved(groups.where(F.col(place) != first).select(F.col(place).alias(gone_place)), "group-places")
    return rows.join(small_side(gone), F.col(own) == F.col(gone_place), "left_anti").select(docs.columns)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with ten words in a row of a benchmark item; a text without words stays."""
    items = table(spark, folder, "benchmark")
    return beside_own_columns(docs, ("n_words", "n_hit", "items"), lambda own: phrase_search.find_phrases(own, items, length=10).where("n_hit = 0"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace addresses and numbers of persons by the name of their kind; a null text stays null.

    A column n_chars, where there is one, gets the new length.
    """
    masked = personal_data.mask_personal_data(docs, personal_data.fit_personal_data(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it.

    The last column, ``copy``, counts a document's rows from 1; it gets a longer
    name if documents have that column already. A text without words has no
    weight in the mix and is taken like its neighbours in the order of draw.
    """
    (copy,) = free_names(docs, "copy")
    row = F.struct(*docs.columns).alias("row")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), row)
    mixed = source_mixing.mix_sources(sized, ranked_weights(docs)).where("copies > 0")
    return mixed.select("row.*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias(copy))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_overlap", drop_benchmark_overlap),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
