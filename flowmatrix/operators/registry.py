"""AS registry operators: stacking, latest row per AS, the cleaned dimension.

The registry is small next to the flows (one row per AS number), but every
step here is still a distributed aggregation so it never passes through
Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatrix.functions import (
    institution_label,
    name_or_missing,
    research_flag,
    strip_handle,
)

PUBLIC_RANK = 0
PRIVATE_RANK = 1


def registry_rows(registry: DataFrame, source_rank: int) -> DataFrame:
    """Pick the registry fields by name and tag them with their precedence."""
    return registry.select(
        F.lit(source_rank).cast("int").alias("source_rank"),
        F.col("line_no").cast("long").alias("line_no"),
        F.col("as_number").cast("long").alias("as_number"),
        F.col("as_name").cast("string").alias("as_name"),
        F.col("country_code").cast("string").alias("country_code"),
        F.col("research_flag").cast("string").alias("research_flag"),
    )


def stack_registries(public: DataFrame, private: DataFrame | None = None) -> DataFrame:
    """Stack the public (rank 0) and private (rank 1) lists; nothing is deduplicated."""
    stacked = registry_rows(public, PUBLIC_RANK)
    if private is not None:
        stacked = stacked.unionByName(registry_rows(private, PRIVATE_RANK))
    return stacked


def latest_per_asn(stacked: DataFrame) -> DataFrame:
    """One whole row per AS number: highest source_rank, then highest line_no.

    ``max`` over a struct led by (source_rank, line_no) is a plain hash
    aggregate with a map-side partial step, so a key repeated on many lines
    is reduced before the shuffle.
    """
    best = F.max(F.struct("source_rank", "line_no", "as_name", "country_code",
                          "research_flag")).alias("best")
    return (stacked.where(F.col("as_number").isNotNull())
            .groupBy("as_number").agg(best)
            .select("best.source_rank", "best.line_no", "as_number",
                    "best.as_name", "best.country_code", "best.research_flag"))


def asn_dimension(latest: DataFrame) -> DataFrame:
    """Clean and flag the latest registry rows.

    The research flag is computed from the raw name before one handle is
    stripped; the registry's own flag is ignored. Country codes are kept as
    given ('NA' is Namibia, nulls stay null).
    """
    raw = name_or_missing("as_name")
    return latest.select(
        "as_number",
        strip_handle(raw).alias("as_name"),
        "country_code",
        research_flag(raw).alias("research_flag"),
    )


def build_dimension(public: DataFrame, private: DataFrame | None = None) -> DataFrame:
    """Registry lists -> cleaned dimension, one row per AS number."""
    return asn_dimension(latest_per_asn(stack_registries(public, private)))


def duplicate_asn_keys(stacked: DataFrame) -> DataFrame:
    """AS numbers on more than one registry line, with their counts per list."""
    return (stacked.where(F.col("as_number").isNotNull())
            .groupBy("as_number")
            .agg(F.count(F.when(F.col("source_rank") == PUBLIC_RANK, 1)).alias("n_public"),
                 F.count(F.when(F.col("source_rank") == PRIVATE_RANK, 1)).alias("n_private"))
            .where((F.col("n_public") + F.col("n_private")) > 1))


def institution_labels(dimension: DataFrame) -> DataFrame:
    """Every AS with its institution label (country, dot, twice-cleaned name)."""
    return dimension.select("as_number",
                            institution_label("country_code", "as_name").alias("label"))


def label_collisions(labels: DataFrame) -> DataFrame:
    """Labels held by several AS numbers, which merge into one matrix row."""
    return (labels.groupBy("label")
            .agg(F.count("*").alias("n_as"),
                 F.array_sort(F.collect_list("as_number")).alias("as_numbers"))
            .where(F.col("n_as") > 1))


def distinct_names(stacked: DataFrame) -> DataFrame:
    """Each distinct registry name once (a missing name counts as one value)."""
    return stacked.select("as_name").distinct()


def name_flags(stacked: DataFrame) -> DataFrame:
    """Research flag of every distinct registry name."""
    return distinct_names(stacked).select("as_name", research_flag("as_name").alias("flag"))


def stripped_names(stacked: DataFrame) -> DataFrame:
    """Each distinct non-null registry name with the handle rule applied once and twice."""
    once = strip_handle("as_name")
    return (distinct_names(stacked).where(F.col("as_name").isNotNull())
            .select("as_name", once.alias("stripped_once"))
            .withColumn("stripped_twice", strip_handle("stripped_once")))
