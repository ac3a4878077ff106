"""From AS pairs to institutions: names, sender ranking and the matrix axis.

Every operator takes ``keys``: the columns that split the report into
independent reports (for example ``["router"]`` for one matrix per router).
The single all-history report uses one constant key, ``GLOBAL_KEY``, so the
same plan serves both. Windows partition on those keys; the ranking window
is limited to ``n`` rows, which Spark pre-limits in every task before the
shuffle, so even one key holding most senders moves at most ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.functions import institution_label

GLOBAL_KEY = "_report"


def with_global_key(df: DataFrame) -> DataFrame:
    """Tag rows of the single all-history report with the constant report key."""
    return df.withColumn(GLOBAL_KEY, F.lit(0))


def dimension_ends(dimension: DataFrame) -> DataFrame:
    """Dimension columns needed at each end of a pair, with the institution label."""
    if "label" in dimension.columns:
        return dimension
    return dimension.select(
        "as_number", "as_name", "country_code", "research_flag",
        institution_label("country_code", "as_name").alias("label"))


def _end(ends: DataFrame, prefix: str) -> DataFrame:
    return ends.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ends.columns])


def enrich_pairs(pairs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Pairs whose both ends are in the dimension, with names, countries, flags, labels.

    Pairs with an unknown end are dropped. The dimension has one row per AS
    number; adaptive execution broadcasts it once its measured size is under
    the broadcast threshold, so the pairs are joined where they are.
    """
    ends = dimension_ends(dimension)
    src = _end(ends, "src")
    dst = _end(ends, "dst")
    return (pairs.join(src, pairs.sas == src.src_as_number, "inner")
            .join(dst, F.col("das") == dst.dst_as_number, "inner")
            .drop("src_as_number", "dst_as_number"))


def named_pairs(enriched: DataFrame) -> DataFrame:
    """Pair bytes (unscaled ibyt) with the name and country of both ends."""
    return enriched.select(
        F.col("ibyt").alias("bytes"), F.col("sas").alias("src_as"), F.col("das").alias("dst_as"),
        F.col("src_country_code").alias("src_country"), F.col("src_as_name").alias("src_name"),
        F.col("dst_country_code").alias("dst_country"), F.col("dst_as_name").alias("dst_name"))


def research_only(enriched: DataFrame) -> DataFrame:
    """Pairs whose sender and receiver are both flagged as research."""
    return enriched.where((F.col("src_research_flag") == "Y") & (F.col("dst_research_flag") == "Y"))


def touching_countries(enriched: DataFrame,
                       codes: Iterable[str] = defaults.HOME_COUNTRIES) -> DataFrame:
    """Pairs with either end registered in one of the countries (exact text)."""
    codes = list(codes)
    return enriched.where(F.coalesce(F.col("src_country_code").isin(codes), F.lit(False))
                          | F.coalesce(F.col("dst_country_code").isin(codes), F.lit(False)))


def sender_totals(pairs: DataFrame, dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bytes sent per cleaned organisation name, merging AS numbers that share it.

    Pairs are first summed per sender AS (a partial aggregate), so the join
    with the dimension sees one row per sender, not one per pair. Traffic to
    unknown receivers counts. ``country_code`` is the least non-null country
    of the name's sending ASes; ``n_as`` counts them.
    """
    keys = list(keys)
    per_as = (pairs.where(F.col("sas").isNotNull())
              .groupBy(*keys, "sas").agg(F.sum("ibyt").alias("ibyt")))
    dim = dimension.select("as_number", "as_name", "country_code")
    return (per_as.join(dim, per_as.sas == dim.as_number, "inner")
            .groupBy(*keys, "as_name")
            .agg(F.sum("ibyt").alias("total"),
                 F.min("country_code").alias("country_code"),
                 F.count(F.lit(1)).alias("n_as")))


def top_senders(totals: DataFrame, keys: Sequence[str], n: int = defaults.TOP_SENDERS) -> DataFrame:
    """The ``n`` largest senders per report, ranked, with their institution label.

    Ordered by total descending (null last), ties by name in binary order.
    Pinned institutions are not removed here, so they use up places.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("total").desc_nulls_last(),
                                              F.col("as_name").asc_nulls_last())
    return (totals.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select(*keys, "rank", "as_name", "country_code", "total",
                    institution_label("country_code", "as_name").alias("label")))


def distinct_pins(pinned: DataFrame) -> DataFrame:
    """Pinned labels in order, each once (at its first position)."""
    return pinned.groupBy("label").agg(F.min("pos").alias("pos"))


def drop_pinned(top: DataFrame, pinned: DataFrame) -> DataFrame:
    """Top senders whose label is not pinned (exact text)."""
    return top.join(F.broadcast(distinct_pins(pinned).select("label")), "label", "left_anti")


def _attach(groups: DataFrame, small: DataFrame) -> DataFrame:
    """Give every report group a copy of a fixed-size table (the pinned list)."""
    tagged = small.withColumn("_attach", F.lit(1))
    return groups.withColumn("_attach", F.lit(1)).join(F.broadcast(tagged), "_attach").drop("_attach")


def institution_axis(top: DataFrame, pinned: DataFrame, groups: DataFrame,
                     keys: Sequence[str], catch_all: str = defaults.CATCH_ALL) -> DataFrame:
    """Ordered axis per report: pinned labels, other top labels sorted, then the catch-all.

    Pinned labels appear even without traffic. Labels are distinct, so two
    top senders with one label give one entry. ``idx`` is the 0-based position.
    The axis holds at most pinned + n + 1 labels per report.
    """
    keys = list(keys)
    pins = distinct_pins(pinned)
    tier_pinned = _attach(groups.select(*keys), pins).select(
        *keys, F.lit(0).alias("tier"), "pos", "label")
    tier_top = (drop_pinned(top.select(*keys, "label"), pinned)
                .where(F.col("label") != F.lit(catch_all))
                .select(*keys, F.lit(1).alias("tier"), F.lit(0).alias("pos"), "label").distinct())
    tier_catch = groups.select(*keys, F.lit(2).alias("tier"), F.lit(0).alias("pos"),
                               F.lit(catch_all).alias("label"))
    order = Window.partitionBy(*keys).orderBy("tier", "pos", "label")
    return (tier_pinned.unionByName(tier_top).unionByName(tier_catch)
            .withColumn("idx", (F.row_number().over(order) - 1).cast("int"))
            .select(*keys, "idx", "label"))


def place_on_axis(enriched: DataFrame, axis: DataFrame, keys: Sequence[str],
                  catch_all: str = defaults.CATCH_ALL) -> DataFrame:
    """Map both ends of each named pair to an axis position or the catch-all.

    The axis is bounded (pinned + top-n + 1 labels per report), so it is
    broadcast; the pairs are joined in place without a shuffle.
    """
    keys = list(keys)
    ax = F.broadcast(axis.select(*keys, "label", "idx"))
    src_ax = ax.select(*keys, F.col("label").alias("src_label"), F.col("idx").alias("_src_idx"))
    dst_ax = ax.select(*keys, F.col("label").alias("dst_label"), F.col("idx").alias("_dst_idx"))
    catch = ax.where(F.col("label") == F.lit(catch_all)).select(*keys, F.col("idx").alias("_catch"))
    placed = (enriched.join(src_ax, [*keys, "src_label"], "left")
              .join(dst_ax, [*keys, "dst_label"], "left")
              .join(catch, keys, "left"))

    def end(prefix: str) -> list[Column]:
        found = F.col(f"_{prefix}_idx")
        return [F.when(found.isNull(), F.lit(catch_all)).otherwise(F.col(f"{prefix}_label")).alias(prefix),
                F.coalesce(found, F.col("_catch")).cast("int").alias(f"{prefix}_idx")]

    return placed.select(*keys, "sas", "das", "ibyt", "src_label", "dst_label",
                         *end("src"), *end("dst"))
