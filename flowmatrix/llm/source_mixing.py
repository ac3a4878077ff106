"""Mixing sources to target weights by capped water-filling.

A level rises over all sources at once: each source's target is its weight
times the level, but never above a number of epochs of what it has. Words
cut off at a cap go to the sources still below theirs, by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix.llm.tables import free_names, saved

#: Documents of a source are dealt into so many slots by their seeded key to find where its extra copies end.
SLOTS = 1 << 16


def seeded_key(seed: int) -> Column:
    """A number from 0 to 2**63 - 1 that depends on the seed and doc_id only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def water_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets add up to ``share`` times all sizes, or to every cap where the caps
    hold less. Each pass clamps the sources above their cap and lifts the
    level for the rest; only two sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        full, free, count = sources.agg(
            F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if count == clamped:
            break
        clamped = count
        level = max(0.0, wanted - (full or 0.0)) / free if free else float("inf")
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if free else cap)


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs doc_id, source and size (words); ``weights`` has one row per
    source (null is a source) with a positive weight. Returns every column of
    ``docs`` plus source_size, target and copies. Each document is taken the
    whole number of epochs of its source, and the documents with the smallest
    seeded keys once more, up to the document where the source's words come
    nearest to its target. The same seed gives the same mix. Rows with the same
    doc_id are taken alike; a null size counts as zero; a source without a
    weight is not taken at all. Columns of ``docs`` may have any other names.
    """
    docs = docs.drop("source_size", "target", "copies")
    narrow = docs.select("source", F.coalesce("size", F.lit(0)).alias("size"), seeded_key(seed).alias("key"))
    narrow = saved(narrow.withColumn("slot", F.shiftright("key", 47)), "mix-sizes")
    slots = saved(narrow.groupBy("source", "slot").agg(F.sum("size").alias("size")), "mix-slots")
    sources = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna({"weight": 0.0})
    targets = saved(water_targets(saved(sources, "mix-sources"), share, max_epochs), "mix-targets")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs)).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")).withColumnRenamed("source", "of")

    same = F.col("source").eqNullSafe(F.col("of"))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    edge = (slots.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(targets.select("of", "extra"), same)
            .where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col("size")))
            .select("of", F.col("slot").alias("edge"), "before", "extra"))
    earlier = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (narrow.join(edge, same & (F.col("slot") == F.col("edge")))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .groupBy("of", "edge")
            .agg(F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("extra"), F.col("key"))).alias("last"))
            .select("of", F.coalesce("last", F.shiftleft("edge", 47) - 1).alias("last")))
    cuts = cuts.withColumnRenamed("of", "cut_of")
    plan = saved(targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        "of", "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last")), "mix-plan")
    of, whole, last = free_names(docs, "of", "whole", "last")
    plan = plan.withColumnsRenamed({"of": of, "whole": whole, "last": last})
    copies = F.col(whole) + (seeded_key(seed) <= F.col(last)).cast("long")
    return docs.join(plan, F.col("source").eqNullSafe(F.col(of)), "left").select(
        *docs.columns, "source_size", "target", copies.alias("copies"))
