"""Institution matrix operators: cells, the dense grid, the noise floor, folds.

A matrix is long: one row per (src_idx, dst_idx) with labels and bytes.
Per report it has N² rows for an axis of N ≤ pinned + top-n + 1 labels,
so everything after the cell sums is bounded by the axis, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.functions import format_volume, label_name, scale_sampled

ORIENTATIONS = ("sent", "received", "both")


def orient(placed: DataFrame, mode: str = "sent") -> DataFrame:
    """Credit each pair to its sender, its receiver, or both directions.

    ``received`` swaps the ends; ``both`` keeps each pair and adds its
    swapped copy, so the matrix is symmetric and the diagonal doubles.
    """
    if mode not in ORIENTATIONS:
        raise ValueError(f"orientation must be one of {ORIENTATIONS}")
    swapped = placed.select(
        *[c for c in placed.columns if c not in ("src", "dst", "src_idx", "dst_idx")],
        F.col("dst").alias("src"), F.col("src").alias("dst"),
        F.col("dst_idx").alias("src_idx"), F.col("src_idx").alias("dst_idx"))
    if mode == "sent":
        return placed
    if mode == "received":
        return swapped
    return placed.unionByName(swapped)


def cell_sums(placed: DataFrame, keys: Sequence[str],
              rate: int = defaults.SAMPLING_RATE) -> DataFrame:
    """Scaled bytes per directed cell that has at least one pair (before the floor)."""
    keys = list(keys)
    return (placed.groupBy(*keys, "src_idx", "src", "dst_idx", "dst")
            .agg(scale_sampled(F.sum("ibyt"), rate).alias("bytes")))


def axis_grid(axis: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every ordered pair of axis labels per report (N² rows).

    The axis of a report is folded into one bounded array and exploded
    twice, so no join multiplies rows beyond the N² cells themselves.
    """
    keys = list(keys)
    folded = axis.groupBy(*keys).agg(F.collect_list(F.struct("idx", "label")).alias("_axis"))
    return (folded.select(*keys, F.explode("_axis").alias("_s"), "_axis")
            .select(*keys, "_s", F.explode("_axis").alias("_d"))
            .select(*keys, F.col("_s.idx").alias("src_idx"), F.col("_d.idx").alias("dst_idx"),
                    F.col("_s.label").alias("src"), F.col("_d.label").alias("dst")))


def densify(cells: DataFrame, axis: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All N² cells per report, 0 where no traffic flowed."""
    keys = list(keys)
    sums = cells.select(*keys, "src_idx", "dst_idx", F.col("bytes").alias("_bytes"))
    return (axis_grid(axis, keys).join(sums, [*keys, "src_idx", "dst_idx"], "left")
            .select(*keys, "src_idx", "dst_idx", "src", "dst",
                    F.coalesce("_bytes", F.lit(0)).cast("long").alias("bytes")))


def noise_floor(cells: DataFrame, min_bytes: int = defaults.MIN_CELL_BYTES) -> DataFrame:
    """Zero each directed cell strictly below ``min_bytes``; a cell at the floor stays."""
    return cells.withColumn(
        "bytes", F.when(F.col("bytes") < F.lit(min_bytes), F.lit(0)).otherwise(F.col("bytes"))
        .cast("long"))


def two_way(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cell (i, j) plus cell (j, i), absent cells counting 0; the diagonal doubles."""
    keys = list(keys)
    swapped = cells.select(
        *keys, F.col("dst_idx").alias("src_idx"), F.col("dst").alias("src"),
        F.col("src_idx").alias("dst_idx"), F.col("src").alias("dst"), "bytes")
    return (cells.unionByName(swapped)
            .groupBy(*keys, "src_idx", "src", "dst_idx", "dst").agg(F.sum("bytes").alias("bytes")))


def matrix_rows(matrix: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One array of bytes per source, ordered by destination index."""
    keys = list(keys)
    return (matrix.groupBy(*keys, "src_idx", "src")
            .agg(F.array_sort(F.collect_list(F.struct("dst_idx", "bytes"))).alias("_cells"))
            .select(*keys, "src_idx", "src",
                    F.transform("_cells", lambda c: c["bytes"]).alias("bytes")))


def matrix_json(matrix: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The matrix as JSON text: ``[[a, b], [c, d]]`` in axis order, one row per report."""
    keys = list(keys)
    rows = matrix_rows(matrix, keys).select(
        *keys, "src_idx",
        F.concat(F.lit("["), F.array_join(F.transform("bytes", lambda b: b.cast("string")), ", "),
                 F.lit("]")).alias("_row"))
    return (rows.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("src_idx", "_row"))).alias("_rows"))
            .select(*keys, F.concat(F.lit("["),
                                    F.array_join(F.transform("_rows", lambda r: r["_row"]), ", "),
                                    F.lit("]")).alias("matrix_json")))


def source_totals(matrix: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each institution's source traffic: the sum of its row (after the floor)."""
    keys = list(keys)
    return (matrix.groupBy(*keys, "src_idx", "src")
            .agg(F.sum("bytes").cast("long").alias("total")))


def formatted_volumes(totals: DataFrame) -> DataFrame:
    """Source totals with their decimal TB and GB display text."""
    return totals.select("src_idx", "src", "total",
                         format_volume("total", "TB").alias("tb_text"),
                         format_volume("total", "GB").alias("gb_text"))


def reciprocal_pairs(matrix: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per unordered pair of institutions with traffic in either direction.

    The source is the end with the larger outgoing cell, the lower index on
    a tie; a self-pair appears once with both byte columns equal to its cell.
    One aggregation on (low, high) replaces a self-join of the matrix.
    """
    keys = list(keys)
    lo = F.least("src_idx", "dst_idx")
    hi = F.greatest("src_idx", "dst_idx")
    from_lo = F.col("src_idx") == F.col("_lo")
    from_hi = F.col("src_idx") == F.col("_hi")
    pairs = (matrix.withColumn("_lo", lo).withColumn("_hi", hi)
             .groupBy(*keys, "_lo", "_hi")
             .agg(F.max(F.when(from_lo, F.col("bytes"))).alias("_lo_hi"),
                  F.max(F.when(from_hi, F.col("bytes"))).alias("_hi_lo"),
                  F.max(F.when(from_lo, F.col("src"))).alias("_lo_label"),
                  F.max(F.when(from_hi, F.col("src"))).alias("_hi_label"))
             .fillna(0, subset=["_lo_hi", "_hi_lo"])
             .where((F.col("_lo_hi") != 0) | (F.col("_hi_lo") != 0)))
    lo_first = F.col("_lo_hi") >= F.col("_hi_lo")

    def pick(a: str, b: str):
        return F.when(lo_first, F.col(a)).otherwise(F.col(b))

    return pairs.select(
        *keys,
        pick("_lo", "_hi").cast("int").alias("src_idx"), pick("_hi", "_lo").cast("int").alias("dst_idx"),
        pick("_lo_label", "_hi_label").alias("src"), pick("_hi_label", "_lo_label").alias("dst"),
        pick("_lo_hi", "_hi_lo").cast("long").alias("src_bytes"),
        pick("_hi_lo", "_lo_hi").cast("long").alias("dst_bytes"))


def ranked_destinations(matrix: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each source's destination cells ranked by bytes, largest first, ties by index."""
    keys = list(keys)
    order = Window.partitionBy(*keys, "src_idx").orderBy(F.col("bytes").desc(), F.col("dst_idx"))
    return matrix.withColumn("rank", F.row_number().over(order).cast("int"))


def ordered_chords(chords: DataFrame) -> DataFrame:
    """Two-way pairs ordered lightest first, ties by source then destination index.

    The window spans one report's pairs, at most N(N+1)/2 rows.
    """
    order = Window.orderBy((F.col("src_bytes") + F.col("dst_bytes")), "src_idx", "dst_idx")
    return chords.select(F.row_number().over(order).cast("int").alias("pos"), *chords.columns)


def focus(chords: DataFrame, label_df: DataFrame) -> DataFrame:
    """Two-way pairs touching the institution named in the one-row ``label_df``."""
    target = F.broadcast(label_df.select(F.col("label").alias("_focus")))
    return (chords.join(target, (F.col("src") == F.col("_focus")) | (F.col("dst") == F.col("_focus")),
                        "inner").drop("_focus"))


def captions(volumes: DataFrame, chords: DataFrame) -> DataFrame:
    """Hover captions: one per institution (group) and one per two-way pair (chord)."""
    groups = volumes.select(
        F.lit("group").alias("kind"), "src_idx", F.col("src_idx").alias("dst_idx"),
        F.concat(F.col("src"), F.lit(": "), F.col("tb_text"), F.lit(" of source traffic")).alias("caption"))
    a = label_name("src")
    b = label_name("dst")
    chord_rows = chords.select(
        F.lit("chord").alias("kind"), "src_idx", "dst_idx",
        F.concat(a, F.lit(" → "), b, F.lit(": "), format_volume("src_bytes", "TB"), F.lit("\n"),
                 b, F.lit(" → "), a, F.lit(": "), format_volume("dst_bytes", "TB")).alias("caption"))
    return groups.unionByName(chord_rows)


def traffic_account(pairs: DataFrame, placed: DataFrame, cells: DataFrame,
                    min_bytes: int = defaults.MIN_CELL_BYTES, catch_all: str = defaults.CATCH_ALL,
                    rate: int = defaults.SAMPLING_RATE) -> DataFrame:
    """Where all traffic goes: shown by name, in the catch-all, zeroed as noise, or unregistered.

    ``placed`` holds the pairs of ``pairs`` with both ends registered, each
    once, so the unregistered part is the difference. ``cells`` (one report's
    matrix before the floor) is bounded by the axis and broadcast.
    """
    quiet = F.broadcast(cells.where(F.col("bytes") < F.lit(min_bytes)).select(
        "src_idx", "dst_idx", F.lit(True).alias("_quiet")))
    part = (F.when(F.col("_quiet"), "noise_floor")
            .when((F.col("src") == catch_all) | (F.col("dst") == catch_all), "all_other").otherwise("named"))
    volume = F.coalesce("ibyt", F.lit(0))
    shown = (placed.join(quiet, ["src_idx", "dst_idx"], "left").groupBy(part.alias("part"))
             .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum(volume).alias("ibyt")))
    everything = pairs.agg(F.lit("unregistered").alias("part"), F.count(F.lit(1)).alias("n_pairs"),
                           F.coalesce(F.sum(volume), F.lit(0)).alias("ibyt"))
    registered = shown.select(F.lit("unregistered").alias("part"), -F.col("n_pairs"), -F.col("ibyt"))
    always = pairs.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, ("named", "all_other", "noise_floor")))), F.lit(0), F.lit(0))
    return (shown.union(everything).union(registered).union(always).groupBy("part")
            .agg(F.sum("n_pairs").alias("n_pairs"), scale_sampled(F.sum("ibyt"), rate).alias("bytes")))


def compare_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells of two periods on one axis, side by side; a cell or sum that is absent counts as 0."""
    cell = ["src_idx", "dst_idx", "src", "dst"]
    both = (before.select(*cell, F.col("bytes").alias("before_bytes"), F.lit(0).cast("long").alias("after_bytes"))
            .unionByName(after.select(*cell, F.lit(0).cast("long").alias("before_bytes"),
                                      F.col("bytes").alias("after_bytes"))))
    sums = both.groupBy(*cell).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("before_bytes", "after_bytes")])
    return sums.withColumn("change", F.col("after_bytes") - F.col("before_bytes"))
