"""Report jobs: the institution axis, the matrix and the chart's measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.functions import home_first_key, label_country, label_name
from flowmatrix.jobs.common import dimension, history, report, tables
from flowmatrix.operators import institutions as inst
from flowmatrix.operators import matrix as mx
from flowmatrix.operators.pairs import pair_summary
from flowmatrix.plans.report import TrafficReport

MATRIX = ("src_idx", "dst_idx", "src", "dst", "bytes")


def traffic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N×N institution matrix over the whole loaded history, after the noise floor."""
    return report(tables(spark, tables_dir)).output("matrix").select(*MATRIX)


def named_pair_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each AS pair of the history with both ends' name and country (unknown ends dropped)."""
    return inst.named_pairs(report(tables(spark, tables_dir)).output("enriched"))


def research_only_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named pair traffic whose sender and receiver are both research institutions."""
    enriched = report(tables(spark, tables_dir)).output("enriched")
    return inst.named_pairs(inst.research_only(enriched))


def country_touching_pairs(spark: SparkSession, tables_dir: str,
                           codes: tuple[str, ...] = defaults.HOME_COUNTRIES) -> DataFrame:
    """Named pair traffic with either end registered in one of the countries (exact text)."""
    enriched = report(tables(spark, tables_dir)).output("enriched")
    return inst.named_pairs(inst.touching_countries(enriched, codes))


def sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent per organisation name, merging its AS numbers across countries."""
    return report(tables(spark, tables_dir)).output("totals").select(
        "as_name", "country_code", "total", "n_as")


def top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 largest senders with their institution labels (pinned ones included)."""
    return report(tables(spark, tables_dir)).output("top").select(
        F.col("rank").cast("int").alias("rank"), "as_name", "country_code", "total", "label")


def drop_pinned_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top senders whose label is not already pinned."""
    t = tables(spark, tables_dir)
    return inst.drop_pinned(top_senders(spark, tables_dir), t.pinned_labels).select(
        "rank", "as_name", "country_code", "total", "label")


def institution_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered matrix axis: pinned institutions, other top senders, the catch-all."""
    return report(tables(spark, tables_dir)).output("axis").select("idx", "label")


def bucket_to_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known AS pair with both ends labelled and placed on the axis or the catch-all."""
    return report(tables(spark, tables_dir)).output("placed").select(
        "sas", "das", "ibyt", "src_label", "dst_label", "src", "dst", "src_idx", "dst_idx")


def matrix_cell_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled bytes per directed institution cell with traffic, before the floor."""
    return report(tables(spark, tables_dir)).output("cells").select(*MATRIX)


def dense_matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All N² institution cells before the noise floor, 0 where nothing flowed."""
    return report(tables(spark, tables_dir)).output("dense").select(*MATRIX)


def noise_floor_cells(spark: SparkSession, tables_dir: str,
                      min_bytes: int = defaults.MIN_CELL_BYTES) -> DataFrame:
    """Dense cells with every cell below the floor set to zero."""
    return mx.noise_floor(dense_matrix_cells(spark, tables_dir), min_bytes).select(*MATRIX)


def received_traffic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix credited to the receiver: the published matrix transposed."""
    return report(tables(spark, tables_dir), orientation="received").output("matrix").select(*MATRIX)


def two_way_traffic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric matrix of both directions per pair, floored after adding them."""
    return report(tables(spark, tables_dir), orientation="both").output("matrix").select(*MATRIX)


def research_traffic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix of research-to-research pairs only, on the usual axis."""
    return report(tables(spark, tables_dir), cell_filter=inst.research_only).output("matrix").select(*MATRIX)


def home_countries_matrix(spark: SparkSession, tables_dir: str,
                          codes: tuple[str, ...] = defaults.HOME_COUNTRIES) -> DataFrame:
    """Matrix of pairs touching the home countries only, on the usual axis."""
    rep = report(tables(spark, tables_dir),
                 cell_filter=lambda e: inst.touching_countries(e, codes))
    return rep.output("matrix").select(*MATRIX)


def date_range_matrix(spark: SparkSession, tables_dir: str,
                      first_day: dt.date | str = "2026-02-08",
                      last_day: dt.date | str = "2026-02-14") -> DataFrame:
    """Matrix of the history restricted to an inclusive range of file days.

    The axis is ranked on the range's traffic alone.
    """
    t = tables(spark, tables_dir)
    hist = history(t).where(F.col("flow_day").between(F.lit(str(first_day)).cast("date"),
                                                      F.lit(str(last_day)).cast("date")))
    rep = TrafficReport(pair_summary(hist), dimension(t), t.pinned_labels)
    return rep.output("matrix").select(*MATRIX)


def matrix_traffic_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the history the published matrix shows by name, folds away, zeroes or drops."""
    rep = report(tables(spark, tables_dir))
    return mx.traffic_account(rep.output("pairs"), rep.output("placed"), rep.output("dense"))


def traffic_change(spark: SparkSession, tables_dir: str,
                   before: tuple[dt.date | str, dt.date | str] = ("2026-02-01", "2026-02-12"),
                   after: tuple[dt.date | str, dt.date | str] = ("2026-02-13", "2026-02-24")) -> DataFrame:
    """Scaled bytes between institutions in two inclusive day ranges, on the axis of the whole history."""
    t = tables(spark, tables_dir)
    rep = report(t)

    def cells(days: tuple[dt.date | str, dt.date | str]) -> DataFrame:
        first, last = (F.lit(str(day)).cast("date") for day in days)
        pairs = inst.with_global_key(pair_summary(history(t).where(F.col("flow_day").between(first, last))))
        placed = inst.place_on_axis(inst.enrich_pairs(pairs, rep.ends), rep.axis, rep.keys)
        return mx.cell_sums(placed, rep.keys)

    return mx.compare_cells(cells(before), cells(after))


def _split_report(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    t = tables(spark, tables_dir)
    hist = history(t).where(F.col(key).isNotNull())
    rep = TrafficReport(pair_summary(hist, [key]), dimension(t), t.pinned_labels, keys=[key],
                        groups=hist.select(key).distinct())
    return rep.output("matrix").select(key, *MATRIX)


def router_traffic_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One matrix per router, each with its own axis, from that router's files alone."""
    return _split_report(spark, tables_dir, "router")


def exporter_traffic_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One matrix per exporter address, each with its own axis, to compare a router's exporters."""
    return _split_report(spark, tables_dir, "ra")


def daily_traffic_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One matrix per day of the history, each with its own axis."""
    return _split_report(spark, tables_dir, "flow_day")


def matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix folded to one array of bytes per source, in destination order."""
    return mx.matrix_rows(traffic_matrix(spark, tables_dir))


def write_matrix_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix as the chart page reads it: one JSON array of arrays."""
    return mx.matrix_json(traffic_matrix(spark, tables_dir))


def institution_source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each axis institution's total source traffic (its row sum after the floor)."""
    return mx.source_totals(traffic_matrix(spark, tables_dir))


def formatted_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source totals as decimal TB and GB text with one decimal, halves up."""
    return mx.formatted_volumes(institution_source_totals(spark, tables_dir))


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unordered institution pair with traffic: the chart's links."""
    return mx.reciprocal_pairs(traffic_matrix(spark, tables_dir))


def ordered_chords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-way pairs ordered lightest first, as the chart draws them."""
    return mx.ordered_chords(reciprocal_pairs(spark, tables_dir))


def focus_institution(spark: SparkSession, tables_dir: str, idx: int = 0) -> DataFrame:
    """Two-way pairs touching one institution (by default the first on the axis)."""
    rep = report(tables(spark, tables_dir))
    axis = rep.output("axis")
    chords = mx.reciprocal_pairs(rep.output("matrix").select(*MATRIX))
    return mx.focus(chords, axis.where(F.col("idx") == idx))


def ranked_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's destination cells ranked by bytes, largest first."""
    return mx.ranked_destinations(traffic_matrix(spark, tables_dir))


def traffic_captions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hover captions of the chart for institutions and two-way pairs."""
    matrix = traffic_matrix(spark, tables_dir)
    volumes = mx.formatted_volumes(mx.source_totals(matrix))
    return mx.captions(volumes, mx.reciprocal_pairs(matrix))


def split_axis_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each axis label split into its country part and display name."""
    return institution_axis(spark, tables_dir).select(
        "idx", "label", label_country("label").alias("country"), label_name("label").alias("name"))


def home_first_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort keys that put Australian and New Zealand institutions first."""
    return institution_axis(spark, tables_dir).select(
        "idx", "label", home_first_key("label").alias("key"))


def axis_country_classes(spark: SparkSession, tables_dir: str,
                         default: str = defaults.DEFAULT_CLASS) -> DataFrame:
    """Region class of each axis institution's country, for colouring."""
    t = tables(spark, tables_dir)
    classes = F.broadcast(t.country_classes.select(
        F.col("country_code").alias("country"), "class_name"))
    axis = institution_axis(spark, tables_dir).withColumn("country", label_country("label"))
    return (axis.join(classes, "country", "left")
            .select("idx", "label", "country",
                    F.coalesce("class_name", F.lit(default)).alias("class_name")))
