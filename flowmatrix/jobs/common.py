"""Shared inputs of the jobs: the dimension, the history and the pair summary.

Each job takes a Spark session and the folder holding the tables, reads
only the tables it needs, and returns a DataFrame. Jobs that publish files
write them under a new run folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmatrix.operators.pairs import distinct_file_rows, history_rows, pair_summary
from flowmatrix.operators.registry import build_dimension
from flowmatrix.plans.report import TrafficReport
from flowmatrix.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def dimension(t: Tables) -> DataFrame:
    """Cleaned AS dimension from both registries."""
    return build_dimension(t.asn_public, t.asn_private)


def history(t: Tables) -> DataFrame:
    """Every aggregate file once: the loaded history as a lazy plan."""
    return history_rows(distinct_file_rows(t.flow_aggregates))


def pairs(t: Tables) -> DataFrame:
    """All-time pair summary over the history."""
    return pair_summary(history(t))


def report(t: Tables, **options) -> TrafficReport:
    """The all-history traffic report over the tables."""
    return TrafficReport(pairs(t), dimension(t), t.pinned_labels, **options)
