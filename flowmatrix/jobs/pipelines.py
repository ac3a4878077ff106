"""Jobs that run the report's stages end to end and write their outputs.

Each run writes into a new store folder under the session's shared
checkpoint folder and returns what it wrote, read back where that is the
point of the job. A store is seeded from the tables: the ledger's files
count as loaded before the run, the other aggregate files are loaded now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatrix.jobs.common import pairs as lazy_pairs
from flowmatrix.jobs.common import tables
from flowmatrix.jobs.flows import RANKED
from flowmatrix.operators import captures as cap
from flowmatrix.operators.pairs import distinct_file_rows, history_days
from flowmatrix.plans import store as st
from flowmatrix.schemas import DAILY_COLUMNS, PAIR_COLUMNS
from flowmatrix.session import cut_lineage, run_folder
from flowmatrix.sources import files
from flowmatrix.sources import history as hs
from flowmatrix.sources.aggregates import read_daily_csv
from flowmatrix.sources.published import latest_published, read_axis_lines
from flowmatrix.sources.snapshots import read_snapshot, replace_snapshot
from flowmatrix.sources.tables import Tables

MATRIX = ("src_idx", "dst_idx", "src", "dst", "bytes")


def new_store(spark: SparkSession, job: str) -> st.TrafficStore:
    """An empty store in a new run folder of the shared checkpoint folder."""
    return st.TrafficStore(spark, run_folder(spark, job))


def build_asn_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the AS dimension from both registries and publish it as a table and CSV."""
    t = tables(spark, tables_dir)
    store = new_store(spark, "asn-dimension")
    return st.publish_dimension(store, t.asn_public, t.asn_private)


def write_pair_summary_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored pair summary with a fresh snapshot (table and CSV), read back."""
    store = new_store(spark, "pair-summary")
    root = store.path("pair_summary")
    replace_snapshot(lazy_pairs(tables(spark, tables_dir)).select(*PAIR_COLUMNS), root,
                     csv_name="pair_summary.csv", csv_partitions=None)
    return read_snapshot(spark, root)


def append_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every aggregate file into the partitioned history, read back.

    Files dropped in twice are written a second time, as a retry would; the
    partition overwrite keeps the history unchanged by the repeat.
    """
    t = tables(spark, tables_dir)
    store = new_store(spark, "history")
    rows = distinct_file_rows(t.flow_aggregates).select(*DAILY_COLUMNS, "source_file")
    hs.load_files(rows, store.history)
    counts = t.flow_aggregates.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    unique = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_unique"))
    repeated = counts.join(unique, "source_file").where(F.col("n_rows") > F.col("n_unique"))
    retry = rows.join(repeated.select("source_file"), "source_file", "left_semi")
    hs.load_files(retry, store.history)
    return store.read_history().select(*DAILY_COLUMNS)


def loaded_store(spark: SparkSession, t: Tables, job: str,
                 load_date: dt.date | str | None) -> st.TrafficStore:
    """A new store holding every aggregate file once, its ledger extended by the new files."""
    store = new_store(spark, job)
    st.load_aggregate_files(store, t.flow_aggregates, load_date, restore_ledger=t.load_ledger)
    return store


def load_daily_aggregates(spark: SparkSession, tables_dir: str,
                          load_date: dt.date | str | None = None) -> DataFrame:
    """Load each new aggregate file once, record it, and rebuild the pair summary."""
    t = tables(spark, tables_dir)
    store = loaded_store(spark, t, "load", load_date)
    return st.refresh_summary(store).select(*PAIR_COLUMNS)


def record_loads(spark: SparkSession, tables_dir: str,
                 load_date: dt.date | str = "2026-03-05") -> DataFrame:
    """The ledger after loading the unlisted aggregate files on ``load_date``."""
    t = tables(spark, tables_dir)
    store = loaded_store(spark, t, "ledger", load_date)
    return store.read_ledger()


def aggregate_router_days(spark: SparkSession, tables_dir: str,
                          days: Iterable[dt.date | str] | None = None,
                          routers: Iterable[str] | None = None,
                          force: bool = False) -> DataFrame:
    """Aggregate ready router-days from raw flows into ranked top-1000 daily files."""
    t = tables(spark, tables_dir)
    store = new_store(spark, "aggregate")
    requested = None
    if days is not None:
        listed = F.array(*[F.lit(str(d)).cast("date") for d in days])
        requested = cap.routers_of(t.flow_records, routers).select(
            "router", F.explode(listed).alias("flow_day"))
    elif routers is not None:
        requested = (t.flow_records.select("router", "flow_day").distinct()
                     .where(F.col("router").isin(list(routers))))
    run = st.aggregate_router_days(store, t.flow_records, t.capture_files,
                                   history_days(t.flow_aggregates), requested, force)
    return run.aggregates.select(*RANKED)


def write_daily_aggregate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily aggregate CSV files written per router-day, read back from their folders."""
    t = tables(spark, tables_dir)
    store = new_store(spark, "daily-files")
    st.aggregate_router_days(store, t.flow_records, t.capture_files, history_days(t.flow_aggregates))
    return read_daily_csv(spark, store.aggregates).select(*DAILY_COLUMNS)


def publish_traffic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history, rebuild the summary and publish the matrix with its axis."""
    t = tables(spark, tables_dir)
    store = loaded_store(spark, t, "publish", None)
    dimension = st.publish_dimension(store, t.asn_public, t.asn_private)
    summary = st.refresh_summary(store)
    return st.publish_report(store, summary, dimension, t.pinned_labels).select(*MATRIX)


def write_axis_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the published axis file as they stand in it: the header, then one label per idx."""
    t = tables(spark, tables_dir)
    store = loaded_store(spark, t, "publish-axis", None)
    dimension = st.publish_dimension(store, t.asn_public, t.asn_private)
    st.publish_report(store, st.refresh_summary(store), dimension, t.pinned_labels)
    return read_axis_lines(spark, latest_published(spark, store.path("published")))


def open_store(spark: SparkSession, t: Tables, job: str, path: str | None) -> st.TrafficStore:
    """The store at ``path``, brought up to date with the aggregate files; a new one without a path.

    A store without a ledger is new, or its first load stopped before the
    ledger was written; either way the first load runs (again) in full.
    """
    if path is None:
        return loaded_store(spark, t, job, None)
    store = st.TrafficStore(spark, path)
    restore = None if files.exists(spark, f"{store.ledger}/_SUCCESS") else t.load_ledger
    st.load_aggregate_files(store, t.flow_aggregates, restore_ledger=restore)
    return store


def _routers(t: Tables, routers: Iterable[str] | None) -> DataFrame:
    """The listed routers, or all that have captures; the listing names them without a look at the flows."""
    return cap.router_folders(t.capture_files, any_file=True) if routers is None else cap.routers_of(t.capture_files, routers)


def _process(store: st.TrafficStore, t: Tables, requested: DataFrame, force: bool = False) -> DataFrame:
    """Aggregate the requested router-days, load them, rebuild summary and matrix once."""
    matrix = st.process_router_days(store, t.flow_records, t.capture_files, t.asn_public,
                                    t.asn_private, t.pinned_labels, requested, force)
    return matrix.select(*MATRIX)


def run_router_day(spark: SparkSession, tables_dir: str, day: dt.date | str = "2026-02-28",
                   routers: Iterable[str] | None = None, force: bool = False,
                   store: str | None = None) -> DataFrame:
    """One day for the listed routers: aggregate, load, summarise and republish the matrix.

    ``store`` is the folder of a lasting store, which later runs go on with.
    """
    t = tables(spark, tables_dir)
    requested = cap.requested_days(_routers(t, routers), day, day)
    return _process(open_store(spark, t, "day", store), t, requested, force)


def run_month(spark: SparkSession, tables_dir: str, month: str = "202603",
              routers: Iterable[str] | None = None, force: bool = False,
              store: str | None = None) -> DataFrame:
    """Every calendar day of a month for the listed routers, then one republished matrix.

    ``store`` is the folder of a lasting store; a run that stopped midway goes on there.
    """
    t = tables(spark, tables_dir)
    requested = cap.month_days(_routers(t, routers), month)
    return _process(open_store(spark, t, "month", store), t, requested, force)


def catch_up_store(spark: SparkSession, tables_dir: str,
                   last_days: Iterable[dt.date | str | None] = ("2026-02-28", None),
                   store: str | None = None) -> DataFrame:
    """Bring one store up to date in several runs; tell which run added each router-day.

    Run 0 loads the aggregate files. Each later run takes every ready
    router-day up to its last day (None: all days) that the store lacks.
    """
    t = tables(spark, tables_dir)
    kept = open_store(spark, t, "catch-up", store or run_folder(spark, "catch-up"))
    days = t.flow_records.select("router", "flow_day").distinct()

    def held(run: int) -> DataFrame:
        return cut_lineage(kept.read_history().groupBy("router", "flow_day").agg(
            F.lit(run).alias("run"), F.count(F.lit(1)).alias("n_rows"), F.sum("ibyt").alias("ibyt")))

    seen = held(0)
    for run, last in enumerate(last_days, start=1):
        _process(kept, t, days if last is None else days.where(F.col("flow_day") <= F.lit(str(last)).cast("date")))
        seen = seen.unionByName(held(run))
    return seen.groupBy("router", "flow_day").agg(
        F.min("run").alias("run"), F.max_by("n_rows", "run").alias("n_rows"), F.max_by("ibyt", "run").alias("ibyt"))
