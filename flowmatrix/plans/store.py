"""End-to-end plans over a traffic store: dimension, daily aggregation, loading, publishing.

A store is one folder on shared storage holding everything the report keeps
between runs:

    asn_data/        versioned AS dimension (Parquet + asn_data.csv)
    aggregates/      daily aggregate CSV files, flow_day=<d>/router=<r>/
    history/         loaded aggregates, Parquet partitioned by flow_day, router
    ledger/          loaded file paths (filename, date, checksum)
    pair_summary/    versioned all-time pair summary (Parquet + CSV)
    changes/         what each write to the history changes in the pair summary
    published/       versioned matrix.json + institutions.csv
    journal/         what each run did with every requested router-day
    reports/         router-days not ready, rows left out for a null AS, by run

Every step is idempotent: rerunning a day, or restarting a month after a
stop, neither skips nor double-counts a router-day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmatrix import defaults
from flowmatrix.operators import captures as cap
from flowmatrix.operators import flows as fl
from flowmatrix.operators.pairs import distinct_file_rows, pair_summary, unloaded_files
from flowmatrix.operators.registry import build_dimension
from flowmatrix.plans import changes, journal
from flowmatrix.plans.report import TrafficReport
from flowmatrix.schemas import CAPTURE_COLUMNS, PAIR_COLUMNS
from flowmatrix.session import cut_lineage, small_side
from flowmatrix.sources import history as hs
from flowmatrix.sources.aggregates import aggregate_file_name, write_daily_csv
from flowmatrix.sources.published import publish_matrix
from flowmatrix.sources.snapshots import read_csv_snapshot, read_snapshot, replace_snapshot


class TrafficStore:
    """Paths of one traffic store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def history(self) -> str:
        return self.path("history")

    @property
    def ledger(self) -> str:
        return self.path("ledger")

    @property
    def aggregates(self) -> str:
        return self.path("aggregates")

    def read_history(self) -> DataFrame:
        return hs.read_history(self.spark, self.history)

    def read_ledger(self) -> DataFrame:
        return hs.read_ledger(self.spark, self.ledger)

    def read_summary(self) -> DataFrame:
        return changes.read_summary(self.spark, self.root)

    def read_journal(self) -> DataFrame:
        return journal.read_journal(self.spark, self.root)

    def read_dimension(self) -> DataFrame:
        return read_snapshot(self.spark, self.path("asn_data"))


# -- the AS dimension -----------------------------------------------------------------
def publish_dimension(store: TrafficStore, public: DataFrame, private: DataFrame | None) -> DataFrame:
    """Rebuild the dimension from the registries and replace it (table and CSV).

    It is rebuilt on every run, never trusted from an earlier copy, and the
    run fails if an AS number would repeat in it.
    """
    dimension = cut_lineage(build_dimension(public, private))
    if dimension.groupBy("as_number").count().where(F.col("count") > 1).head(1):
        raise ValueError("the AS dimension repeats an as_number")
    version = replace_snapshot(dimension, store.path("asn_data"), csv_name="asn_data.csv")
    return store.spark.read.parquet(f"{version}/table")


# -- loading aggregate files ------------------------------------------------------------
def load_aggregate_files(store: TrafficStore, aggregates: DataFrame,
                         load_date: dt.date | str | None = None,
                         restore_ledger: DataFrame | None = None) -> DataFrame:
    """Load every aggregate file the ledger does not list; return those files.

    Rows of each new file (repeated rows once) replace that file's rows in the
    history; only after that commit are the files added to the ledger.

    With ``restore_ledger`` the store starts from an existing ledger: its rows
    are kept as they are, and the files it lists (those still present) are
    written to the history in the same pass, as loaded before this run. This
    moves a deployment, or rebuilds a lost history from the aggregate files.
    """
    ledger = store.read_ledger() if restore_ledger is None else restore_ledger
    new_files = cut_lineage(unloaded_files(aggregates, ledger))
    if restore_ledger is None:
        aggregates = aggregates.join(new_files.withColumnRenamed("filename", "source_file"), "source_file", "left_semi")
    rows = distinct_file_rows(aggregates, by_day=True)
    if restore_ledger is not None or new_files.head(1):
        changes.load_logged(store.spark, store.root, rows.select("flow_day", "router", *CAPTURE_COLUMNS, "source_file"), by_day=True)
    if restore_ledger is not None:
        hs.seed_ledger(restore_ledger, store.ledger)
    hs.append_ledger(store.spark, store.ledger, new_files, load_date)
    return new_files


def refresh_summary(store: TrafficStore) -> DataFrame:
    """Bring the all-time pair summary up to date with the history (see :mod:`flowmatrix.plans.changes`)."""
    return changes.refresh_summary(store.spark, store.root)


def import_summary(store: TrafficStore, path: str) -> DataFrame:
    """Replace the pair summary by one prepared elsewhere, a headed CSV read by column name.

    A pair may stand on several lines; its counters are summed.
    """
    schema = T.StructType([T.StructField(c, T.LongType(), True) for c in PAIR_COLUMNS])
    lines = read_csv_snapshot(store.spark, path, schema, multi_line=False)
    replace_snapshot(pair_summary(lines), store.path("pair_summary"))
    return store.read_summary()


# -- publishing -----------------------------------------------------------------------------
def publish_report(store: TrafficStore, pairs: DataFrame, dimension: DataFrame,
                   pinned: DataFrame, **options) -> DataFrame:
    """Build the matrix, publish matrix.json with institutions.csv, return the matrix.

    The matrix (N² ≤ 3,136 rows) is materialised once and built from the
    report's materialised axis; both files are written from those two, so
    they always describe the same matrix.
    """
    options.setdefault("materialize_pairs", False)
    report = TrafficReport(pairs, dimension, pinned, **options)
    matrix = cut_lineage(report.output("matrix").select("src_idx", "dst_idx", "src", "dst", "bytes"))
    publish_matrix(matrix, report.output("axis").select("idx", "label"), store.path("published"))
    return matrix


# -- daily aggregation from raw flows -------------------------------------------------
@dataclass
class DailyRun:
    """Outcome of aggregating router-days from raw flows."""

    aggregates: DataFrame  # ranked top-n rows of the aggregated router-days
    missing: DataFrame  # requested router-days whose first capture file is absent
    left_out: DataFrame  # rows left out for a null AS number, per router-day
    done: DataFrame  # router-days aggregated by this run


def aggregate_router_days(store: TrafficStore, flows: DataFrame, listing: DataFrame,
                          loaded_days: DataFrame, requested: DataFrame | None = None,
                          force: bool = False, n: int = defaults.DAILY_TOP_N,
                          root: str = defaults.CAPTURE_ROOT, run: int = 0) -> DailyRun:
    """Aggregate ready router-days from raw flows and write one CSV per router-day.

    ``requested`` lists (router, flow_day) to process; by default every
    router-day present in the flows. Only files in the folder each router uses count; a router-day needs its
    first capture file; router-days in ``loaded_days`` are skipped unless
    ``force``; rows with a null AS number are left out and counted. Flows are
    merged per AS pair and exporter, cut to the ``n`` largest per router-day,
    and written under ``store.aggregates``. The reports are kept by ``run``, so a
    run that is started again replaces its own.
    """
    catalog = cap.capture_catalog(listing, root, any_file=True)
    if requested is None:
        requested = flows.select("router", "flow_day").distinct()
    status = cut_lineage(cap.readiness(requested, catalog))
    missing = status.where(~F.col("ready")).select("router", "flow_day")
    todo = status.where(F.col("ready")).select("router", "flow_day")
    if not force:
        todo = todo.join(loaded_days.select("router", "flow_day").distinct(),
                         ["router", "flow_day"], "left_anti")
    todo = cut_lineage(todo)
    # literal days reach the scan and prune its partitions, which a join cannot do
    first, last = todo.agg(F.min("flow_day"), F.max("flow_day")).first()
    in_days = F.col("flow_day").between(F.lit(first), F.lit(last)) if first is not None else F.lit(False)
    selected = fl.in_used_folder(flows.where(in_days).join(small_side(todo), ["router", "flow_day"], "left_semi"),
                                 listing, root)
    # One pass over the flows: every row with an unknown AS of a router-day
    # is folded into a single marked group, ranked apart from the others, so
    # the merge yields both the cut aggregates and the left-out row counts.
    unknown = F.col("sas").isNull() | F.col("das").isNull()
    marked = selected.select(
        "flow_day", "router", "ts", "te", *fl.COUNTERS, unknown.alias("_unknown"),
        *[F.when(unknown, F.lit(None)).otherwise(F.col(c)).alias(c) for c in ("sas", "das", "ra")])
    merged = (marked.groupBy(*fl.GROUP_KEYS, "_unknown")
              .agg(F.min("ts").alias("ts"), F.max("te").alias("te"),
                   *[F.sum(c).alias(c) for c in fl.COUNTERS], F.count(F.lit(1)).alias("_rows")))
    both = cut_lineage(fl.top_per_day(merged, n, extra_keys=("_unknown",)))
    left_out = both.where(F.col("_unknown")).select(
        "flow_day", "router", F.col("_rows").alias("rows_left_out"))
    daily = cut_lineage(both.where(~F.col("_unknown")).drop("_unknown", "_rows"))
    write_daily_csv(daily, store.aggregates)
    for name, rows in (("missing_router_days", missing), ("rows_left_out", left_out)):
        (rows.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(store.path(f"reports/{name}")))
    return DailyRun(daily, missing, left_out, todo)


def process_router_days(store: TrafficStore, flows: DataFrame, listing: DataFrame,
                        public: DataFrame, private: DataFrame | None, pinned: DataFrame,
                        requested: DataFrame, force: bool = False,
                        n: int = defaults.DAILY_TOP_N, run: int | None = None) -> DataFrame:
    """Take requested router-days from raw flows to a republished matrix.

    Rebuilds the dimension, aggregates every ready router-day not yet in the
    history (all of them with ``force``), writes their aggregate files, loads
    them and records them in the ledger, then brings the summary and the
    matrix up to date. Router-days already loaded are skipped, so running a day
    twice changes nothing.

    The journal gets one entry per requested router-day. ``run`` numbers the run;
    a run that stopped midway goes on when it is started with its number again.
    """
    spark = store.spark
    run = journal.next_run(spark, store.root) if run is None else run
    dimension = publish_dimension(store, public, private)
    requested = cut_lineage(requested)
    held = cut_lineage(hs.held_on_days(spark, store.history, requested).select("router", "flow_day").distinct())
    status = cap.readiness(requested, cap.capture_catalog(listing, any_file=True))
    plan = journal.plan_run(spark, store.root, run, status, held.limit(0) if force else held)
    taken_on = plan.where("outcome = 'open'")
    done = aggregate_router_days(store, flows, listing, held.limit(0) if force else held, taken_on, n=n, run=run)
    # A computed router-day is complete, so it replaces whatever the history held for that day.
    if done.done.head(1):
        rows = done.aggregates.withColumn("source_file", aggregate_file_name(F.col("router"), F.col("flow_day")))
        changes.replace_days_logged(spark, store.root, rows, done.done)
    first, last = plan.agg(F.min("flow_day"), F.max("flow_day")).first()
    if first is not None:
        hs.record_unlisted(spark, store.history, store.ledger, first, last)
    summary = refresh_summary(store)
    matrix = publish_report(store, summary, dimension, pinned)
    journal.close_run(spark, store.root, run, plan)
    return matrix
