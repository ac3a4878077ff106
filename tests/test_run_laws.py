"""Laws of the day and month runs: order, restarts and partitioning do not change results."""

from __future__ import annotations

from flowmatrix.jobs import report
from flowmatrix.jobs.common import tables
from flowmatrix.operators import captures as cap
from flowmatrix.plans import store as st
from flowmatrix.session import run_folder
from tests.oracle import spark_rows


def _store(spark, t, name):
    store = st.TrafficStore(spark, run_folder(spark, name))
    st.load_aggregate_files(store, t.flow_aggregates, "2026-03-05", restore_ledger=t.load_ledger)
    return store


def _process(store, t, first, last, force=False):
    routers = cap.routers_of(t.flow_records)
    return st.process_router_days(store, t.flow_records, t.capture_files, t.asn_public, t.asn_private,
                                  t.pinned_labels, cap.requested_days(routers, first, last), force)


def test_day_by_day_equals_one_backfill_and_restart(spark, sf001):
    t = tables(spark, sf001)
    daily = _store(spark, t, "law-daily")
    for day in ("2026-02-27", "2026-02-28", "2026-03-01"):
        by_day = _process(daily, t, day, day)
    backfill = _store(spark, t, "law-backfill")
    at_once = _process(backfill, t, "2026-02-27", "2026-03-01")
    assert spark_rows(by_day) == spark_rows(at_once)
    assert spark_rows(daily.read_summary()) == spark_rows(backfill.read_summary())
    # running an already processed range again (a restart) changes nothing
    again = _process(backfill, t, "2026-02-27", "2026-03-01")
    assert spark_rows(again) == spark_rows(at_once)
    # the same rows, apart from each store's own aggregate file paths
    cols = [c for c in daily.read_history().columns if c != "source_file"]
    assert spark_rows(backfill.read_history(), cols) == spark_rows(daily.read_history(), cols)
    assert backfill.read_ledger().count() == daily.read_ledger().count()


def test_forced_runs_replace_the_day(spark, sf001):
    t = tables(spark, sf001)
    store = _store(spark, t, "law-forced")
    once = spark_rows(_process(store, t, "2026-03-01", "2026-03-01"))
    columns = [c for c in store.read_history().columns if c != "source_file"]
    history = spark_rows(store.read_history(), columns)
    assert spark_rows(_process(store, t, "2026-03-01", "2026-03-01", force=True)) == once
    assert spark_rows(store.read_history(), columns) == history


def test_matrix_does_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(report.traffic_matrix(spark, sf01))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(report.traffic_matrix(spark, sf01))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
