"""A store that outlives its runs: days add up, and stopped runs heal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowmatrix.jobs import pipelines
from flowmatrix.jobs import pipelines_sql as SQL
from flowmatrix.operators import captures as cap
from flowmatrix.plans import store as st
from flowmatrix.session import run_folder
from tests.oracle import assert_same, spark_rows


def test_catch_up_matches_reference_sql(spark, sf001):
    path = run_folder(spark, "lasting")
    assert_same(pipelines.catch_up_store(spark, sf001, store=path), sf001, SQL.CATCH_UP_STORE_SQL)
    store = st.TrafficStore(spark, path)
    ledger = spark_rows(store.read_ledger())
    history = spark_rows(store.read_history())
    # a forced rerun in a call of its own replaces the day and its ledger row stays single
    pipelines.run_router_day(spark, sf001, "2026-03-01", force=True, store=path)
    assert spark_rows(store.read_history()) == history
    assert spark_rows(store.read_ledger()) == ledger


def test_missing_ledger_rows_return(spark, sf001):
    path = run_folder(spark, "healed")
    store = st.TrafficStore(spark, path)
    pipelines.run_router_day(spark, sf001, "2026-03-01", store=path)
    whole = spark_rows(store.read_ledger(), ["filename"])
    # as if the run had stopped before it wrote the ledger rows of its day
    before = spark.createDataFrame(store.read_ledger().where(~F.col("filename").contains("20260301")).collect(),
                                   store.read_ledger().schema)
    assert before.count() < len(whole)
    before.write.mode("overwrite").parquet(store.ledger)
    pipelines.run_router_day(spark, sf001, "2026-03-01", store=path)
    assert spark_rows(store.read_ledger(), ["filename"]) == whole


def _listing(spark, *names):
    return spark.createDataFrame([(f"/srv/netflow/{n}", 0, None) for n in names],
                                 "path string, size_bytes long, modified_at timestamp")


def test_any_file_selects_the_ipv4_folder(spark):
    listing = _listing(spark, "a/nfcapd.202603010000", "a/ipv4/nfcapd.current.7", "b/nfcapd.202603010000")
    finished = {r.router: r.folder for r in cap.router_folders(listing).collect()}
    assert finished == {"a": "/srv/netflow/a", "b": "/srv/netflow/b"}
    used = {r.router: r.folder for r in cap.router_folders(listing, any_file=True).collect()}
    assert used == {"a": "/srv/netflow/a/ipv4", "b": "/srv/netflow/b"}
    assert [r.router for r in cap.capture_catalog(listing, any_file=True).collect()] == ["b"]


def test_imported_summary_sums_the_lines_of_a_pair(spark):
    store = st.TrafficStore(spark, run_folder(spark, "import"))
    folder = run_folder(spark, "prepared")
    lines = ["das,router,sas,ibyt,obyt,ipkt,opkt", "2,a,1,10,,1,0", "2,b,1,5,,1,0", ",b,1,7,1,1,0"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder)
    for _ in range(2):
        rows = st.import_summary(store, folder)
    assert spark_rows(rows, ["sas", "das", "ibyt", "obyt", "ipkt", "opkt"]) == [
        (1, 2, 15, None, 2, 0), (1, None, 7, 1, 1, 0)]
