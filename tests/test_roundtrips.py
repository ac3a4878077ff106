"""Files written by the library read back unchanged; loading is idempotent.

Names and paths below are made up for the tests; several carry commas,
quotes, line breaks, Unicode and surrounding white space on purpose.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowmatrix.operators.pairs import pair_summary
from flowmatrix.plans import store as st
from flowmatrix.session import run_folder
from flowmatrix.sources import history as hs
from flowmatrix.schemas import CAPTURE_COLUMNS
from flowmatrix.sources.aggregates import read_aggregate_csv_files, read_daily_csv, write_daily_csv
from flowmatrix.sources.published import publish_matrix, read_matrix_files, read_published
from flowmatrix.sources.snapshots import (
    read_asn_registry_csv,
    read_asn_snapshot,
    read_snapshot,
    replace_snapshot,
)
from tests.oracle import spark_rows

TRICKY = ['Plain', 'Comma, Inc.', 'Say "hi"', ' padded ', 'Ünïcødé 東京', 'two\nlines', 'nan', '']


def test_dimension_csv_round_trip(spark):
    rows = [(i + 1, name, cc, "N") for i, (name, cc) in
            enumerate(zip(TRICKY, ["AU", "NA", None, " nz", "JP", "GB", "US", "DE"]))]
    dim = spark.createDataFrame(rows, "as_number long, as_name string, country_code string, "
                                      "research_flag string")
    root = run_folder(spark, "test-dim")
    version = replace_snapshot(dim, root, csv_name="asn_data.csv")
    back = read_asn_snapshot(spark, f"{version}/asn_data.csv")
    assert spark_rows(back) == spark_rows(dim)
    assert spark_rows(read_snapshot(spark, root)) == spark_rows(dim)


def test_snapshot_replacement_keeps_previous_when_incomplete(spark):
    root = run_folder(spark, "test-snap")
    first = spark.createDataFrame([(1, 2)], "a long, b long")
    replace_snapshot(first, root)
    # a half-written newer version (no completion marker) is never read
    spark.createDataFrame([(9, 9)], "a long, b long").write.parquet(f"{root}/v=9999999999999-dead/table")
    assert spark_rows(read_snapshot(spark, root)) == [(1, 2)]


def test_daily_csv_round_trip(spark):
    ts = dt.datetime(2026, 2, 25, 0, 0, 1, 123456)
    daily = spark.createDataFrame(
        [(dt.date(2026, 2, 25), "pe0.akl", 64512, 4200000001, "192.0.2.1", ts, ts, 3, 4500, 0, 0, 1),
         (dt.date(2026, 2, 25), "pe0.akl", 64513, 4200000001, "192.0.2.2", ts, ts, 1, 100, 2, 9, 2),
         (dt.date(2026, 2, 26), "0001", 64512, 64512, "a,b", ts, ts, 1, 1, 1, 1, 1)],
        "flow_day date, router string, sas long, das long, ra string, ts timestamp, te timestamp, "
        "ipkt long, ibyt long, opkt long, obyt long, rank int")
    root = run_folder(spark, "test-daily")
    write_daily_csv(daily, root)
    write_daily_csv(daily.where("router = '0001'"), root)  # rewriting a router-day replaces it
    cols = ["flow_day", "router", "sas", "das", "ra", "ts", "te", "ipkt", "ibyt", "opkt", "obyt"]
    back = read_daily_csv(spark, root)
    assert spark_rows(back, cols) == spark_rows(daily, cols)
    files = back.select(F.col("_metadata.file_path")).distinct().count()
    assert files == 2


def test_published_files_round_trip_and_size_check(spark):
    labels = TRICKY[:4]
    n = len(labels)
    axis = spark.createDataFrame(list(enumerate(labels)), "idx int, label string")
    cells = [(i, j, labels[i], labels[j], (i * n + j) * 10**11) for i in range(n) for j in range(n)]
    matrix = spark.createDataFrame(cells, "src_idx int, dst_idx int, src string, dst string, bytes long")
    root = run_folder(spark, "test-pub")
    version = publish_matrix(matrix, axis, root)
    assert spark_rows(read_published(spark, version)) == spark_rows(matrix)
    other = publish_matrix(matrix.where("src_idx < 3 AND dst_idx < 3"),
                           axis.where("idx < 3"), root + "-small")
    with pytest.raises(ValueError):
        read_matrix_files(spark, f"{other}/matrix.json", f"{version}/institutions.csv")


def test_loading_twice_equals_loading_once(spark, odd):
    aggregates = spark.read.parquet(f"{odd}/flow_aggregates.parquet")
    store = st.TrafficStore(spark, run_folder(spark, "test-load"))
    first = st.load_aggregate_files(store, aggregates, "2026-03-05").count()
    once = spark_rows(st.refresh_summary(store))
    again = st.load_aggregate_files(store, aggregates, "2026-03-06").count()
    assert first > 0 and again == 0
    # a retried write of the same files replaces rows instead of adding them
    hs.load_files(store.read_history().where("flow_day <= DATE '2026-02-10'"), store.history)
    assert spark_rows(st.refresh_summary(store)) == once
    assert store.read_ledger().count() == first
    lazy = pair_summary(store.read_history())
    assert spark_rows(lazy) == once


def test_registry_csv_read_by_name(spark, tmp_path):
    # a made-up registry file with reordered columns, an extra column and a repeated key
    path = tmp_path / "registry.csv"
    path.write_text('country_code,extra,as_name,research_flag,as_number\n'
                    'AU,x,"ONE-AS - One, Inc.",N,64512\n'
                    'NA,,Namib Net,Y,64513\n'
                    ',,,N,64512\n', encoding="utf-8")
    rows = [tuple(r) for r in read_asn_registry_csv(spark, str(path)).orderBy("line_no").collect()]
    assert rows == [(1, 64512, "ONE-AS - One, Inc.", "AU", "N"), (2, 64513, "Namib Net", "NA", "Y"),
                    (3, 64512, None, None, "N")]


def test_aggregate_files_named_by_router_and_day(spark, tmp_path):
    # made-up aggregate files in the capture tool's naming; the router name holds dots
    folder = tmp_path / "data"
    folder.mkdir()
    header = ",".join(CAPTURE_COLUMNS)
    row = {c: "" for c in CAPTURE_COLUMNS}
    row.update(ts="2026-02-01T00:00:00.000000Z", te="2026-02-01T23:59:59.000000Z", td="86399.0",
               ipkt="   7", ibyt="1400", opkt="0", obyt="0", sas="64512", das="4200000001",
               ra="192.0.2.1", exid="3")
    line = ",".join(row[c] for c in CAPTURE_COLUMNS)
    (folder / "aggregated_netflow.pe0.akl.net.20260201.csv").write_text(header + "\n" + line + "\n")
    (folder / "aggregated_netflow.bdr1.20260202.csv").write_text(header + "\n" + line + "\n" + line + "\n")
    rows = read_aggregate_csv_files(spark, str(folder)).collect()
    got = sorted((r.router, str(r.flow_day), r.ipkt, r.ibyt) for r in rows)
    assert got == [("bdr1", "2026-02-02", 7, 1400), ("bdr1", "2026-02-02", 7, 1400),
                   ("pe0.akl.net", "2026-02-01", 7, 1400)]
    assert all(r.source_file.endswith(".csv") and r.sa is None for r in rows)


def test_files_without_router_or_day_keep_each_other(spark):
    # made-up aggregate rows: two files whose names encode no router or day
    rows = spark.createDataFrame(
        [(1, 2, "e", 10, "odd/name-a.csv"), (3, 4, "e", 20, "odd/name-b.csv")],
        "sas long, das long, ra string, ibyt long, source_file string")
    for c in ("ts", "te"):
        rows = rows.withColumn(c, F.lit(None).cast("timestamp"))
    for c in ("ipkt", "opkt", "obyt"):
        rows = rows.withColumn(c, F.lit(0).cast("long"))
    rows = rows.withColumn("flow_day", F.lit(None).cast("date")).withColumn("router", F.lit(None).cast("string"))
    path = run_folder(spark, "test-null-partition") + "/history"
    hs.load_files(rows.where("source_file = 'odd/name-a.csv'"), path)
    hs.load_files(rows.where("source_file = 'odd/name-b.csv'"), path)
    hs.load_files(rows.where("source_file = 'odd/name-b.csv'"), path)   # a retry of the second file
    got = sorted((r.source_file, r.ibyt) for r in hs.read_history(spark, path).collect())
    assert got == [("odd/name-a.csv", 10), ("odd/name-b.csv", 20)]
