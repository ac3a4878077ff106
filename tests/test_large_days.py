"""One dominant router-day, repeated flow rows and streamed CSV files, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowmatrix.jobs.pipelines import new_store
from flowmatrix.operators import flows as fl
from flowmatrix.sources.aggregates import landed_file_name

DAY = dt.date(2026, 3, 1)
NOON = dt.datetime(2026, 3, 1, 12)


def test_cut_of_a_dominant_router_day_matches_the_plain_ranking(spark):
    busy = spark.range(20_000).select(
        F.lit(DAY).alias("flow_day"), F.when(F.col("id") % 100 == 0, "quiet").otherwise("busy").alias("router"),
        "id", (F.col("id") % 7).alias("das"), F.lit("e").alias("ra"), (F.col("id") * 7919 % 5000).alias("ibyt"),
    ).withColumnRenamed("id", "sas")
    rows = busy.collect()
    expected = set()
    for router in ("busy", "quiet"):
        own = sorted((r for r in rows if r.router == router), key=lambda r: (-r.ibyt, r.sas, r.das))
        expected |= {(router, r.sas, place) for place, r in enumerate(own[:150], 1)}
    assert {(r.router, r.sas, r["rank"]) for r in fl.top_per_day(busy, 150).collect()} == expected


def test_quality_report_counts_rows_equal_in_every_column(spark):
    path = "/captures/r/2026/03/01/nfcapd.202603011200"
    row = (DAY, "r", path, 1, 2, NOON, NOON, 10)
    rows = [row, row, row, (*row[:-1], 11), (*row[:-1], None), (*row[:-1], None),
            (None, None, path, 0, None, NOON, NOON, 1), (None, None, path, 0, None, NOON, NOON, 1)]
    flows = spark.createDataFrame(rows, "flow_day date, router string, capture_path string, sas long, das long, "
                                        "ts timestamp, te timestamp, ibyt long")
    listing = spark.createDataFrame([], "path string, size long, modified timestamp")
    found = {r.router: (r.n_rows, r.n_repeat, r.n_null_as, r.n_zero_as) for r in fl.quality_report(flows, listing).collect()}
    assert found == {"r": (6, 3, 0, 0), None: (2, 1, 2, 2)}


def test_names_of_landed_files(spark):
    names = {
        "file:/in/aggregated_netflow.pe1.akl.20260301.csv": "data/aggregated_netflow.pe1.akl.20260301.csv",
        "file:/in/flow_day=2026-03-01/router=pe1%253Aa/part-0.csv": "data/aggregated_netflow.pe1:a.20260301.csv",
        "file:/in/other%20file.csv": "file:/in/other file.csv",
    }
    df = spark.createDataFrame([(k,) for k in names], "path string")
    assert {r.path: r.name for r in df.select("path", landed_file_name("path").alias("name")).collect()} == names
