"""Hand-built cases for the naming, flag, volume and calendar rules and a worked matrix.

All registry names, AS numbers and byte counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from flowmatrix.functions import (
    country_class,
    format_volume,
    home_first_key,
    institution_label,
    label_country,
    label_name,
    research_flag,
    strip_handle,
)
from flowmatrix.operators import captures as cap
from flowmatrix.operators import flows as fl
from flowmatrix.operators import matrix as mx
from flowmatrix.operators.pairs import pair_summary
from flowmatrix.operators.registry import build_dimension
from flowmatrix.plans.report import TrafficReport

NAMES = [
    # raw name, stripped once, stripped twice, research flag
    ("MONASH-AS-AP Monash University", "Monash University", "Monash University", "Y"),
    ("TECH-GW - TECH Harbour Laboratory", "TECH Harbour Laboratory", "Harbour Laboratory", "Y"),
    ("ACME-1 - Acme Communications, Inc.", "ACME-1 - Acme Communications, Inc.",
     "ACME-1 - Acme Communications, Inc.", "Y"),
    ("CERN", "CERN", "CERN", "Y"),
    ("ESNET - Energy Sciences Network", "Energy Sciences Network", "Energy Sciences Network", "Y"),
    ("NET-AS - Alabama Power", "Alabama Power", "Alabama Power", "Y"),
    ("A Plain Carrier", "A Plain Carrier", "A Plain Carrier", "N"),
    ("HOST - Example Hosting", "Example Hosting", "Example Hosting", "N"),
    (" LEAD-AS Space First", " LEAD-AS Space First", " LEAD-AS Space First", "N"),
    ("lower-as Lower Case", "lower-as Lower Case", "lower-as Lower Case", "N"),
]


def test_handle_and_flag_rules(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "name string")
    got = {r.name: (r.once, r.twice, r.flag) for r in df.select(
        "name", strip_handle("name").alias("once"),
        strip_handle(strip_handle("name")).alias("twice"),
        research_flag("name").alias("flag")).collect()}
    for name, once, twice, flag in NAMES:
        assert got[name] == (once, twice, flag), name


def test_missing_name_and_country(spark):
    df = spark.createDataFrame([(None, None), ("X-AS Name", "NA"), ("Y-AS Name", " au ")],
                               "as_name string, country_code string")
    rows = df.select(research_flag("as_name").alias("flag"),
                     institution_label("country_code", "as_name").alias("label")).collect()
    assert [(r.flag, r.label) for r in rows] == [("N", "__.nan"), ("N", "na.Name"), ("N", " au .Name")]


def test_volume_text_rounds_half_up(spark):
    df = spark.createDataFrame([(250_000_000_000,), (1_234_500_000_000_000,), (0,), (49_999_999_999,)],
                               "b long")
    got = [r.t for r in df.select(format_volume("b", "TB").alias("t")).collect()]
    assert got == ["0.3TB", "1234.5TB", "0.0TB", "0.0TB"]
    assert df.select(format_volume("b", "GB").alias("g")).first().g == "250.0GB"


def test_label_parts_and_home_key(spark):
    df = spark.createDataFrame([("zz.All Other",), ("__.X",), ("nz.Ōtākou",), ("AU.Upper",)], "label string")
    rows = df.select(label_country("label").alias("c"), label_name("label").alias("n"),
                     home_first_key("label").alias("k")).collect()
    assert [(r.c, r.n, r.k) for r in rows] == [
        ("zz", "All Other", "bb:zz"), ("__", "X", "bb:__"), ("nz", "Ōtākou", "aa:nz"), ("AU", "Upper", "aa:AU")]


def test_country_class_map_with_default(spark):
    df = spark.createDataFrame([("au",), ("zz",), ("AU",), (None,)], "cc string")
    classes = {"au": "home", "nz": "partner", "zz": "catch_all"}
    got = [r.k for r in df.select(country_class("cc", classes).alias("k")).collect()]
    assert got == ["home", "catch_all", "other", "other"]


def test_month_days_follow_the_calendar(spark):
    routers = spark.createDataFrame([("r.1",)], "router string")
    for month, n in (("201801", 31), ("201802", 28), ("202002", 29), ("202603", 31)):
        days = cap.month_days(routers, month)
        assert days.count() == n
        assert days.agg(F.min("flow_day")).first()[0] == dt.date(int(month[:4]), int(month[4:]), 1)


def test_capture_catalog_prefers_ipv4_folder(spark):
    listing = spark.createDataFrame([
        ("/srv/netflow/a.b/nfcapd.202603010000", 10),          # legacy file beside ipv4/: ignored
        ("/srv/netflow/a.b/ipv4/nfcapd.202603010000", 10),
        ("/srv/netflow/a.b/ipv4/nfcapd.202603021200.gz", 0),   # day without its 0000 file
        ("/srv/netflow/a.b/ipv4/nfcapd.current.4242", 0),       # still being written
        ("/srv/netflow/c/nfcapd.202603010000", 5),
        ("/srv/netflow/c/nfcapd.202613010000", 5),             # not a calendar date
    ], "path string, size_bytes long").withColumn("modified_at", F.current_timestamp())
    catalog = cap.capture_catalog(listing)
    got = sorted((r.router, str(r.flow_day), r.slot) for r in catalog.collect())
    assert got == [("a.b", "2026-03-01", "0000"), ("a.b", "2026-03-02", "1200"), ("c", "2026-03-01", "0000")]
    requested = cap.requested_days(catalog, "2026-03-01", "2026-03-02")
    ready = {(r.router, str(r.flow_day)): r.ready for r in cap.readiness(requested, catalog).collect()}
    assert ready == {("a.b", "2026-03-01"): True, ("a.b", "2026-03-02"): False,
                     ("c", "2026-03-01"): True, ("c", "2026-03-02"): False}


def test_daily_merge_counts_repeats_and_keeps_null_groups(spark):
    ts = dt.datetime(2026, 3, 1, 0, 1)
    rows = [
        (dt.date(2026, 3, 1), "r", 1, 2, "e", ts, ts, 1, 100, 0, 0),
        (dt.date(2026, 3, 1), "r", 1, 2, "e", ts, ts, 1, 100, 0, 0),   # repeated row counts twice
        (dt.date(2026, 3, 1), "r", None, 2, "e", ts, ts, 1, 50, 0, 0),
        (dt.date(2026, 3, 1), "r", 3, 2, "e", ts - dt.timedelta(hours=3), ts, 1, 200, 0, 0),
    ]
    flows = spark.createDataFrame(rows, "flow_day date, router string, sas long, das long, ra string, "
                                        "ts timestamp, te timestamp, ipkt long, ibyt long, opkt long, obyt long")
    merged = {(r.sas, r.das): (r.ibyt, r.n_records) for r in fl.merge_daily(flows, True).collect()}
    assert merged == {(1, 2): (200, 2), (None, 2): (50, 1), (3, 2): (200, 1)}
    ranked = fl.top_per_day(fl.merge_daily(flows), n=2).orderBy("rank").collect()
    assert [(r.sas, r.rank) for r in ranked] == [(1, 1), (3, 2)]


def test_worked_matrix_example(spark):
    registry = spark.createDataFrame([
        (1, 1, "MONASH-AS-AP Monash University", "AU", "N"),
        (2, 2, "TECH-GW - TECH Harbour Laboratory", "US", "N"),
        (3, 3, "HOST - Example Hosting", "GB", "N"),
        (4, 4, "NET-AS - Desert Carrier", None, "N"),
    ], "line_no long, as_number long, as_name string, country_code string, research_flag string")
    history = spark.createDataFrame([
        (1, 2, "192.0.2.1", 600000000),    # with the next row, exactly at the floor: kept
        (1, 2, "192.0.2.2", 400000000),
        (2, 1, "192.0.2.1", 999999999),    # just under the floor: zeroed
        (1, 1, "192.0.2.1", 2000000000),   # diagonal
        (3, 1, "192.0.2.1", 600000000),    # passes only after bucketing with the next row
        (4, 1, "192.0.2.1", 500000000),    # missing country, off the axis
        (3, 4, "192.0.2.1", 500000000),    # catch-all to catch-all, zeroed
        (2, 99, "192.0.2.1", 5000000000),  # unknown receiver: ranks the sender, fills no cell
        (99, 1, "192.0.2.1", 7000000000),  # unknown sender: ignored everywhere
    ], "sas long, das long, ra string, ibyt long")
    for c in ("obyt", "ipkt", "opkt"):
        history = history.withColumn(c, F.lit(0).cast("long"))
    pinned = spark.createDataFrame([(0, "au.Monash University"), (1, "nz.The University of Otago")],
                                   "pos int, label string")
    rep = TrafficReport(pair_summary(history), build_dimension(registry), pinned, top_n=2)
    axis = [r.label for r in rep.output("axis").orderBy("idx").collect()]
    assert axis == ["au.Monash University", "nz.The University of Otago", "us.Harbour Laboratory",
                    "zz.All Other"]
    text = mx.matrix_json(rep.output("matrix")).first().matrix_json
    assert text == "[[200000000000, 0, 100000000000, 0], [0, 0, 0, 0], [0, 0, 0, 0], [110000000000, 0, 0, 0]]"
    assert json.loads(text)[3][0] == 110000000000
    chords = {(r.src_idx, r.dst_idx): (r.src_bytes, r.dst_bytes)
              for r in mx.reciprocal_pairs(rep.output("matrix")).collect()}
    assert chords == {(0, 0): (200000000000, 200000000000), (0, 2): (100000000000, 0),
                      (3, 0): (110000000000, 0)}
