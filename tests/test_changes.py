"""The pair summary kept up to date by changes equals one built from the whole history."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmatrix.operators.pairs import distinct_file_rows, pair_summary
from flowmatrix.plans import changes
from flowmatrix.plans import store as st
from flowmatrix.schemas import CAPTURE_COLUMNS, CAPTURE_SCHEMA
from flowmatrix.session import run_folder
from flowmatrix.sources import files
from tests.oracle import spark_rows

COLUMNS = "flow_day date, router string, sas long, das long, ibyt long, obyt long, ipkt long, opkt long, source_file string"
DAYS = [dt.date(2026, 3, day) for day in (1, 2, 3)]


def made_up_files(random, names):
    """A few rows for each file name, nulls among their values."""
    pick = lambda *values: values[int(random.integers(len(values)))]
    return [(DAYS[int(name[-1])], name[:1], pick(1, 2, None), pick(1, 2), pick(None, 5, 70), pick(None, 3), 1, pick(None, 0), name)
            for name in names for _ in range(int(random.integers(1, 5)))]


def summary_of(store):
    return spark_rows(pair_summary(store.read_history()))


def test_changes_equal_a_full_rebuild(spark):
    random = np.random.default_rng(3)
    store = st.TrafficStore(spark, run_folder(spark, "changes"))
    frame = lambda rows: spark.createDataFrame(rows, COLUMNS)
    assert st.refresh_summary(store).count() == 0
    changes.load_logged(spark, store.root, frame(made_up_files(random, ["a0", "a1", "b0"])))
    assert spark_rows(st.refresh_summary(store)) == summary_of(store)
    for step in range(5):
        names = [f"{router}{day}" for router in "ab" for day in range(3) if random.random() < 0.4] or ["a2"]
        changes.load_logged(spark, store.root, frame(made_up_files(random, names)))
        if step == 2:  # a router-day computed again, with no rows left
            day = frame([(DAYS[0], "a", 0, 0, 0, 0, 0, 0, "")]).select("flow_day", "router")
            changes.replace_days_logged(spark, store.root, frame([]), day)
            assert store.read_history().where("router = 'a' AND flow_day = DATE '2026-03-01'").count() == 0
        if step != 3:  # two changes at once
            assert spark_rows(st.refresh_summary(store)) == summary_of(store)
    version = changes.contained_change(spark, store.root)
    st.refresh_summary(store)
    assert changes.contained_change(spark, store.root) == version  # nothing new, no new version


def test_summary_reads_changes_and_not_the_history(spark, monkeypatch):
    store = st.TrafficStore(spark, run_folder(spark, "changes-only"))
    random = np.random.default_rng(4)
    changes.load_logged(spark, store.root, spark.createDataFrame(made_up_files(random, ["a0", "b1"]), COLUMNS))
    st.refresh_summary(store)
    changes.load_logged(spark, store.root, spark.createDataFrame(made_up_files(random, ["a0", "b2"]), COLUMNS))
    expected = summary_of(store)
    with monkeypatch.context() as patch:
        patch.setattr(changes.hs, "read_history", lambda *_: pytest.fail("read the history"))
        assert spark_rows(st.refresh_summary(store)) == expected


def test_stop_while_the_history_is_written(spark, monkeypatch):
    store = st.TrafficStore(spark, run_folder(spark, "changes-stop"))
    random = np.random.default_rng(5)
    rows = [spark.createDataFrame(made_up_files(random, names), COLUMNS) for names in (["a0", "b1"], ["a0", "a1"])]
    changes.load_logged(spark, store.root, rows[0])
    st.refresh_summary(store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # the history has the new rows, but the run ends before it says so
        patch.setattr(files, "mark_complete", stop)
        with pytest.raises(KeyboardInterrupt):
            changes.load_logged(spark, store.root, rows[1])
    changes.load_logged(spark, store.root, rows[1])
    assert spark_rows(st.refresh_summary(store)) == summary_of(store)


def test_many_small_loads_rewrite_the_summary_a_few_times(spark):
    store = st.TrafficStore(spark, run_folder(spark, "changes-many"))
    random = np.random.default_rng(6)
    for step in range(8):
        changes.load_logged(spark, store.root, spark.createDataFrame(made_up_files(random, [f"{'abcd'[step // 3]}{step % 3}"]), COLUMNS))
        changes.refresh_grown_summary(spark, store.root)
        assert spark_rows(store.read_summary()) == summary_of(store)
    assert len(files.list_names(spark, store.path("pair_summary"))) == 4
    assert spark_rows(st.refresh_summary(store)) == summary_of(store)


def test_only_rows_equal_in_every_column_count_as_repeats(spark):
    empty = dict.fromkeys(CAPTURE_COLUMNS)
    rows = [{**empty, "source_file": "f", **values} for values in (
        {"sas": 1, "das": None}, {"sas": None, "das": 1}, {"sas": 1, "das": None}, {"sas": 1, "ra": ""}, {"sas": 1, "eng": ""}, {})]
    kinds = T.StructType([*CAPTURE_SCHEMA.fields, T.StructField("source_file", T.StringType())])
    aggregates = spark.createDataFrame([tuple(r[f.name] for f in kinds) for r in rows], kinds)
    found = distinct_file_rows(aggregates).select("sas", "das", "ra", "eng")
    assert spark_rows(found) == spark_rows(aggregates.distinct().select("sas", "das", "ra", "eng")) and found.count() == 5


def test_a_first_load_shuffles_its_wide_rows_once(spark):
    kinds = T.StructType([*CAPTURE_SCHEMA.fields, T.StructField("source_file", T.StringType())])
    names = [f"data/aggregated_netflow.{router}.{day}.csv" for router in ("a.b", "c") for day in ("20260201", "20260230")] + ["other.csv"]
    rows = [{"sas": n % 3, "ra": str(n % 2), "source_file": name} for name in names for n in range(12)]
    aggregates = spark.createDataFrame([tuple(r.get(f.name) for f in kinds) for r in rows], kinds).repartition(5)
    unique = distinct_file_rows(aggregates, by_day=True)
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
    store = st.TrafficStore(spark, run_folder(spark, "first-load"))
    st.load_aggregate_files(store, aggregates, restore_ledger=spark.createDataFrame([], "filename string, date string, checksum string"))
    held = store.read_history()
    assert spark_rows(held.select("sas", "ra", "source_file")) == spark_rows(aggregates.distinct().select("sas", "ra", "source_file"))
    written = held.select("router", "flow_day", F.input_file_name().alias("file")).distinct()
    found = {(r.router, str(r.flow_day)): r["count"] for r in written.groupBy("router", "flow_day").count().collect()}
    # 30 February is no day, and the last name tells neither router nor day
    assert found == {("a.b", "2026-02-01"): 1, ("a.b", "None"): 1, ("c", "2026-02-01"): 1, ("c", "None"): 1, (None, "None"): 1}


def test_only_the_router_days_of_a_load_are_read_back(spark, monkeypatch):
    store = st.TrafficStore(spark, run_folder(spark, "changes-new-days"))
    row = lambda day, router, name: spark.createDataFrame([(day, router, 1, 2, 5, 3, 1, 0, name)], COLUMNS)
    changes.load_logged(spark, store.root, row(DAYS[0], "pe 1%:é/x", "f"))
    st.refresh_summary(store)
    read = []
    read_folders = changes.hs._read_folders
    monkeypatch.setattr(changes.hs, "_read_folders", lambda spark, path, folders: read.append(folders) or read_folders(spark, path, folders))
    for day, router in ((DAYS[0], "b"), (DAYS[1], "pe 1%:é/x"), (None, None)):
        changes.load_logged(spark, store.root, row(day, router, "g"))
    assert read == []  # new router-days: nothing to read back
    for day, router in ((DAYS[0], "pe 1%:é/x"), (None, None)):
        changes.load_logged(spark, store.root, row(day, router, "h"))
    assert [len(folders) for folders in read] == [1, 1]
    assert store.read_history().count() == 6
    assert spark_rows(st.refresh_summary(store)) == summary_of(store)


def test_unlisted_files_are_sought_in_the_range_of_days_only(spark, monkeypatch):
    store = st.TrafficStore(spark, run_folder(spark, "unlisted"))
    rows = [(day, "a", 1, 2, 5, 3, 1, 0, f"f{n}") for n, day in enumerate(DAYS)]
    changes.load_logged(spark, store.root, spark.createDataFrame(rows, COLUMNS))
    monkeypatch.setattr(changes.hs, "read_history", lambda *_: pytest.fail("listed the whole history"))
    for _ in range(2):
        changes.hs.record_unlisted(spark, store.history, store.ledger, DAYS[0], DAYS[1])
    assert sorted(row.filename for row in store.read_ledger().collect()) == ["f0", "f1"]
