"""Partial sums of streamed flows: few pieces after many batches, and nothing lost or doubled by a stop.

The flow rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowmatrix.session import run_folder
from flowmatrix.streaming import partials

DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), None]


def sums(spark, batch: int):
    """One row that every batch has, one of its own, and one without counters."""
    at = dt.datetime(2026, 3, 1, 0, batch)
    rows = [("r", 1, 2, "e", at, at, 1, 10, None, None, DAYS[0], "pe1"),
            ("r", batch, 2, None, at, at, 1, 2 ** batch, 0, 0, DAYS[batch % 3], "1.10"),
            (None, 7, 7, "", None, None, None, None, None, None, DAYS[1], None)]
    return spark.createDataFrame(rows, partials.PARTIAL_SCHEMA)


def held(spark, root: str):
    names = partials.live_pieces(spark, root)
    merged = partials.merge_sums(partials.read_pieces(spark, root, names), *partials.GROUP_KEYS, "folder")
    return sorted(map(str, merged.collect()))


def expected(spark, batches: int):
    rows = sums(spark, 0)
    for batch in range(1, batches):
        rows = rows.unionByName(sums(spark, batch))
    return sorted(map(str, partials.merge_sums(rows, *partials.GROUP_KEYS, "folder").collect()))


def test_many_batches_leave_few_pieces(spark):
    root = run_folder(spark, "pieces")
    assert held(spark, root) == []
    for batch in range(14):
        partials.add_batch(spark, root, sums(spark, batch), batch, merge_every=3)
    names = [name[6:27] for name in partials.live_pieces(spark, root)]
    assert names == ["0000000000_0000000008", "0000000009_0000000011", "0000000012_0000000012", "0000000013_0000000013"]
    assert held(spark, root) == expected(spark, 14)
    assert len(partials.replaced_pieces(spark, root)) == 15  # 12 batches and 3 merged stretches
    parts = partials.read_pieces(spark, root, partials.live_pieces(spark, root)[:1])
    files = parts.select("flow_day", "router", F.input_file_name().alias("file")).distinct().groupBy("flow_day", "router").count()
    assert files.agg(F.max("count")).first()[0] <= partials.FILES_PER_ROUTER_DAY


@pytest.mark.parametrize(("busy_rows", "fewest", "most"), [(400, 1, 1), (399, 2, partials.FILES_PER_ROUTER_DAY)])
def test_only_a_busy_router_day_has_several_files(spark, monkeypatch, busy_rows, fewest, most):
    monkeypatch.setattr(partials, "BUSY_ROWS", busy_rows)
    root = run_folder(spark, "pieces")
    pairs = spark.range(400).select(F.col("id").alias("sas"))
    rows = pairs.crossJoin(sums(spark, 0).where("router IS NULL").drop("sas")).select(*partials.PARTIAL_SCHEMA.names)
    # at this size Spark would join the tasks of a busy day again
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partials.add_batch(spark, root, rows, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = partials.read_pieces(spark, root, partials.live_pieces(spark, root))
    assert parts.select("sas").distinct().count() == parts.count() == 400
    assert fewest <= parts.select(F.input_file_name()).distinct().count() <= most


@pytest.mark.parametrize("stop", ["while the batch is written", "before its marker", "while pieces are merged", "before the merged marker",
                                  "after the merge"])
def test_a_stop_at_any_point_is_made_good(spark, monkeypatch, stop):
    root = run_folder(spark, "pieces")
    partials.add_batch(spark, root, sums(spark, 0), 0, merge_every=2)
    before = held(spark, root)
    calls = {"write": 0, "mark": 0}
    write, mark = partials._write_piece, partials.files.mark_complete

    def stopping_write(parts, *args):
        calls["write"] += 1
        if stop == ("while the batch is written", "while pieces are merged")[calls["write"] - 1]:
            raise InterruptedError(stop)
        write(parts, *args)

    def stopping_mark(*args):
        calls["mark"] += 1
        if stop == ("before its marker", "before the merged marker")[calls["mark"] - 1]:
            raise InterruptedError(stop)
        mark(*args)
        if calls["mark"] == 2:
            raise InterruptedError(stop)

    with monkeypatch.context() as patched:
        patched.setattr(partials, "_write_piece", stopping_write)
        patched.setattr(partials.files, "mark_complete", stopping_mark)
        with pytest.raises(InterruptedError, match=stop):
            partials.add_batch(spark, root, sums(spark, 1), 1, merge_every=2)
    assert held(spark, root) == (before if calls["mark"] == 0 or stop == "before its marker" else expected(spark, 2))
    partials.add_batch(spark, root, sums(spark, 1), 1, merge_every=2)  # the batch is replayed
    assert held(spark, root) == expected(spark, 2)
    assert len(partials.live_pieces(spark, root)) == 1
