"""Distributed 1-based positions match a single sorted list."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowmatrix.operators.ordering import global_positions


def test_positions_are_consecutive_and_follow_the_order(spark):
    # made-up rows: repeated byte counts, nulls, and more ranges than some partitions hold
    rows = [(i % 7 if i % 11 else None, i, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "bytes long, k long, other long")
    order = [F.col("bytes").desc_nulls_last(), F.col("k").asc()]
    for parts in (1, 3, 64):
        got = global_positions(df, order, partitions=parts).orderBy("pos").collect()
        assert [r.pos for r in got] == list(range(1, 501))
        expect = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
        assert [(r.bytes, r.k) for r in got] == [(b, k) for b, k, _ in expect]
