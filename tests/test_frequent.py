"""Frequent items keep their error bound on made-up skewed data, in summaries of a fixed size."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowmatrix.operators.frequent import condense, frequent_items


@pytest.fixture
def small_batches(spark):
    """Python gets rows in many batches, so that summaries are condensed again and again."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "700")
    yield
    spark.conf.set(name, before)


def test_estimates_stay_within_their_bounds(spark, small_batches):
    # one group has most of the rows, and a few items most of the weight
    numbers = spark.range(0, 60_000, numPartitions=7)
    rows = numbers.select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).when(F.col("id") % 70 == 0, "small").otherwise("busy").alias("router"),
        F.when(F.col("id") % 3 == 0, F.col("id") % 5).when(F.col("id") % 101 != 0, F.col("id") * 7919 % 9000).alias("sas"),
        F.when(F.col("id") % 97 != 0, F.col("id") % 11 * 10).alias("ibyt"))
    true, total = defaultdict(Counter), Counter()
    for router, sas, ibyt in rows.collect():
        true[router][sas] += ibyt or 0
        total[router] += ibyt or 0
    for counters in (50, 400):
        found = frequent_items(rows, ["router"], ["sas"], "ibyt", counters).collect()
        listed = defaultdict(set)
        for r in found:
            listed[r.router].add(r.sas)
            assert r.total == total[r.router]
            assert r.at_least <= true[r.router][r.sas] <= r.at_most <= r.at_least + r.total / counters
        for router, own in true.items():
            assert len(listed[router]) <= counters
            assert {sas for sas, weight in own.items() if weight > total[router] / counters} <= listed[router]
    few = {(r.sas, r.at_least, r.at_most) for r in frequent_items(rows.where("sas < 5"), ["router"], ["sas"], "ibyt").where(
        "router = 'busy'").collect()}
    assert few == {(sas, true["busy"][sas], true["busy"][sas]) for sas in range(5)}
    assert frequent_items(rows.limit(0), ["router"], ["sas"], "ibyt").count() == 0


def test_a_summary_has_a_fixed_size():
    random = np.random.default_rng(2)
    weight = random.integers(1, 100, 20_000)
    rows = pa.table({"router": ["a"] * 20_000, "sas": random.integers(0, 15_000, 20_000), "item": [True] * 20_000,
                     "weight": weight, "lost": [0] * 20_000, "total": weight})
    table, group = condense(rows, ["router"], ["sas"], 100)
    assert len(table) <= 101 and len(group) == len(table)
    again, _ = condense(pa.concat_tables([table, table]), ["router"], ["sas"], 100)
    assert len(again) <= 101 and sum(again["total"].to_pylist()) == 2 * int(weight.sum())
