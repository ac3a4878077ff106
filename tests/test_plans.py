"""Physical plans: filters reach the scan, the cut is pre-limited per task, no Python runs."""

from __future__ import annotations

import contextlib
import io

from flowmatrix.jobs import flows, report


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def test_daily_cut_is_limited_before_the_shuffle(spark, sf01):
    text = plan_text(flows.top_daily_pairs(spark, sf01))
    assert text.count("WindowGroupLimit") >= 2
    assert "HashAggregate" in text
    scan = text[text.index("Scan parquet"):]
    schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "mpls1" not in schema and "ibyt" in schema


def test_router_day_selection_pushes_filters(spark, sf01):
    text = plan_text(flows.select_router_days(spark, sf01, routers=["pe0000-akl"]))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "flow_day" in pushed and "router" in pushed


def test_report_runs_without_python(spark, sf01):
    for job in (report.traffic_matrix, report.router_traffic_matrices, report.traffic_captions,
                flows.flow_quality_report, flows.daily_pair_aggregates):
        text = plan_text(job(spark, sf01))
        assert not any(node in text for node in PYTHON_NODES), job.__name__
