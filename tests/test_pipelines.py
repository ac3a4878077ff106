"""Pipeline jobs (which write and read back) against their reference SQL."""

from __future__ import annotations

import pytest

from flowmatrix.jobs import pipelines as P
from flowmatrix.jobs import pipelines_sql as S
from tests.oracle import assert_same

CASES = [
    (P.build_asn_dimension, S.BUILD_ASN_DIMENSION_SQL),
    (P.write_pair_summary_snapshot, S.WRITE_PAIR_SUMMARY_SNAPSHOT_SQL),
    (P.append_daily_history, S.APPEND_DAILY_HISTORY_SQL),
    (P.load_daily_aggregates, S.LOAD_DAILY_AGGREGATES_SQL),
    (P.record_loads, S.RECORD_LOADS_SQL),
    (P.aggregate_router_days, S.AGGREGATE_ROUTER_DAYS_SQL),
    (P.write_daily_aggregate_files, S.WRITE_DAILY_AGGREGATE_FILES_SQL),
    (P.publish_traffic_matrix, S.PUBLISH_TRAFFIC_MATRIX_SQL),
    (P.write_axis_csv, S.WRITE_AXIS_CSV_SQL),
    (P.run_router_day, S.RUN_ROUTER_DAY_SQL),
    (P.run_month, S.RUN_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_pipeline_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    if job is P.record_loads:
        assert_same(job(spark, tables_dir, load_date="2026-03-05"), tables_dir, sql)
    else:
        assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rows_left_out_for_unknown_as(spark, request, folder):
    from flowmatrix.jobs.common import tables
    from flowmatrix.operators.pairs import history_days
    from flowmatrix.plans import store as st

    tables_dir = request.getfixturevalue(folder)
    t = tables(spark, tables_dir)
    run = st.aggregate_router_days(P.new_store(spark, "left-out"), t.flow_records, t.capture_files,
                                   history_days(t.flow_aggregates))
    assert_same(run.left_out, tables_dir, S.ROWS_LEFT_OUT_SQL)
