"""Registry, flow and history jobs against their reference SQL."""

from __future__ import annotations

import pytest

from flowmatrix.jobs import flows as FL
from flowmatrix.jobs import pairs as PR
from flowmatrix.jobs import registry as RG
from tests.oracle import assert_same

CASES = [
    (RG.stacked_registries, RG.STACKED_REGISTRIES_SQL),
    (RG.latest_asn_rows, RG.LATEST_ASN_ROWS_SQL),
    (RG.asn_dimension, RG.ASN_DIMENSION_SQL),
    (RG.duplicate_asn_keys, RG.DUPLICATE_ASN_KEYS_SQL),
    (RG.institution_labels, RG.INSTITUTION_LABELS_SQL),
    (RG.asn_label_collisions, RG.ASN_LABEL_COLLISIONS_SQL),
    (RG.research_flags, RG.RESEARCH_FLAGS_SQL),
    (RG.stripped_as_names, RG.STRIPPED_AS_NAMES_SQL),
    (FL.filtered_flows, FL.FILTERED_FLOWS_SQL),
    (FL.select_router_days, FL.SELECT_ROUTER_DAYS_SQL),
    (FL.daily_pair_aggregates, FL.DAILY_PAIR_AGGREGATES_SQL),
    (FL.top_daily_pairs, FL.TOP_DAILY_PAIRS_SQL),
    (FL.approx_top_daily_pairs, FL.APPROX_TOP_DAILY_PAIRS_SQL),
    (FL.cut_traffic_share, FL.CUT_TRAFFIC_SHARE_SQL),
    (FL.unready_router_day_traffic, FL.UNREADY_ROUTER_DAY_TRAFFIC_SQL),
    (FL.capture_catalog, FL.CAPTURE_CATALOG_SQL),
    (FL.ready_router_days, FL.READY_ROUTER_DAYS_SQL),
    (FL.pending_router_days, FL.PENDING_ROUTER_DAYS_SQL),
    (FL.month_router_days, FL.MONTH_ROUTER_DAYS_SQL),
    (FL.flow_quality_report, FL.FLOW_QUALITY_REPORT_SQL),
    (PR.pair_summary, PR.PAIR_SUMMARY_SQL),
    (PR.read_daily_aggregates, PR.READ_DAILY_AGGREGATES_SQL),
    (PR.unloaded_aggregate_files, PR.UNLOADED_AGGREGATE_FILES_SQL),
    (PR.stale_aggregate_files, PR.STALE_AGGREGATE_FILES_SQL),
    (PR.ordered_pairs, PR.ORDERED_PAIRS_SQL),
    (PR.pair_bytes_lookup, PR.PAIR_BYTES_LOOKUP_SQL),
    (PR.scaled_pair_bytes, PR.SCALED_PAIR_BYTES_SQL),
    (PR.exclude_source_asns, PR.EXCLUDE_SOURCE_ASNS_SQL),
    (PR.unregistered_as_traffic, PR.UNREGISTERED_AS_TRAFFIC_SQL),
    (PR.approx_top_senders, PR.APPROX_TOP_SENDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_ordered_pairs_by_key(spark, odd):
    assert_same(PR.ordered_pairs(spark, odd, by="key"), odd, PR.ORDERED_PAIRS_BY_KEY_SQL)
