"""Report jobs against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from flowmatrix.jobs import report as R
from flowmatrix.jobs import report_sql as S
from tests.oracle import assert_same

CASES = [
    (R.traffic_matrix, S.TRAFFIC_MATRIX_SQL),
    (R.institution_axis, S.INSTITUTION_AXIS_SQL),
    (R.top_senders, S.TOP_SENDERS_SQL),
    (R.drop_pinned_senders, S.DROP_PINNED_SENDERS_SQL),
    (R.sender_totals, S.SENDER_TOTALS_SQL),
    (R.named_pair_traffic, S.NAMED_PAIR_TRAFFIC_SQL),
    (R.research_only_pairs, S.RESEARCH_ONLY_PAIRS_SQL),
    (R.country_touching_pairs, S.COUNTRY_TOUCHING_PAIRS_SQL),
    (R.bucket_to_axis, S.BUCKET_TO_AXIS_SQL),
    (R.matrix_cell_sums, S.MATRIX_CELL_SUMS_SQL),
    (R.dense_matrix_cells, S.DENSE_MATRIX_CELLS_SQL),
    (R.noise_floor_cells, S.NOISE_FLOOR_CELLS_SQL),
    (R.received_traffic_matrix, S.RECEIVED_TRAFFIC_MATRIX_SQL),
    (R.two_way_traffic_matrix, S.TWO_WAY_TRAFFIC_MATRIX_SQL),
    (R.research_traffic_matrix, S.RESEARCH_TRAFFIC_MATRIX_SQL),
    (R.home_countries_matrix, S.HOME_COUNTRIES_MATRIX_SQL),
    (R.date_range_matrix, S.DATE_RANGE_MATRIX_SQL),
    (R.router_traffic_matrices, S.ROUTER_TRAFFIC_MATRICES_SQL),
    (R.daily_traffic_matrices, S.DAILY_TRAFFIC_MATRICES_SQL),
    (R.exporter_traffic_matrices, S.EXPORTER_TRAFFIC_MATRICES_SQL),
    (R.matrix_traffic_account, S.MATRIX_TRAFFIC_ACCOUNT_SQL),
    (R.traffic_change, S.TRAFFIC_CHANGE_SQL),
    (R.matrix_rows, S.MATRIX_ROWS_SQL),
    (R.write_matrix_json, S.WRITE_MATRIX_JSON_SQL),
    (R.institution_source_totals, S.INSTITUTION_SOURCE_TOTALS_SQL),
    (R.formatted_volumes, S.FORMATTED_VOLUMES_SQL),
    (R.reciprocal_pairs, S.RECIPROCAL_PAIRS_SQL),
    (R.ordered_chords, S.ORDERED_CHORDS_SQL),
    (R.focus_institution, S.FOCUS_INSTITUTION_SQL),
    (R.ranked_destinations, S.RANKED_DESTINATIONS_SQL),
    (R.traffic_captions, S.TRAFFIC_CAPTIONS_SQL),
    (R.split_axis_labels, S.SPLIT_AXIS_LABELS_SQL),
    (R.home_first_keys, S.HOME_FIRST_KEYS_SQL),
    (R.axis_country_classes, S.AXIS_COUNTRY_CLASSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_matrix_laws(spark, sf01):
    dense = R.dense_matrix_cells(spark, sf01)
    axis = R.institution_axis(spark, sf01).collect()
    n = len(axis)
    assert 16 <= n <= 56
    assert max(axis, key=lambda r: r.idx).label == "zz.All Other"
    assert dense.count() == n * n
    placed = R.bucket_to_axis(spark, sf01)
    total = placed.groupBy().sum("ibyt").first()[0] * 100
    assert dense.groupBy().sum("bytes").first()[0] == total
