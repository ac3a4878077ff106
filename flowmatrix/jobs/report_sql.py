"""Reference SQL (DuckDB dialect) stating what each report job returns.

These are independent, single-machine statements of the same definitions,
used by the tests to check the Spark plans on small tables. Tables are
referenced by their names (asn_public, flow_aggregates, pinned_labels, ...).
"""

from __future__ import annotations

from flowmatrix import defaults

HANDLE = defaults.HANDLE_PATTERN
KEYWORDS = "|".join(defaults.RESEARCH_KEYWORDS)
FILE_NAME = r"aggregated_netflow\.(.+)\.([0-9]{8})\.csv$"
CATCH = defaults.CATCH_ALL


def _label(cc: str, name: str) -> str:
    return f"coalesce(lower({cc}), '__') || '.' || regexp_replace({name}, '{HANDLE}', '')"


DIMENSION_CTES = f"""
stacked AS (
  SELECT 0 AS source_rank, line_no, as_number, as_name, country_code, research_flag FROM asn_public
  UNION ALL
  SELECT 1 AS source_rank, line_no, as_number, as_name, country_code, research_flag FROM asn_private
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY as_number ORDER BY source_rank DESC, line_no DESC) AS rn
    FROM stacked WHERE as_number IS NOT NULL) t WHERE rn = 1
), asn_data AS (
  SELECT as_number,
         regexp_replace(coalesce(as_name, 'nan'), '{HANDLE}', '') AS as_name,
         country_code,
         CASE WHEN regexp_matches(lower(coalesce(as_name, 'nan')), '{KEYWORDS}') THEN 'Y' ELSE 'N' END
           AS research_flag
  FROM latest
), ends AS (
  SELECT *, {_label('country_code', 'as_name')} AS label FROM asn_data
)"""

HISTORY_CTES = f"""
files AS (SELECT DISTINCT * FROM flow_aggregates),
history AS (
  SELECT *, nullif(regexp_extract(source_file, '{FILE_NAME}', 1), '') AS router,
         CAST(try_strptime(regexp_extract(source_file, '{FILE_NAME}', 2), '%Y%m%d') AS DATE) AS flow_day
  FROM files
), all_pairs AS (
  SELECT sas, das, CAST(sum(ibyt) AS BIGINT) AS ibyt, CAST(sum(obyt) AS BIGINT) AS obyt,
         CAST(sum(ipkt) AS BIGINT) AS ipkt, CAST(sum(opkt) AS BIGINT) AS opkt
  FROM history GROUP BY sas, das
)"""


def report_ctes(key: str | None = None, history_filter: str = "TRUE",
                cell_filter: str = "TRUE", orientation: str = "sent",
                extra_ctes: str = "", history_source: str = "history") -> str:
    """CTE chain from the tables to ``matrix`` (after the floor), per group ``g``.

    ``extra_ctes`` are inserted after the history; ``history_source`` names
    the relation (sas, das, ibyt, router, flow_day) the report reads.
    """
    g = key if key else "0"
    groups = (f"SELECT DISTINCT {g} AS g FROM report_history WHERE {key} IS NOT NULL AND {history_filter}"
              if key else "SELECT 0 AS g")
    key_filter = f"{key} IS NOT NULL AND " if key else ""
    if orientation == "sent":
        oriented = "SELECT g, src, dst, ibyt FROM placed"
    elif orientation == "received":
        oriented = "SELECT g, dst AS src, src AS dst, ibyt FROM placed"
    else:
        oriented = ("SELECT g, src, dst, ibyt FROM placed "
                    "UNION ALL SELECT g, dst AS src, src AS dst, ibyt FROM placed")
    extra = f"{extra_ctes}," if extra_ctes else ""
    return f"""{DIMENSION_CTES}, {HISTORY_CTES}, {extra}
report_history AS (SELECT sas, das, ibyt, router, flow_day, ra FROM {history_source}),
hist AS (SELECT {g} AS g, * FROM report_history WHERE {key_filter}{history_filter}),
groups AS ({groups}),
pairs AS (
  SELECT g, sas, das, CAST(sum(ibyt) AS BIGINT) AS ibyt FROM hist GROUP BY g, sas, das
), per_as AS (
  SELECT g, sas, sum(ibyt) AS ibyt FROM pairs WHERE sas IS NOT NULL GROUP BY g, sas
), totals AS (
  SELECT p.g, a.as_name, min(a.country_code) AS country_code, CAST(sum(p.ibyt) AS BIGINT) AS total,
         count(*) AS n_as
  FROM per_as p JOIN asn_data a ON a.as_number = p.sas GROUP BY p.g, a.as_name
), top AS (
  SELECT *, {_label('country_code', 'as_name')} AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY g ORDER BY total DESC NULLS LAST, as_name ASC) AS rank
    FROM totals) t WHERE rank <= {defaults.TOP_SENDERS}
), pins AS (
  SELECT label, min(pos) AS pos FROM pinned_labels GROUP BY label
), axis AS (
  SELECT g, label, CAST(row_number() OVER (PARTITION BY g ORDER BY tier, pos, label) - 1 AS INT) AS idx
  FROM (
    SELECT gr.g, 0 AS tier, p.pos, p.label FROM groups gr, pins p
    UNION ALL
    SELECT DISTINCT g, 1 AS tier, 0 AS pos, label FROM top
      WHERE label NOT IN (SELECT label FROM pins) AND label <> '{CATCH}'
    UNION ALL
    SELECT g, 2 AS tier, 0 AS pos, '{CATCH}' AS label FROM groups
  ) t
), enriched AS (
  SELECT p.g, p.sas, p.das, p.ibyt, s.label AS src_label, d.label AS dst_label,
         s.as_name AS src_name, d.as_name AS dst_name,
         s.country_code AS src_country, d.country_code AS dst_country,
         s.research_flag AS src_flag, d.research_flag AS dst_flag
  FROM pairs p JOIN ends s ON s.as_number = p.sas JOIN ends d ON d.as_number = p.das
), placed AS (
  SELECT e.*, coalesce(sa.label, '{CATCH}') AS src, coalesce(da.label, '{CATCH}') AS dst
  FROM enriched e
  LEFT JOIN axis sa ON sa.g = e.g AND sa.label = e.src_label
  LEFT JOIN axis da ON da.g = e.g AND da.label = e.dst_label
  WHERE {cell_filter}
), cells AS (
  SELECT o.g, o.src, o.dst, CAST(sum(o.ibyt) * {defaults.SAMPLING_RATE} AS BIGINT) AS bytes
  FROM ({oriented}) o GROUP BY o.g, o.src, o.dst
), dense AS (
  SELECT s.g, s.idx AS src_idx, d.idx AS dst_idx, s.label AS src, d.label AS dst,
         coalesce(c.bytes, 0) AS bytes
  FROM axis s JOIN axis d ON s.g = d.g
  LEFT JOIN cells c ON c.g = s.g AND c.src = s.label AND c.dst = d.label
), matrix AS (
  SELECT g, src_idx, dst_idx, src, dst,
         CASE WHEN bytes >= {defaults.MIN_CELL_BYTES} THEN bytes ELSE 0 END AS bytes
  FROM dense
)"""


REPORT = report_ctes()
MATRIX_COLS = "src_idx, dst_idx, src, dst, bytes"

TRAFFIC_MATRIX_SQL = f"WITH {REPORT} SELECT {MATRIX_COLS} FROM matrix"
INSTITUTION_AXIS_SQL = f"WITH {REPORT} SELECT idx, label FROM axis"
TOP_SENDERS_SQL = (f"WITH {REPORT} SELECT CAST(rank AS INT) AS rank, as_name, country_code, total, label "
                   "FROM top")
DROP_PINNED_SENDERS_SQL = (f"WITH {REPORT} SELECT CAST(rank AS INT) AS rank, as_name, country_code, "
                           "total, label FROM top WHERE label NOT IN (SELECT label FROM pins)")
SENDER_TOTALS_SQL = f"WITH {REPORT} SELECT as_name, country_code, total, n_as FROM totals"
NAMED_PAIR_TRAFFIC_SQL = (f"WITH {REPORT} SELECT ibyt AS bytes, sas AS src_as, das AS dst_as, "
                          "src_country, src_name, dst_country, dst_name FROM enriched")
RESEARCH_ONLY_PAIRS_SQL = (f"WITH {REPORT} SELECT ibyt AS bytes, sas AS src_as, das AS dst_as, "
                           "src_country, src_name, dst_country, dst_name FROM enriched "
                           "WHERE src_flag = 'Y' AND dst_flag = 'Y'")
COUNTRY_TOUCHING_PAIRS_SQL = (f"WITH {REPORT} SELECT ibyt AS bytes, sas AS src_as, das AS dst_as, "
                              "src_country, src_name, dst_country, dst_name FROM enriched "
                              "WHERE src_country IN ('AU', 'NZ') OR dst_country IN ('AU', 'NZ')")
BUCKET_TO_AXIS_SQL = (f"WITH {REPORT} SELECT p.sas, p.das, p.ibyt, p.src_label, p.dst_label, p.src, p.dst, "
                      "sa.idx AS src_idx, da.idx AS dst_idx FROM placed p "
                      "JOIN axis sa ON sa.label = p.src JOIN axis da ON da.label = p.dst")
MATRIX_CELL_SUMS_SQL = (f"WITH {REPORT} SELECT sa.idx AS src_idx, da.idx AS dst_idx, c.src, c.dst, c.bytes "
                        "FROM cells c JOIN axis sa ON sa.label = c.src JOIN axis da ON da.label = c.dst")
DENSE_MATRIX_CELLS_SQL = f"WITH {REPORT} SELECT {MATRIX_COLS} FROM dense"
NOISE_FLOOR_CELLS_SQL = TRAFFIC_MATRIX_SQL
RECEIVED_TRAFFIC_MATRIX_SQL = f"WITH {report_ctes(orientation='received')} SELECT {MATRIX_COLS} FROM matrix"
TWO_WAY_TRAFFIC_MATRIX_SQL = f"WITH {report_ctes(orientation='both')} SELECT {MATRIX_COLS} FROM matrix"
RESEARCH_PAIRS = "src_flag = 'Y' AND dst_flag = 'Y'"
HOME_PAIRS = "(src_country IN ('AU', 'NZ') OR dst_country IN ('AU', 'NZ'))"
EXAMPLE_RANGE = "flow_day BETWEEN DATE '2026-02-08' AND DATE '2026-02-14'"
RESEARCH_TRAFFIC_MATRIX_SQL = f"WITH {report_ctes(cell_filter=RESEARCH_PAIRS)} SELECT {MATRIX_COLS} FROM matrix"
HOME_COUNTRIES_MATRIX_SQL = f"WITH {report_ctes(cell_filter=HOME_PAIRS)} SELECT {MATRIX_COLS} FROM matrix"
DATE_RANGE_MATRIX_SQL = f"WITH {report_ctes(history_filter=EXAMPLE_RANGE)} SELECT {MATRIX_COLS} FROM matrix"
ROUTER_TRAFFIC_MATRICES_SQL = f"WITH {report_ctes(key='router')} SELECT g AS router, {MATRIX_COLS} FROM matrix"
EXPORTER_TRAFFIC_MATRICES_SQL = f"WITH {report_ctes(key='ra')} SELECT g AS ra, {MATRIX_COLS} FROM matrix"
DAILY_TRAFFIC_MATRICES_SQL = f"WITH {report_ctes(key='flow_day')} SELECT g AS flow_day, {MATRIX_COLS} FROM matrix"


def _tenths(x: str, unit: int) -> str:
    """Volume in tenths of ``unit``, halves rounded up, in integer arithmetic."""
    return f"(({x}) + {unit // 20}) // {unit // 10}"


def volume_text(x: str, unit: int, suffix: str) -> str:
    t = _tenths(x, unit)
    return f"CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR) || '{suffix}'"


TB = 10 ** 12
GB = 10 ** 9

MEASURE_CTES = f"""{REPORT},
totals_by_src AS (
  SELECT src_idx, src, CAST(sum(bytes) AS BIGINT) AS total FROM matrix GROUP BY src_idx, src
), two_way AS (
  SELECT a.src_idx AS i, a.dst_idx AS j, a.src AS li, a.dst AS lj, a.bytes AS bij, b.bytes AS bji
  FROM matrix a JOIN matrix b ON b.src_idx = a.dst_idx AND b.dst_idx = a.src_idx
  WHERE a.src_idx <= a.dst_idx AND NOT (a.bytes = 0 AND b.bytes = 0)
), chords AS (
  SELECT CASE WHEN bij >= bji THEN i ELSE j END AS src_idx,
         CASE WHEN bij >= bji THEN j ELSE i END AS dst_idx,
         CASE WHEN bij >= bji THEN li ELSE lj END AS src,
         CASE WHEN bij >= bji THEN lj ELSE li END AS dst,
         CASE WHEN bij >= bji THEN bij ELSE bji END AS src_bytes,
         CASE WHEN bij >= bji THEN bji ELSE bij END AS dst_bytes
  FROM two_way
)"""

MATRIX_ROWS_SQL = (f"WITH {REPORT} SELECT src_idx, src, list(bytes ORDER BY dst_idx) AS bytes "
                   "FROM matrix GROUP BY src_idx, src")
WRITE_MATRIX_JSON_SQL = f"""WITH {REPORT}
SELECT '[' || string_agg(row_text, ', ' ORDER BY src_idx) || ']' AS matrix_json
FROM (SELECT src_idx, '[' || string_agg(CAST(bytes AS VARCHAR), ', ' ORDER BY dst_idx) || ']' AS row_text
      FROM matrix GROUP BY src_idx) t"""
INSTITUTION_SOURCE_TOTALS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM totals_by_src"
FORMATTED_VOLUMES_SQL = f"""WITH {MEASURE_CTES}
SELECT src_idx, src, total, {volume_text('total', TB, 'TB')} AS tb_text,
       {volume_text('total', GB, 'GB')} AS gb_text
FROM totals_by_src"""
RECIPROCAL_PAIRS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM chords"
ORDERED_CHORDS_SQL = f"""WITH {MEASURE_CTES}
SELECT CAST(row_number() OVER (ORDER BY src_bytes + dst_bytes, src_idx, dst_idx) AS INT) AS pos, *
FROM chords"""
FOCUS_INSTITUTION_SQL = f"""WITH {MEASURE_CTES}
SELECT * FROM chords WHERE src = (SELECT label FROM axis WHERE idx = 0)
                        OR dst = (SELECT label FROM axis WHERE idx = 0)"""
RANKED_DESTINATIONS_SQL = f"""WITH {REPORT}
SELECT src_idx, dst_idx, src, dst, bytes,
       CAST(row_number() OVER (PARTITION BY src_idx ORDER BY bytes DESC, dst_idx) AS INT) AS rank
FROM matrix"""
TRAFFIC_CAPTIONS_SQL = f"""WITH {MEASURE_CTES}
SELECT 'group' AS kind, src_idx, src_idx AS dst_idx,
       src || ': ' || {volume_text('total', TB, 'TB')} || ' of source traffic' AS caption
FROM totals_by_src
UNION ALL
SELECT 'chord' AS kind, src_idx, dst_idx,
       substr(src, 4) || ' → ' || substr(dst, 4) || ': ' || {volume_text('src_bytes', TB, 'TB')}
       || chr(10) ||
       substr(dst, 4) || ' → ' || substr(src, 4) || ': ' || {volume_text('dst_bytes', TB, 'TB')} AS caption
FROM chords"""
SPLIT_AXIS_LABELS_SQL = (f"WITH {REPORT} SELECT idx, label, substr(label, 1, 2) AS country, "
                         "substr(label, 4) AS name FROM axis")
HOME_FIRST_KEYS_SQL = f"""WITH {REPORT}
SELECT idx, label,
       CASE WHEN substr(label, 1, 2) IN ('AU', 'NZ', 'au', 'nz') THEN 'aa:' ELSE 'bb:' END
       || substr(label, 1, 2) AS key
FROM axis"""
AXIS_COUNTRY_CLASSES_SQL = f"""WITH {REPORT}
SELECT a.idx, a.label, substr(a.label, 1, 2) AS country, coalesce(c.class_name, 'other') AS class_name
FROM axis a LEFT JOIN country_classes c ON c.country_code = substr(a.label, 1, 2)"""
MATRIX_TRAFFIC_ACCOUNT_SQL = f"""WITH {REPORT},
parts AS (
  SELECT CASE WHEN d.bytes < {defaults.MIN_CELL_BYTES} THEN 'noise_floor'
              WHEN '{CATCH}' IN (p.src, p.dst) THEN 'all_other' ELSE 'named' END AS part, p.ibyt
  FROM placed p JOIN dense d ON d.src = p.src AND d.dst = p.dst
  UNION ALL
  SELECT 'unregistered' AS part, ibyt FROM all_pairs
  WHERE sas IS NULL OR das IS NULL OR sas NOT IN (SELECT as_number FROM asn_data)
     OR das NOT IN (SELECT as_number FROM asn_data)
)
SELECT n.part, count(p.part) AS n_pairs, CAST(coalesce(sum(p.ibyt), 0) * 100 AS BIGINT) AS bytes
FROM (VALUES ('named'), ('all_other'), ('noise_floor'), ('unregistered')) n(part)
LEFT JOIN parts p ON p.part = n.part GROUP BY n.part"""
TRAFFIC_CHANGE_SQL = f"""WITH {REPORT},
named AS (
  SELECT h.ibyt, h.flow_day, s.label AS src_label, d.label AS dst_label
  FROM history h JOIN ends s ON s.as_number = h.sas JOIN ends d ON d.as_number = h.das
  WHERE h.flow_day BETWEEN DATE '2026-02-01' AND DATE '2026-02-24'
)
SELECT sa.idx AS src_idx, da.idx AS dst_idx, sa.label AS src, da.label AS dst,
       CAST(100 * coalesce(sum(ibyt) FILTER (flow_day <= DATE '2026-02-12'), 0) AS BIGINT) AS before_bytes,
       CAST(100 * coalesce(sum(ibyt) FILTER (flow_day > DATE '2026-02-12'), 0) AS BIGINT) AS after_bytes,
       after_bytes - before_bytes AS change
FROM named n
JOIN axis sa ON sa.label = CASE WHEN src_label IN (SELECT label FROM axis) THEN src_label ELSE '{CATCH}' END
JOIN axis da ON da.label = CASE WHEN dst_label IN (SELECT label FROM axis) THEN dst_label ELSE '{CATCH}' END
GROUP BY sa.idx, da.idx, sa.label, da.label"""
