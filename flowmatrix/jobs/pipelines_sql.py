"""Reference SQL (DuckDB dialect) stating what each pipeline job returns."""

from __future__ import annotations

from flowmatrix.jobs.flows import AGGREGATION_CATALOG_CTES
from flowmatrix.jobs.report_sql import (
    DIMENSION_CTES,
    HISTORY_CTES,
    MATRIX_COLS,
    TRAFFIC_MATRIX_SQL,
    report_ctes,
)
from flowmatrix.jobs.registry import ASN_DIMENSION_SQL
from flowmatrix.jobs.pairs import PAIR_SUMMARY_SQL

_DAILY = "flow_day, router, sas, das, ra, ts, te, ipkt, ibyt, opkt, obyt"


LOADED_DAYS = "SELECT DISTINCT router, flow_day FROM history WHERE router IS NOT NULL"
NO_DAYS = "SELECT CAST(NULL AS VARCHAR) AS router, CAST(NULL AS DATE) AS flow_day WHERE FALSE"


def daily_ctes(day_filter: str = "TRUE", loaded: str = LOADED_DAYS) -> str:
    """New daily aggregates from raw flows: ready, not yet loaded, known AS numbers, top 1000."""
    return f"""{AGGREGATION_CATALOG_CTES},
ready AS (SELECT DISTINCT router, flow_day FROM catalog WHERE slot = '0000'),
loaded AS ({loaded}),
used_flows AS (
  SELECT f.* FROM flow_records f JOIN folders fo ON fo.router = f.router
  WHERE regexp_extract(f.capture_path, '^(.*)/[^/]*$', 1) = fo.folder
    AND EXISTS (SELECT 1 FROM ready r WHERE r.router = f.router AND r.flow_day = f.flow_day)
    AND NOT EXISTS (SELECT 1 FROM loaded l WHERE l.router = f.router AND l.flow_day = f.flow_day)
    AND f.sas IS NOT NULL AND f.das IS NOT NULL AND {day_filter}
), merged AS (
  SELECT flow_day, router, sas, das, ra, min(ts) AS ts, max(te) AS te,
         CAST(sum(ipkt) AS BIGINT) AS ipkt, CAST(sum(ibyt) AS BIGINT) AS ibyt,
         CAST(sum(opkt) AS BIGINT) AS opkt, CAST(sum(obyt) AS BIGINT) AS obyt
  FROM used_flows GROUP BY flow_day, router, sas, das, ra
), ranked AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY flow_day, router
        ORDER BY ibyt DESC, sas, das, ra) AS INT) AS rank FROM merged) t
  WHERE rank <= 1000
)"""


def _with_new_days(day_filter: str) -> str:
    return report_ctes(
        extra_ctes=daily_ctes(day_filter),
        history_source=("(SELECT sas, das, ibyt, router, flow_day, ra FROM history "
                        "UNION ALL SELECT sas, das, ibyt, router, flow_day, ra FROM ranked)"))


BUILD_ASN_DIMENSION_SQL = ASN_DIMENSION_SQL
WRITE_PAIR_SUMMARY_SNAPSHOT_SQL = PAIR_SUMMARY_SQL
LOAD_DAILY_AGGREGATES_SQL = PAIR_SUMMARY_SQL
PUBLISH_TRAFFIC_MATRIX_SQL = TRAFFIC_MATRIX_SQL
APPEND_DAILY_HISTORY_SQL = f"WITH {DIMENSION_CTES}, {HISTORY_CTES} SELECT {_DAILY} FROM history"
RECORD_LOADS_SQL = """SELECT filename, date, checksum FROM load_ledger
UNION ALL
SELECT DISTINCT source_file AS filename, '2026-03-05' AS date, CAST(NULL AS VARCHAR) AS checksum
FROM flow_aggregates WHERE source_file NOT IN (SELECT filename FROM load_ledger)"""
AGGREGATE_ROUTER_DAYS_SQL = (f"WITH {DIMENSION_CTES}, {HISTORY_CTES}, {daily_ctes()} "
                             f"SELECT {_DAILY}, rank FROM ranked")
WRITE_DAILY_AGGREGATE_FILES_SQL = (f"WITH {DIMENSION_CTES}, {HISTORY_CTES}, {daily_ctes()} "
                                   f"SELECT {_DAILY} FROM ranked")
WRITE_AXIS_CSV_SQL = f"""WITH {report_ctes()}
SELECT 0 AS line_no, 'name' AS line
UNION ALL
SELECT idx + 1 AS line_no,
       CASE WHEN regexp_matches(label, '[",\\r\\n]') THEN '"' || replace(label, '"', '""') || '"'
            ELSE label END AS line
FROM axis"""
EXAMPLE_DAY = "f.flow_day = DATE '2026-02-28'"
EXAMPLE_MONTH = "f.flow_day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"
RUN_ROUTER_DAY_SQL = f"WITH {_with_new_days(EXAMPLE_DAY)} SELECT {MATRIX_COLS} FROM matrix"
RUN_MONTH_SQL = f"WITH {_with_new_days(EXAMPLE_MONTH)} SELECT {MATRIX_COLS} FROM matrix"
CATCH_UP_STORE_SQL = f"""WITH {DIMENSION_CTES}, {HISTORY_CTES}, {daily_ctes()}
SELECT router, flow_day, run, count(*) AS n_rows, CAST(sum(ibyt) AS BIGINT) AS ibyt FROM (
  SELECT router, flow_day, 0 AS run, ibyt FROM history
  UNION ALL
  SELECT router, flow_day, CASE WHEN flow_day <= DATE '2026-02-28' THEN 1 ELSE 2 END AS run, ibyt FROM ranked
) GROUP BY router, flow_day, run"""

ROWS_LEFT_OUT_SQL = f"""WITH {AGGREGATION_CATALOG_CTES},
ready AS (SELECT DISTINCT router, flow_day FROM catalog WHERE slot = '0000')
SELECT f.flow_day, f.router, count(*) AS rows_left_out
FROM flow_records f JOIN folders fo ON fo.router = f.router
WHERE regexp_extract(f.capture_path, '^(.*)/[^/]*$', 1) = fo.folder
  AND EXISTS (SELECT 1 FROM ready r WHERE r.router = f.router AND r.flow_day = f.flow_day)
  AND (f.sas IS NULL OR f.das IS NULL)
GROUP BY f.flow_day, f.router"""
