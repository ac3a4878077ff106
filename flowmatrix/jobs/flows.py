"""Raw flow jobs: selection, daily merging, the top-n cut, capture readiness, dirt."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.jobs.common import tables
from flowmatrix.operators import captures as cap
from flowmatrix.operators import flows as fl
from flowmatrix.operators.frequent import frequent_items
from flowmatrix.operators.pairs import history_days
from flowmatrix.schemas import CAPTURE_COLUMNS
from flowmatrix.session import cut_lineage, small_side

FLOW_COLUMNS = (*CAPTURE_COLUMNS, "router", "flow_day", "capture_path")
RANKED = ("flow_day", "router", "sas", "das", "ra", "ts", "te", "ipkt", "ibyt", "opkt", "obyt", "rank")

# Example predicate of the filter job: HTTPS and HTTP over TCP.
EXAMPLE_FILTER = "pr = 'TCP' AND dp IN (443, 80)"


def filtered_flows(spark: SparkSession, tables_dir: str,
                   condition: str | None = EXAMPLE_FILTER) -> DataFrame:
    """Flow records for which a user predicate holds (None keeps every row)."""
    flows = tables(spark, tables_dir).flow_records
    return fl.filter_flows(flows, condition).select(*FLOW_COLUMNS)


def select_router_days(spark: SparkSession, tables_dir: str,
                       routers: Iterable[str] | None = None,
                       first_day: dt.date | str = "2026-02-27",
                       last_day: dt.date | str = "2026-03-02") -> DataFrame:
    """Flow records of the listed routers (default all) whose file day is in range."""
    flows = tables(spark, tables_dir).flow_records
    return fl.select_router_days(flows, routers, first_day, last_day).select(*FLOW_COLUMNS)


def daily_pair_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flow record merged per router, day, AS pair and exporter, without a cut."""
    flows = tables(spark, tables_dir).flow_records
    return fl.merge_daily(flows, count_records=True).select(
        "flow_day", "router", "sas", "das", "ra", "ts", "te",
        "ipkt", "ibyt", "opkt", "obyt", "n_records")


def top_daily_pairs(spark: SparkSession, tables_dir: str,
                    n: int = defaults.DAILY_TOP_N) -> DataFrame:
    """The n heaviest merged rows of each router-day, ranked (null AS numbers rank last)."""
    flows = tables(spark, tables_dir).flow_records
    ranked = fl.top_per_day(fl.merge_daily(flows), n)
    return ranked.select(*RANKED[:-1], F.col("rank").cast("int").alias("rank"))


def approx_top_daily_pairs(spark: SparkSession, tables_dir: str,
                           n: int = defaults.DAILY_TOP_N) -> DataFrame:
    """Each router-day's n heaviest (sas, das, ra) with an estimate of their bytes, in bounded memory.

    An estimate is never too low, and too high by at most one part in 4,096 of
    the router-day's bytes. Router-days with fewer triples are exact.
    """
    found = frequent_items(tables(spark, tables_dir).flow_records, ["flow_day", "router"], ["sas", "das", "ra"], "ibyt")
    top = fl.top_per_day(found.withColumnRenamed("at_most", "est_ibyt"), n, by="est_ibyt")
    return top.select("flow_day", "router", "sas", "das", "ra", "est_ibyt", F.col("rank").cast("int").alias("rank"))


def cut_traffic_share(spark: SparkSession, tables_dir: str, n: int = defaults.DAILY_TOP_N,
                      root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Share of each ready router-day's bytes that the daily top-n cut discards.

    Uses the rows the daily aggregation would use (the router's folder, ready
    router-days, known AS numbers) whether or not the day is loaded yet, so
    readers can see how far the report's totals are lower bounds.
    """
    t = tables(spark, tables_dir)
    ready = cap.ready_days(cap.capture_catalog(t.capture_files, root, any_file=True))
    rows = fl.in_used_folder(t.flow_records.join(small_side(cut_lineage(ready)), ["router", "flow_day"], "left_semi"),
                             t.capture_files, root)
    rows = rows.where(F.col("sas").isNotNull() & F.col("das").isNotNull())
    return fl.cut_share(fl.merge_daily(rows), n)


def unready_router_day_traffic(spark: SparkSession, tables_dir: str,
                               root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Raw rows and bytes sitting in router-days without their first capture file."""
    t = tables(spark, tables_dir)
    ready = cap.ready_days(cap.capture_catalog(t.capture_files, root, any_file=True))
    return fl.unready_traffic(t.flow_records, ready, t.capture_files, root)


def capture_catalog(spark: SparkSession, tables_dir: str,
                    root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Capture files of the folder each router uses, with router, day and slot."""
    return cap.capture_catalog(tables(spark, tables_dir).capture_files, root)


def capture_gaps(spark: SparkSession, tables_dir: str, root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Stretches of missing five-minute captures of each router-day."""
    return cap.capture_gaps(capture_catalog(spark, tables_dir, root))


def ready_router_days(spark: SparkSession, tables_dir: str,
                      first_day: dt.date | str = "2026-02-25",
                      last_day: dt.date | str = "2026-03-05",
                      root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Each catalogued router for each requested day, ready when its 0000 file exists."""
    catalog = capture_catalog(spark, tables_dir, root)
    requested = cap.requested_days(catalog, first_day, last_day)
    return cap.readiness(requested, catalog)


def pending_router_days(spark: SparkSession, tables_dir: str,
                        first_day: dt.date | str = "2026-02-25",
                        last_day: dt.date | str = "2026-03-05") -> DataFrame:
    """Ready router-days that the history has not aggregated yet."""
    ready = ready_router_days(spark, tables_dir, first_day, last_day)
    return cap.pending_days(ready, history_days(tables(spark, tables_dir).flow_aggregates))


def month_router_days(spark: SparkSession, tables_dir: str, month: str = "202602",
                      routers: Iterable[str] | None = None) -> DataFrame:
    """Every router (default those of the flow records) for each real day of a month."""
    flows = tables(spark, tables_dir).flow_records
    return cap.month_days(cap.routers_of(flows, routers), month)


def flow_quality_report(spark: SparkSession, tables_dir: str,
                        root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Counts of repeated, unknown-AS, late and misplaced flow rows per router-day."""
    t = tables(spark, tables_dir)
    return fl.quality_report(t.flow_records, t.capture_files, root)


_CAPTURE_RE = r"^/srv/netflow/([^/]+)/(ipv4/)?nfcapd\.([0-9]{8})([0-9]{4})(\.[^/]+)?$"

CAPTURE_GAPS_SQL = """WITH files AS (
  SELECT regexp_extract(path, '^/srv/netflow/([^/]+)/', 1) AS router, path LIKE '/srv/netflow/%/ipv4/%' AS in_ipv4,
         CAST(try_strptime(regexp_extract(path, 'nfcapd\\.([0-9]{12})', 1), '%Y%m%d%H%M') AS TIMESTAMP) AS start
  FROM capture_files WHERE regexp_matches(path, '^/srv/netflow/[^/]+/(ipv4/)?nfcapd\\.[0-9]{12}(\\.[^/]+)?$')
), used AS (
  SELECT f.* FROM files f JOIN (SELECT router, bool_or(in_ipv4) AS v4 FROM files GROUP BY router) r USING (router)
  WHERE f.in_ipv4 = r.v4 AND start IS NOT NULL
), slots AS (
  SELECT router, unnest(generate_series(CAST(CAST(min(start) AS DATE) AS TIMESTAMP),
                                        (SELECT CAST(CAST(max(start) AS DATE) AS TIMESTAMP) FROM used) + INTERVAL 1435 MINUTE,
                                        INTERVAL 5 MINUTE)) AS start
  FROM used GROUP BY router
), missing AS (
  SELECT router, start, CAST(start AS DATE) AS flow_day,
         start - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY router, CAST(start AS DATE) ORDER BY start) AS run
  FROM slots ANTI JOIN used USING (router, start)
)
SELECT router, flow_day, strftime(min(start), '%H%M') AS first_slot, strftime(max(start), '%H%M') AS last_slot,
       CAST(count(*) AS INT) AS n_missing
FROM missing GROUP BY router, flow_day, run"""

_FINISHED_FOLDERS = """SELECT router, CASE WHEN bool_or(in_ipv4) THEN '/srv/netflow/' || router || '/ipv4'
                      ELSE '/srv/netflow/' || router END AS folder
  FROM parsed WHERE flow_day IS NOT NULL GROUP BY router"""
_ANY_FILE_FOLDERS = r"""SELECT regexp_extract(path, '^/srv/netflow/([^/]+)/', 1) AS router,
         '/srv/netflow/' || regexp_extract(path, '^/srv/netflow/([^/]+)/', 1)
           || CASE WHEN bool_or(regexp_matches(path, '^/srv/netflow/[^/]+/ipv4/[^/]+$')) THEN '/ipv4' ELSE '' END
           AS folder
  FROM capture_files WHERE regexp_matches(path, '^/srv/netflow/[^/]+/(ipv4/)?[^/]+$')
  GROUP BY regexp_extract(path, '^/srv/netflow/([^/]+)/', 1)"""


def catalog_ctes(folders: str = _FINISHED_FOLDERS) -> str:
    """Capture files by router, day and slot; ``folders`` states which folder each router uses."""
    return f"""
parsed AS (
  SELECT path, size_bytes, modified_at,
         regexp_extract(path, '{_CAPTURE_RE}', 1) AS router,
         regexp_extract(path, '{_CAPTURE_RE}', 2) <> '' AS in_ipv4,
         CAST(try_strptime(regexp_extract(path, '{_CAPTURE_RE}', 3), '%Y%m%d') AS DATE) AS flow_day,
         regexp_extract(path, '{_CAPTURE_RE}', 4) AS slot
  FROM capture_files WHERE regexp_matches(path, '{_CAPTURE_RE}')
), folders AS (
  {folders}
), catalog AS (
  SELECT p.path, p.router, p.flow_day, p.slot, p.size_bytes, p.modified_at
  FROM parsed p JOIN folders f ON f.router = p.router
  WHERE p.flow_day IS NOT NULL AND regexp_extract(p.path, '^(.*)/[^/]*$', 1) = f.folder
)"""


CATALOG_CTES = catalog_ctes()
AGGREGATION_CATALOG_CTES = catalog_ctes(_ANY_FILE_FOLDERS)

CAPTURE_CATALOG_SQL = f"WITH {CATALOG_CTES} SELECT * FROM catalog"
READY_ROUTER_DAYS_SQL = f"""WITH {CATALOG_CTES},
requested AS (
  SELECT r.router, CAST(d.day AS DATE) AS flow_day
  FROM (SELECT DISTINCT router FROM catalog) r,
       generate_series(DATE '2026-02-25', DATE '2026-03-05', INTERVAL 1 DAY) AS d(day)
)
SELECT q.router, q.flow_day,
       EXISTS (SELECT 1 FROM catalog c WHERE c.router = q.router AND c.flow_day = q.flow_day
               AND c.slot = '0000') AS ready
FROM requested q"""
PENDING_ROUTER_DAYS_SQL = f"""WITH {CATALOG_CTES},
ready AS (
  SELECT DISTINCT router, flow_day FROM catalog
  WHERE slot = '0000' AND flow_day BETWEEN DATE '2026-02-25' AND DATE '2026-03-05'
), loaded AS (
  SELECT DISTINCT regexp_extract(source_file, 'aggregated_netflow\\.(.+)\\.([0-9]{{8}})\\.csv$', 1) AS router,
         CAST(try_strptime(regexp_extract(source_file, 'aggregated_netflow\\.(.+)\\.([0-9]{{8}})\\.csv$', 2),
                           '%Y%m%d') AS DATE) AS flow_day
  FROM flow_aggregates
)
SELECT router, flow_day FROM ready EXCEPT SELECT router, flow_day FROM loaded"""

_MERGE = """SELECT flow_day, router, sas, das, ra, min(ts) AS ts, max(te) AS te,
       CAST(sum(ipkt) AS BIGINT) AS ipkt, CAST(sum(ibyt) AS BIGINT) AS ibyt,
       CAST(sum(opkt) AS BIGINT) AS opkt, CAST(sum(obyt) AS BIGINT) AS obyt"""
DAILY_PAIR_AGGREGATES_SQL = f"""{_MERGE}, count(*) AS n_records
FROM flow_records GROUP BY flow_day, router, sas, das, ra"""
TOP_DAILY_PAIRS_SQL = f"""SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY flow_day, router
      ORDER BY ibyt DESC NULLS LAST, sas ASC NULLS LAST, das ASC NULLS LAST, ra ASC NULLS LAST) AS INT) AS rank
  FROM ({_MERGE} FROM flow_records GROUP BY flow_day, router, sas, das, ra) m) t
WHERE rank <= 1000"""
APPROX_TOP_DAILY_PAIRS_SQL = (f"SELECT flow_day, router, sas, das, ra, ibyt AS est_ibyt, rank "
                              f"FROM ({TOP_DAILY_PAIRS_SQL}) t")
CUT_TRAFFIC_SHARE_SQL = f"""WITH {AGGREGATION_CATALOG_CTES},
ready AS (SELECT DISTINCT router, flow_day FROM catalog WHERE slot = '0000'),
merged AS (
  SELECT f.flow_day, f.router, f.sas, f.das, f.ra, sum(f.ibyt) AS ibyt
  FROM flow_records f JOIN folders fo ON fo.router = f.router
  WHERE regexp_extract(f.capture_path, '^(.*)/[^/]*$', 1) = fo.folder
    AND EXISTS (SELECT 1 FROM ready r WHERE r.router = f.router AND r.flow_day = f.flow_day)
    AND f.sas IS NOT NULL AND f.das IS NOT NULL
  GROUP BY f.flow_day, f.router, f.sas, f.das, f.ra
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flow_day, router ORDER BY ibyt DESC, sas, das, ra) AS rank
  FROM merged
)
SELECT flow_day, router, count(*) AS n_groups, count(*) FILTER (WHERE rank <= 1000) AS n_kept,
       CAST(sum(ibyt) AS BIGINT) AS total_ibyt,
       CAST(coalesce(sum(ibyt) FILTER (WHERE rank <= 1000), 0) AS BIGINT) AS kept_ibyt,
       CAST(sum(ibyt) - coalesce(sum(ibyt) FILTER (WHERE rank <= 1000), 0) AS BIGINT) AS cut_ibyt,
       CASE WHEN sum(ibyt) > 0
            THEN (sum(ibyt) - coalesce(sum(ibyt) FILTER (WHERE rank <= 1000), 0)) / sum(ibyt) END
         AS cut_share
FROM ranked GROUP BY flow_day, router"""
UNREADY_ROUTER_DAY_TRAFFIC_SQL = f"""WITH {AGGREGATION_CATALOG_CTES},
ready AS (SELECT DISTINCT router, flow_day FROM catalog WHERE slot = '0000')
SELECT f.flow_day, f.router, count(*) AS n_rows,
       count(*) FILTER (WHERE regexp_extract(f.capture_path, '^(.*)/[^/]*$', 1)
                              = coalesce(fo.folder, '/srv/netflow/' || f.router)) AS n_used_folder,
       CAST(sum(f.ibyt) AS BIGINT) AS total_ibyt
FROM flow_records f LEFT JOIN folders fo ON fo.router = f.router
WHERE NOT EXISTS (SELECT 1 FROM ready r WHERE r.router = f.router AND r.flow_day = f.flow_day)
GROUP BY f.flow_day, f.router"""
FILTERED_FLOWS_SQL = "SELECT * FROM flow_records WHERE pr = 'TCP' AND dp IN (443, 80)"
SELECT_ROUTER_DAYS_SQL = ("SELECT * FROM flow_records "
                          "WHERE flow_day BETWEEN DATE '2026-02-27' AND DATE '2026-03-02'")
MONTH_ROUTER_DAYS_SQL = """SELECT r.router, CAST(d.day AS DATE) AS flow_day
FROM (SELECT DISTINCT router FROM flow_records) r,
     generate_series(DATE '2026-02-01', DATE '2026-02-28', INTERVAL 1 DAY) AS d(day)"""
FLOW_QUALITY_REPORT_SQL = f"""WITH {CATALOG_CTES},
flagged AS (
  SELECT f.*,
         coalesce(fo.folder, '/srv/netflow/' || f.router) AS used_folder
  FROM flow_records f LEFT JOIN folders fo ON fo.router = f.router
), distinct_rows AS (
  SELECT flow_day, router, count(*) AS n FROM (SELECT DISTINCT * FROM flow_records) t GROUP BY flow_day, router
)
SELECT f.flow_day, f.router, count(*) AS n_rows,
       count(*) - any_value(d.n) AS n_repeat,
       count(*) FILTER (WHERE sas IS NULL OR das IS NULL) AS n_null_as,
       count(*) FILTER (WHERE sas = 0 OR das = 0) AS n_zero_as,
       count(*) FILTER (WHERE te < ts) AS n_te_before_ts,
       count(*) FILTER (WHERE te < strptime(regexp_extract(capture_path, '{_CAPTURE_RE}', 3)
                                            || regexp_extract(capture_path, '{_CAPTURE_RE}', 4)
                                            || '+0000', '%Y%m%d%H%M%z')) AS n_late,
       count(*) FILTER (WHERE regexp_extract(capture_path, '^(.*)/[^/]*$', 1) <> used_folder) AS n_other_folder
FROM flagged f JOIN distinct_rows d ON d.flow_day = f.flow_day AND d.router = f.router
GROUP BY f.flow_day, f.router"""
