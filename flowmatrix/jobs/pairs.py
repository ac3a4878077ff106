"""History jobs: reading aggregate files, the pair summary and its lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.jobs.common import dimension, history, pairs, tables
from flowmatrix.jobs.report_sql import DIMENSION_CTES, HISTORY_CTES
from flowmatrix.operators import pairs as pr
from flowmatrix.operators.captures import capture_catalog, stale_files
from flowmatrix.operators.ordering import global_positions
from flowmatrix.schemas import PAIR_COLUMNS
from flowmatrix.sources.aggregates import read_daily_aggregates as read_rows
from flowmatrix.sources.aggregates import with_file_router_day


def pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time counters per (sas, das) over every aggregate file once (lazy)."""
    return pairs(tables(spark, tables_dir)).select(*PAIR_COLUMNS)


def read_daily_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aggregate row with router and day recovered from its file name."""
    return read_rows(tables(spark, tables_dir).flow_aggregates)


def unloaded_aggregate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate files whose exact path text the load ledger does not list."""
    t = tables(spark, tables_dir)
    return pr.unloaded_files(t.flow_aggregates, t.load_ledger)


def stale_aggregate_files(spark: SparkSession, tables_dir: str,
                          root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Loaded aggregate files that need a rebuild, since their captures changed after the load."""
    t = tables(spark, tables_dir)
    loads = t.load_ledger.groupBy("filename").agg(F.max(F.col("date").try_cast("date")).alias("loaded_on"))
    present = t.flow_aggregates.select(F.col("source_file").alias("filename")).distinct()
    loaded = with_file_router_day(present.join(loads, "filename"), "filename")
    return stale_files(loaded, capture_catalog(t.capture_archive, root, any_file=True)).select(
        "filename", "router", "flow_day", "loaded_on", "n_changed", "last_modified")


def ordered_pairs(spark: SparkSession, tables_dir: str, by: str = "bytes") -> DataFrame:
    """The pair summary with a stable 1-based position.

    ``by="bytes"``: heaviest first, ties by sas then das; ``by="key"``: by sas
    then das. Null AS numbers and null bytes sort last.
    """
    summary = pair_summary(spark, tables_dir)
    keys = [F.col("sas").asc_nulls_last(), F.col("das").asc_nulls_last()]
    if by == "bytes":
        order = [F.col("ibyt").desc_nulls_last(), *keys]
    elif by == "key":
        order = keys
    else:
        raise ValueError("by must be 'bytes' or 'key'")
    return global_positions(summary, order).select("pos", *PAIR_COLUMNS)


def pair_bytes_lookup(spark: SparkSession, tables_dir: str,
                      src_as: int = 4200000015, dst_as: int = 4200000001) -> DataFrame:
    """Unscaled bytes from one AS to another over the history (0 when none)."""
    return pr.pair_bytes(pair_summary(spark, tables_dir), src_as, dst_as)


def scaled_pair_bytes(spark: SparkSession, tables_dir: str,
                      rate: int = defaults.SAMPLING_RATE) -> DataFrame:
    """Pair summary with sampling undone once: bytes = ibyt × rate."""
    return pr.scaled_pairs(pair_summary(spark, tables_dir), rate)


def exclude_source_asns(spark: SparkSession, tables_dir: str,
                        asns: Iterable[int] = (4200000015,)) -> DataFrame:
    """Pair summary without traffic sent by the listed AS numbers."""
    return pr.exclude_senders(pair_summary(spark, tables_dir), asns)


def unregistered_as_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AS numbers carrying traffic with no registry row: bytes the matrix drops."""
    t = tables(spark, tables_dir)
    return pr.unregistered_traffic(pairs(t), dimension(t))


def approx_top_senders(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Senders of at least ``share`` of all history bytes, with an estimate of their bytes, in bounded memory."""
    return pr.sender_heavy_hitters(history(tables(spark, tables_dir)), share)


_H = f"WITH {DIMENSION_CTES}, {HISTORY_CTES}"
PAIR_SUMMARY_SQL = f"{_H} SELECT * FROM all_pairs"
READ_DAILY_AGGREGATES_SQL = (f"{_H} SELECT * FROM (SELECT *, nullif(regexp_extract(source_file, "
                             r"'aggregated_netflow\.(.+)\.([0-9]{8})\.csv$', 1), '') AS router, "
                             r"CAST(try_strptime(regexp_extract(source_file, "
                             r"'aggregated_netflow\.(.+)\.([0-9]{8})\.csv$', 2), '%Y%m%d') AS DATE) "
                             "AS flow_day FROM flow_aggregates) t")
UNLOADED_AGGREGATE_FILES_SQL = ("SELECT DISTINCT source_file AS filename FROM flow_aggregates "
                                "WHERE source_file NOT IN (SELECT filename FROM load_ledger)")
ORDERED_PAIRS_SQL = (f"{_H} SELECT row_number() OVER (ORDER BY ibyt DESC NULLS LAST, sas ASC NULLS LAST, "
                     "das ASC NULLS LAST) AS pos, * FROM all_pairs")
ORDERED_PAIRS_BY_KEY_SQL = (f"{_H} SELECT row_number() OVER (ORDER BY sas ASC NULLS LAST, "
                            "das ASC NULLS LAST) AS pos, * FROM all_pairs")
PAIR_BYTES_LOOKUP_SQL = (f"{_H} SELECT CAST(4200000015 AS BIGINT) AS src_as, CAST(4200000001 AS BIGINT) "
                         "AS dst_as, CAST(coalesce(sum(ibyt), 0) AS BIGINT) AS bytes FROM all_pairs "
                         "WHERE sas = 4200000015 AND das = 4200000001")
SCALED_PAIR_BYTES_SQL = f"{_H} SELECT sas, das, ibyt, ibyt * 100 AS bytes FROM all_pairs"
EXCLUDE_SOURCE_ASNS_SQL = f"{_H} SELECT * FROM all_pairs WHERE sas IS NOT NULL AND sas <> 4200000015"
UNREGISTERED_AS_TRAFFIC_SQL = f"""{_H},
as_ends AS (
  SELECT sas AS as_number, ibyt AS sent, CASE WHEN das = sas THEN ibyt END AS received
  FROM all_pairs WHERE sas IS NOT NULL
  UNION ALL
  SELECT das AS as_number, NULL AS sent, ibyt AS received
  FROM all_pairs WHERE das IS NOT NULL AND sas IS DISTINCT FROM das
)
SELECT as_number, CAST(coalesce(sum(sent), 0) AS BIGINT) AS sent,
       CAST(coalesce(sum(received), 0) AS BIGINT) AS received, count(*) AS n_pairs
FROM as_ends WHERE as_number NOT IN (SELECT as_number FROM asn_data) GROUP BY as_number"""
APPROX_TOP_SENDERS_SQL = f"""{_H}
SELECT sas, CAST(sum(ibyt) AS BIGINT) AS est_bytes FROM all_pairs WHERE sas IS NOT NULL GROUP BY sas
HAVING sum(ibyt) >= 0.01 * (SELECT sum(ibyt) FROM all_pairs)"""
STALE_AGGREGATE_FILES_SQL = r"""WITH loaded AS (
  SELECT filename, max(CAST(date AS DATE)) AS loaded_on,
         regexp_extract(filename, 'aggregated_netflow\.(.+)\.([0-9]{8})\.csv$', 1) AS router,
         regexp_extract(filename, 'aggregated_netflow\.(.+)\.([0-9]{8})\.csv$', 2) AS day
  FROM load_ledger WHERE filename IN (SELECT source_file FROM flow_aggregates) GROUP BY filename
), folders AS (
  SELECT router, '/srv/netflow/' || router || CASE WHEN EXISTS (
    SELECT 1 FROM capture_archive c WHERE starts_with(c.path, '/srv/netflow/' || router || '/ipv4/'))
    THEN '/ipv4/' ELSE '/' END AS folder
  FROM (SELECT DISTINCT router FROM loaded)
)
SELECT filename, router, CAST(strptime(day, '%Y%m%d') AS DATE) AS flow_day, loaded_on,
       count(*) AS n_changed, max(modified_at) AS last_modified
FROM loaded JOIN folders USING (router) JOIN capture_archive c
  ON starts_with(c.path, folder || 'nfcapd.' || day)
 AND regexp_matches(substr(c.path, length(folder) + 1), '^nfcapd\.[0-9]{12}(\.[^/]+)?$')
WHERE CAST(modified_at AS DATE) > loaded_on
GROUP BY ALL"""
