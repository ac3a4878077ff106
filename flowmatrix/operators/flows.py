"""Raw flow operators: selection, the daily merge per AS pair and exporter, the cut.

The daily merge is the one stage that reads raw flows. It is a hash
aggregate with a map-side partial step, so a hot AS pair (one sender may
carry a third of all rows) is reduced inside each task before the shuffle.
The top-n cut per router-day is a ranking window limited to n rows, which
Spark runs as a partial per-task limit before the shuffle (WindowGroupLimit),
so a busy router-day never sends more than n rows per task across the network.
The cut runs in two steps, over parts of a router-day and then over what is
left of them, so the last task ranks at most n rows from each part.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.operators.captures import folder_of, router_folders, slot_start
from flowmatrix.schemas import COUNTERS
from flowmatrix.session import bounded_side, cut_lineage, small_side

DAY_KEYS = ("flow_day", "router")
GROUP_KEYS = ("flow_day", "router", "sas", "das", "ra")
# A router-day is first cut in so many parts, each in a task of its own.
CUT_PARTS = 32


def filter_flows(flows: DataFrame, condition: Column | str | None = None) -> DataFrame:
    """Keep rows where ``condition`` is true; rows where it is null are dropped.

    The default keeps every row. A SQL string or Column is accepted, and a
    predicate on scan columns is pushed into the Parquet reader.
    """
    if condition is None:
        return flows
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return flows.where(cond)


def select_router_days(flows: DataFrame, routers: Iterable[str] | None,
                       first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Rows of the listed routers whose capture-file day lies in an inclusive range.

    The day is ``flow_day`` (the file's day), never taken from ts or te.
    With the table partitioned by day and router this prunes whole folders.
    """
    cond = F.col("flow_day").between(F.lit(str(first_day)).cast("date"),
                                     F.lit(str(last_day)).cast("date"))
    if routers is not None:
        cond = cond & F.col("router").isin(list(routers))
    return flows.where(cond)


def in_used_folder(flows: DataFrame, listing: DataFrame,
                   root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Rows whose capture file lies directly in the folder the aggregation reads for its router."""
    folders = bounded_side(router_folders(listing, root, any_file=True))
    return flows.join(folders, (flows.router == folders.router)
                      & (folder_of(flows.capture_path) == folders.folder), "left_semi")


def merge_daily(flows: DataFrame, count_records: bool = False) -> DataFrame:
    """Merge flows per (flow_day, router, sas, das, ra).

    Counters are summed (repeated rows count each time), ts is the earliest
    first-seen and te the latest last-seen. A null AS number is a group value
    of its own.
    """
    aggs = [F.min("ts").alias("ts"), F.max("te").alias("te")]
    aggs += [F.sum(c).alias(c) for c in COUNTERS]
    if count_records:
        aggs.append(F.count(F.lit(1)).alias("n_records"))
    return flows.groupBy(*GROUP_KEYS).agg(*aggs)


def top_per_day(daily: DataFrame, n: int | None = defaults.DAILY_TOP_N,
                by: str = "ibyt", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep the ``n`` heaviest rows of each router-day, with a 1-based ``rank``.

    Ordered by ``by`` descending, ties by sas, das, ra ascending with null AS
    numbers last. ``n=None`` keeps every row (ranked). ``extra_keys`` split a
    router-day into separately ranked parts.
    """
    heaviest = [F.col(by).desc_nulls_last(), F.col("sas").asc_nulls_last(),
                F.col("das").asc_nulls_last(), F.col("ra").asc_nulls_last()]

    def place(*keys: Column | str) -> Column:
        return F.row_number().over(Window.partitionBy(*DAY_KEYS, *extra_keys, *keys).orderBy(*heaviest))

    if n is None:
        return daily.withColumn("rank", place())
    part = F.pmod(F.xxhash64("sas", "das", "ra"), F.lit(CUT_PARTS))
    leading = daily.withColumn("_part", part).withColumn("_place", place("_part")).where(F.col("_place") <= n)
    return leading.drop("_part", "_place").withColumn("rank", place()).where(F.col("rank") <= n)


def cut_share(daily: DataFrame, n: int = defaults.DAILY_TOP_N) -> DataFrame:
    """Per router-day: merged groups and bytes before and after the top-``n`` cut.

    The totals are a plain partial aggregate and the kept side goes through
    the pre-limited top-n window, so no task ever holds a whole router-day.
    """
    totals = daily.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("n_groups"),
                                          F.sum("ibyt").alias("total_ibyt"))
    kept = top_per_day(daily, n).groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("n_kept"),
                                                        F.sum("ibyt").alias("kept_ibyt"))
    both = totals.join(kept, list(DAY_KEYS), "left")
    cut = F.col("total_ibyt") - F.coalesce(F.col("kept_ibyt"), F.lit(0))
    return both.select(
        "flow_day", "router", "n_groups", F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
        "total_ibyt", F.coalesce("kept_ibyt", F.lit(0)).alias("kept_ibyt"), cut.alias("cut_ibyt"),
        F.when(F.col("total_ibyt") > 0, cut / F.col("total_ibyt")).alias("cut_share"))


def unready_traffic(flows: DataFrame, ready: DataFrame, listing: DataFrame,
                    root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Raw rows and bytes of router-days that lack their first capture file.

    The daily aggregation never loads these router-days; ``n_used_folder``
    counts the rows that would have counted had the day been ready.
    """
    folders = bounded_side(router_folders(listing, root, any_file=True).withColumnRenamed("router", "_r"))
    waiting = flows.join(small_side(cut_lineage(ready)), ["router", "flow_day"], "left_anti")
    flagged = waiting.join(folders, waiting.router == folders._r, "left").withColumn(
        "_used", _flag(folder_of("capture_path") == F.coalesce(
            F.col("folder"), F.concat(F.lit(root.rstrip("/") + "/"), F.col("router")))))
    return (flagged.groupBy(*DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_used").alias("n_used_folder"),
                 F.sum("ibyt").alias("total_ibyt"))
            .select("flow_day", "router", "n_rows", "n_used_folder", "total_ibyt"))


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("long")


def with_dirt_flags(flows: DataFrame, listing: DataFrame,
                    root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Flow rows with one 0/1 column per kind of dirt counted by the quality report."""
    folders = bounded_side(router_folders(listing, root).withColumnRenamed("router", "_r"))
    joined = flows.join(folders, flows.router == folders._r, "left")
    default_folder = F.concat(F.lit(root.rstrip("/") + "/"), F.col("router"))
    used = F.coalesce(F.col("folder"), default_folder)
    return joined.select(
        *flows.columns,
        _flag(F.col("sas").isNull() | F.col("das").isNull()).alias("_null_as"),
        _flag((F.col("sas") == 0) | (F.col("das") == 0)).alias("_zero_as"),
        _flag(F.col("te") < F.col("ts")).alias("_te_before_ts"),
        _flag(F.col("te") < slot_start("capture_path", root)).alias("_late"),
        _flag(folder_of("capture_path") != used).alias("_other_folder"),
    )


def repeated_rows(flows: DataFrame) -> DataFrame:
    """Per router-day, how many rows equal another one in every column, the first of each not counted.

    Only a hash of each row is shuffled. Rows whose hash occurs more than once
    are then compared in full, so a chance collision is never counted.
    """
    row_hash = F.xxhash64(*flows.columns)
    hashes = flows.select(row_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    shared = cut_lineage(hashes.where(F.col("_n") > 1).select("_hash"))
    alike = flows.withColumn("_hash", row_hash).join(small_side(shared), "_hash", "left_semi")
    return (alike.groupBy(*flows.columns).agg((F.count(F.lit(1)) - 1).alias("_extra"))
            .groupBy(*DAY_KEYS).agg(F.sum("_extra").alias("n_repeat")))


def quality_report(flows: DataFrame, listing: DataFrame,
                   root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Counts of each kind of dirt per router-day of the raw flows."""
    dirt = ["_null_as", "_zero_as", "_te_before_ts", "_late", "_other_folder"]
    totals = with_dirt_flags(flows, listing, root).groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(d).alias("n" + d) for d in dirt])
    repeats = repeated_rows(flows).withColumnsRenamed({"flow_day": "_day", "router": "_router"})
    same_day = F.col("flow_day").eqNullSafe(F.col("_day")) & F.col("router").eqNullSafe(F.col("_router"))
    return totals.join(repeats, same_day, "left").select(
        "flow_day", "router", "n_rows", F.coalesce("n_repeat", F.lit(0)).alias("n_repeat"), *["n" + d for d in dirt])
