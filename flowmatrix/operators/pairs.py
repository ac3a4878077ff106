"""The loaded history and the all-time pair summary derived from it.

The history holds every daily aggregate file once. A file dropped in twice
repeats all of its rows, so the history keeps each distinct row of a file
once. The summary sums the counters per (sas, das) over the whole history;
summing is a partial-then-final hash aggregate, so hot pairs are combined
inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix.functions import scale_sampled
from flowmatrix import defaults
from flowmatrix.operators.frequent import frequent_items
from flowmatrix.schemas import CAPTURE_COLUMNS, DAILY_COLUMNS, PAIR_COLUMNS
from flowmatrix.sources.aggregates import read_daily_aggregates, with_file_router_day


def distinct_file_rows(aggregates: DataFrame, others: Iterable[str] = (), by_day: bool = False) -> DataFrame:
    """Aggregate rows with router and day, each file's repeated rows kept once.

    A file is its exact ``source_file`` text; two copies of a file are one. Rows
    are told apart by two hashes over all their columns and over which of them are
    null, 128 bits in all, so only the columns that a query needs are shuffled.
    Columns named in ``others`` also tell rows apart, and are kept. With ``by_day``
    each router-day comes in one task, ready to be written into its own folder.
    """
    missing = ", ".join(f"`{c}` IS NULL" for c in CAPTURE_COLUMNS)
    values = ", ".join(f"`{c}`" for c in CAPTURE_COLUMNS)
    prints = {f"_print{seed}": F.expr(f"xxhash64({seed}, array({missing}), {values})") for seed in (1, 2)}
    rows, keys = with_file_router_day(aggregates), ["source_file", *prints, *others]
    if by_day:
        # the router-day leads the keys, so that counting and writing need no further shuffle or sort
        rows, keys = rows.repartition("flow_day", "router"), ["flow_day", "router", *keys]
    # counting along sorted rows moves each of them as it is; grouping would copy every column on its own
    alike = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unique = rows.withColumns(prints).withColumn("_copy", F.count(F.lit(1)).over(alike)).where("_copy = 1")
    return unique.select("source_file", "router", "flow_day", *CAPTURE_COLUMNS, *others)


def history_rows(file_rows: DataFrame) -> DataFrame:
    """The daily columns of each history row (plus its file, when known)."""
    cols = list(DAILY_COLUMNS)
    if "source_file" in file_rows.columns:
        cols.append("source_file")
    return file_rows.select(*cols)


def history_days(aggregates: DataFrame) -> DataFrame:
    """Router-days that already have an aggregate file with rows."""
    return (read_daily_aggregates(aggregates).select("router", "flow_day")
            .where(F.col("router").isNotNull() & F.col("flow_day").isNotNull())
            .distinct())


def unloaded_files(aggregates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct aggregate files whose exact path text is not in the ledger."""
    files = aggregates.select(F.col("source_file").alias("filename")).distinct()
    return files.join(ledger.select("filename").distinct(), "filename", "left_anti")


def pair_summary(history: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Counters summed per (sas, das), optionally per extra grouping keys.

    Nulls are ignored; a group of only nulls sums to null. A null AS number
    is a group value of its own.
    """
    keys = list(keys)
    return (history.groupBy(*keys, "sas", "das")
            .agg(*[F.sum(c).alias(c) for c in PAIR_COLUMNS[2:]]))


# Besides its counters, a stored summary row knows how many values each sum has, and of how many rows.
SUM_COLUMNS = (*PAIR_COLUMNS, *(f"n_{c}" for c in PAIR_COLUMNS[2:]), "n_rows")


def pair_sums(history: DataFrame) -> DataFrame:
    """The pair summary with the number of values in each sum, so that rows can be taken out again."""
    counters = PAIR_COLUMNS[2:]
    return history.groupBy("sas", "das").agg(
        *[F.sum(c).alias(c) for c in counters], *[F.count(c).alias(f"n_{c}") for c in counters], F.count(F.lit(1)).alias("n_rows"))


def taken_out(sums: DataFrame) -> DataFrame:
    """The same sums with the opposite sign."""
    return sums.select("sas", "das", *[(-F.col(c)).alias(c) for c in SUM_COLUMNS[2:]])


def add_sums(sums: DataFrame) -> DataFrame:
    """One row per pair from the rows of several sums."""
    return sums.groupBy("sas", "das").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS[2:]])


def settled_sums(sums: DataFrame) -> DataFrame:
    """Sums after rows were taken out: pairs without rows go, and a counter without values is null."""
    return sums.where("n_rows != 0").select(
        "sas", "das", *[F.when(F.col(f"n_{c}") != 0, F.col(c)).alias(c) for c in PAIR_COLUMNS[2:]], *SUM_COLUMNS[len(PAIR_COLUMNS):])


def pair_bytes(pairs: DataFrame, src_as: int, dst_as: int) -> DataFrame:
    """Unscaled bytes from one AS to another; 0 when the pair is absent or null."""
    hit = pairs.where((F.col("sas") == F.lit(src_as)) & (F.col("das") == F.lit(dst_as)))
    return hit.agg(F.coalesce(F.sum("ibyt"), F.lit(0)).cast("long").alias("bytes")).select(
        F.lit(src_as).cast("long").alias("src_as"), F.lit(dst_as).cast("long").alias("dst_as"),
        "bytes")


def scaled_pairs(pairs: DataFrame, rate: int = defaults.SAMPLING_RATE) -> DataFrame:
    """Pair summary with ``bytes`` = ibyt × rate, applied once."""
    return pairs.select("sas", "das", "ibyt", scale_sampled("ibyt", rate).alias("bytes"))


def exclude_senders(pairs: DataFrame, asns: Iterable[int]) -> DataFrame:
    """Drop pairs sent by the listed AS numbers (and by an unknown, null sender)."""
    return pairs.where(F.col("sas").isNotNull() & ~F.col("sas").isin(list(asns)))


def unregistered_traffic(pairs: DataFrame, dimension: DataFrame) -> DataFrame:
    """AS numbers that carry traffic but have no dimension row.

    Each pair contributes one row per distinct end: a self-pair contributes
    one row that is both sent and received.
    """
    as_sender = pairs.where(F.col("sas").isNotNull()).select(
        F.col("sas").alias("as_number"), F.col("ibyt").alias("sent"),
        F.when(F.col("das") == F.col("sas"), F.col("ibyt")).alias("received"))
    as_receiver = pairs.where(F.col("das").isNotNull() & ~F.col("das").eqNullSafe(F.col("sas"))).select(
        F.col("das").alias("as_number"), F.lit(None).cast("long").alias("sent"),
        F.col("ibyt").alias("received"))
    ends = as_sender.unionByName(as_receiver)
    known = dimension.select("as_number")
    return (ends.join(known, "as_number", "left_anti")
            .groupBy("as_number")
            .agg(F.coalesce(F.sum("sent"), F.lit(0)).cast("long").alias("sent"),
                 F.coalesce(F.sum("received"), F.lit(0)).cast("long").alias("received"),
                 F.count(F.lit(1)).alias("n_pairs")))


def sender_heavy_hitters(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders whose summed ibyt is about ``share`` of the history's total or more.

    An estimate is off by less than one part in 8,000 of the total, at any number of senders.
    """
    found = frequent_items(history.select(F.lit(0).alias("every"), "sas", "ibyt"), ["every"], ["sas"], "ibyt")
    middle = F.floor((F.col("at_least") + F.col("at_most")) / 2).cast("long")
    return found.where(F.col("sas").isNotNull() & (middle >= F.col("total") * share)).select("sas", middle.alias("est_bytes"))
