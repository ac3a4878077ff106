"""Capture store operators: catalog, the folder each router uses, readiness.

A capture file is ``<root>/<router>[/ipv4]/nfcapd.YYYYMMDDhhmm[.ext]``.
When a router has files in an ``ipv4`` sub-folder, only those count; older
combined files beside that folder are ignored. A router-day may be
aggregated once its first five-minute file (slot 0000) exists.

The catalog looks at finished capture files only. The aggregation
(``any_file=True``) already moves to the sub-folder with the first file of
any name there, such as a capture still being written.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.session import bounded_side


def _capture_pattern(root: str) -> str:
    return ("^" + re.escape(root.rstrip("/")) + r"/([^/]+)/(" + re.escape(defaults.IPV4_FOLDER)
            + r"/)?nfcapd\.([0-9]{8})([0-9]{4})(\.[^/]+)?$")


def parse_capture_path(path: Column | str, root: str = defaults.CAPTURE_ROOT) -> dict[str, Column]:
    """Router, ipv4 flag, day and slot of a capture file path (null when not one)."""
    c = F.col(path) if isinstance(path, str) else path
    pattern = _capture_pattern(root)
    matched = c.rlike(pattern)
    router = F.regexp_extract(c, pattern, 1)
    day = F.try_to_timestamp(F.regexp_extract(c, pattern, 3), F.lit("yyyyMMdd")).cast("date")
    return {
        "matched": matched & day.isNotNull(),
        "router": router,
        "in_ipv4": F.regexp_extract(c, pattern, 2) != F.lit(""),
        "flow_day": day,
        "slot": F.regexp_extract(c, pattern, 4),
    }


def folder_of(path: Column | str) -> Column:
    """Folder part of a path (everything before the last slash)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def router_folders(listing: DataFrame, root: str = defaults.CAPTURE_ROOT,
                   any_file: bool = False) -> DataFrame:
    """The folder each router uses: its ipv4 sub-folder when it holds a capture file.

    With ``any_file`` a file of any name in the sub-folder selects it. One row
    per router; the per-router flag is a partial aggregation, so a router
    holding most of the files does not load one task.
    """
    base = root.rstrip("/")
    if any_file:
        pattern = "^" + re.escape(base) + r"/([^/]+)/(" + re.escape(defaults.IPV4_FOLDER) + r"/)?[^/]+$"
        counted = F.col("path").rlike(pattern)
        router = F.regexp_extract("path", pattern, 1)
        in_ipv4 = F.regexp_extract("path", pattern, 2) != F.lit("")
    else:
        p = parse_capture_path("path", root)
        counted, router, in_ipv4 = p["matched"], p["router"], p["in_ipv4"]
    return (listing.where(counted)
            .groupBy(router.alias("router"))
            .agg(F.max(in_ipv4.cast("int")).alias("uses_ipv4"))
            .select("router",
                    F.when(F.col("uses_ipv4") == 1,
                           F.concat(F.lit(base + "/"), F.col("router"), F.lit("/" + defaults.IPV4_FOLDER)))
                    .otherwise(F.concat(F.lit(base + "/"), F.col("router")))
                    .alias("folder")))


def capture_catalog(listing: DataFrame, root: str = defaults.CAPTURE_ROOT,
                    any_file: bool = False) -> DataFrame:
    """Capture files of the folder each router uses, with router, day and slot.

    Names other than ``nfcapd.<12 digits>[.ext]`` (such as files still being
    written, ``nfcapd.current.<pid>``) are left out; empty and late files stay.
    ``any_file`` chooses the folders as in :func:`router_folders`.
    """
    p = parse_capture_path("path", root)
    files = listing.where(p["matched"]).select(
        "path", p["router"].alias("router"), p["flow_day"].alias("flow_day"),
        p["slot"].alias("slot"), F.col("size_bytes").cast("long").alias("size_bytes"),
        "modified_at", folder_of("path").alias("_folder"))
    folders = bounded_side(router_folders(listing, root, any_file))
    return (files.join(folders, (files.router == folders.router) & (files._folder == folders.folder),
                       "left_semi")
            .drop("_folder"))


def ready_days(catalog: DataFrame) -> DataFrame:
    """Router-days whose first capture file is present."""
    return (catalog.where(F.col("slot") == F.lit(defaults.FIRST_SLOT))
            .select("router", "flow_day").distinct())


def capture_gaps(catalog: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Every longest run of missing capture slots within a router-day.

    Each router is checked from its own first day to the last day of the whole
    catalog, so one that fell silent shows whole missing days. Only names with a
    valid time fill a slot. A router-day's slots travel as one small row.
    """
    minute = F.substring("slot", 1, 2).cast("int") * 60 + F.substring("slot", 3, 2).cast("int")
    valid = catalog.where(F.col("slot").rlike("^([01][0-9]|2[0-3])[0-5][0-9]$"))
    held = valid.groupBy("router", "flow_day").agg(F.collect_set(minute).alias("held"))
    last = F.lit(valid.agg(F.max("flow_day")).first()[0]).cast("date")
    days = valid.groupBy("router").agg(F.min("flow_day").alias("first")).select(
        "router", F.explode(F.sequence("first", last)).alias("flow_day"))
    every = F.sequence(F.lit(0), F.lit(1440 - slot_minutes), F.lit(slot_minutes))
    missing = F.array_except(every, F.coalesce("held", F.array().cast("array<int>")))
    slots = days.join(held, ["router", "flow_day"], "left").select("router", "flow_day", F.posexplode(missing).alias("place", "minute"))
    # in an unbroken run the minutes grow in step with the places
    named = lambda m: F.format_string("%02d%02d", F.floor(m / 60).cast("int"), m % 60)
    runs = slots.groupBy("router", "flow_day", (F.col("minute") - F.col("place") * slot_minutes).alias("run"))
    return runs.agg(F.min("minute").alias("from"), F.max("minute").alias("to"), F.count(F.lit(1)).alias("n")).select(
        "router", "flow_day", named(F.col("from")).alias("first_slot"), named(F.col("to")).alias("last_slot"), F.col("n").cast("int").alias("n_missing"))


def requested_days(routers: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Every router of ``routers`` for each day of an inclusive range."""
    days = F.explode(F.sequence(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")))
    return routers.select("router").distinct().select("router", days.alias("flow_day"))


def readiness(requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested router-days with ``ready`` true when slot 0000 exists, else false."""
    ready = ready_days(catalog).withColumn("ready", F.lit(True))
    return (requested.join(ready, ["router", "flow_day"], "left")
            .select("router", "flow_day", F.coalesce("ready", F.lit(False)).alias("ready")))


def month_days(routers: DataFrame, month: str) -> DataFrame:
    """Every router with every real calendar day of ``month`` (YYYYMM)."""
    first = dt.date(int(month[:4]), int(month[4:6]), 1)
    start = F.lit(first.isoformat()).cast("date")
    days = F.explode(F.sequence(start, F.last_day(start)))
    return routers.select("router").distinct().select("router", days.alias("flow_day"))


def routers_of(flows: DataFrame, routers: Iterable[str] | None = None) -> DataFrame:
    """Distinct routers of a table, or the listed ones."""
    if routers is None:
        return flows.select("router").distinct()
    spark = flows.sparkSession
    return spark.createDataFrame([(r,) for r in routers], "router string")


def pending_days(ready: DataFrame, history_days: DataFrame) -> DataFrame:
    """Ready router-days that the history does not hold yet."""
    return (ready.where(F.col("ready")).select("router", "flow_day")
            .join(history_days.select("router", "flow_day").distinct(),
                  ["router", "flow_day"], "left_anti"))


def stale_files(loaded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Loaded aggregate files whose router-day's captures changed on a later day than the load.

    ``loaded`` has filename, router, flow_day and loaded_on. A load day has no
    time of day, so changes on that day (UTC) do not count.
    """
    changed_on = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86400).cast("int"))
    return (loaded.join(catalog.select("router", "flow_day", "modified_at"), ["router", "flow_day"])
            .where(changed_on > F.col("loaded_on"))
            .groupBy("filename", "router", "flow_day", "loaded_on")
            .agg(F.count(F.lit(1)).alias("n_changed"), F.max("modified_at").alias("last_modified")))


def slot_start(path: Column | str, root: str = defaults.CAPTURE_ROOT) -> Column:
    """Start time of the capture slot named in a capture file path.

    File names are UTC, so the time is parsed with an explicit UTC offset
    and does not depend on the session time zone.
    """
    c = F.col(path) if isinstance(path, str) else path
    pattern = _capture_pattern(root)
    digits = F.concat(F.regexp_extract(c, pattern, 3), F.regexp_extract(c, pattern, 4), F.lit("+0000"))
    return F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmZ"))
