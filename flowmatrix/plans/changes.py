"""Keeping the pair summary up to date without reading the whole history.

Before the history is written, the sums that the write adds and takes out are
stored under ``changes/``, numbered in order; once the history has the new rows,
the change is marked complete. A summary names the last change that it contains.
Bringing it up to date means adding the later changes. If one of them is not
complete, a run stopped while it wrote the history, and the summary is built from
the whole history again. The same holds for a summary without such a name, which
was imported or written before the history had any rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from flowmatrix.operators.pairs import SUM_COLUMNS, add_sums, pair_sums, settled_sums, taken_out
from flowmatrix.schemas import PAIR_COLUMNS
from flowmatrix.session import cut_lineage
from flowmatrix.sources import files
from flowmatrix.sources import history as hs
from flowmatrix.sources.snapshots import read_snapshot, replace_snapshot

CONTAINS = "_CONTAINS."
NO_CHANGE = "c=0000000000"


def _logged(spark: SparkSession, root: str) -> list[str]:
    return [name for name in files.list_names(spark, f"{root}/changes") if name.startswith("c=")]


def _number(change: str) -> int:
    return int(change[2:12])


def contained_change(spark: SparkSession, root: str) -> tuple[str | None, str | None]:
    """The newest summary's folder, and the last change that it contains."""
    version = files.latest_version(spark, f"{root}/pair_summary")
    names = files.list_names(spark, version) if version else []
    return version, next((n.removeprefix(CONTAINS) for n in names if n.startswith(CONTAINS)), None)


def write_logged(spark: SparkSession, root: str, new: DataFrame, replaced: DataFrame | None, merged: DataFrame) -> None:
    """Write ``merged`` into the history, and log that it adds ``new`` and takes out ``replaced``, if anything."""
    change = None
    if contained_change(spark, root)[1] is not None:
        logged = _logged(spark, root)
        number = _number(logged[-1]) + 1 if logged else 1
        change = f"{root}/changes/c={number:010d}-{uuid.uuid4().hex[:8]}"
        sums = pair_sums(new)
        if replaced is not None:
            sums = add_sums(sums.unionByName(taken_out(pair_sums(replaced))))
        sums.write.parquet(f"{change}/sums")
    hs.write_history(merged, f"{root}/history")
    if change:
        files.mark_complete(spark, change)


def load_logged(spark: SparkSession, root: str, rows: DataFrame, by_day: bool = False) -> None:
    """Add files to the history; each replaces its own rows. ``by_day`` tells that each router-day comes in one task."""
    if not files.exists(spark, f"{root}/history"):
        hs.write_history(rows, f"{root}/history", by_day)
        return
    load_stored(spark, root, cut_lineage(hs.history_shape(rows)))


def load_stored(spark: SparkSession, root: str, new: DataFrame, days: list[Row] | None = None) -> None:
    """The same for rows that are stored already; ``days`` lists their router-days, if they are known."""
    if not files.exists(spark, f"{root}/history"):
        hs.write_history(new, f"{root}/history")
        return
    held = hs.split_held(new, f"{root}/history", days)
    if held is None:
        write_logged(spark, root, new, None, new)
        return
    same, others = held
    write_logged(spark, root, new, same, cut_lineage(new.unionByName(others)))


def replace_days_logged(spark: SparkSession, root: str, rows: DataFrame, days: DataFrame) -> None:
    """Replace whatever the history holds on the given router-days by ``rows``, also where no rows are left."""
    new = cut_lineage(hs.history_shape(rows))
    if not files.exists(spark, f"{root}/history"):
        hs.write_history(new, f"{root}/history")
        return
    held = cut_lineage(hs.held_on_days(spark, f"{root}/history", days))
    emptied = held.select("flow_day", "router").distinct().join(new.select("flow_day", "router").distinct(), ["flow_day", "router"], "left_anti")
    write_logged(spark, root, new, held, new.unionByName(hs.history_shape(emptied)))


def _later_changes(root: str, logged: list[str], contained: str | None) -> list[str]:
    return [f"{root}/changes/{name}" for name in logged if contained is not None and name > contained]


def _current_sums(spark: SparkSession, root: str, version: str | None, contained: str | None, later: list[str]) -> DataFrame:
    """The sums of the whole history: those of the stored summary with the later changes, if all are complete."""
    if contained is None or not all(files.exists(spark, f"{change}/{files.COMPLETE_MARKER}") for change in later):
        return pair_sums(hs.read_history(spark, f"{root}/history"))
    kept = spark.read.parquet(f"{version}/table")
    changes = spark.read.schema(kept.schema).parquet(*[f"{change}/sums" for change in later])
    return settled_sums(add_sums(kept.unionByName(changes)))


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The pair summary with every change up to now, also those that its stored version does not have yet."""
    version, contained = contained_change(spark, root)
    later = _later_changes(root, _logged(spark, root), contained)
    if later:
        return _current_sums(spark, root, version, contained, later).select(*PAIR_COLUMNS)
    return read_snapshot(spark, f"{root}/pair_summary").select(*PAIR_COLUMNS)


def refresh_grown_summary(spark: SparkSession, root: str) -> None:
    """Store the pair summary anew once there are more later changes than it contains.

    Many small loads thus rewrite it a few times only, and not once each;
    :func:`read_summary` adds the changes since then.
    """
    contained = contained_change(spark, root)[1]
    logged = _logged(spark, root)
    if contained is None or (logged and _number(logged[-1]) > 2 * _number(contained)):
        refresh_summary(spark, root)


def refresh_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored pair summary up to date with the history, as a new version if anything changed."""
    version, contained = contained_change(spark, root)
    logged = _logged(spark, root)
    later = _later_changes(root, logged, contained)
    if contained is None or later:
        sums = _current_sums(spark, root, version, contained, later)
        # without a history the first load is not logged, so this summary must not count as up to date
        known = files.exists(spark, f"{root}/history")
        version = replace_snapshot(
            sums.select(*SUM_COLUMNS), f"{root}/pair_summary", csv_name="pair_summary.csv", csv_partitions=None, csv_columns=PAIR_COLUMNS,
            marker=CONTAINS + (logged[-1] if logged else NO_CHANGE) if known else None)
    return spark.read.parquet(f"{version}/table").select(*PAIR_COLUMNS)
