"""The loaded history (daily aggregates by day and router) and the load ledger.

The history is Parquet partitioned by ``flow_day`` and ``router``. Loading a
set of files rewrites exactly the router-day partitions they touch, with
dynamic partition overwrite: a file loaded again (a retry, or a file dropped
in twice) replaces its own rows instead of adding to them, and other
router-days are untouched. Each row keeps its ``source_file`` so that other
files of the same router-day survive the rewrite.

The history has every capture column, so a file can be written out again as it
came. A router-day that was computed again and has no rows any more is replaced
by one row without a file, which readers leave out.

The ledger lists loaded files by exact path text. Rows are appended only
after the history write has committed, so a stop between the two makes the
next run load the file again, which the partition overwrite makes harmless.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmatrix.schemas import CAPTURE_SCHEMA, LEDGER_SCHEMA
from flowmatrix.session import cut_lineage, small_side
from flowmatrix.sources import files

HISTORY_SCHEMA = T.StructType([
    *CAPTURE_SCHEMA.fields,
    T.StructField("source_file", T.StringType(), True),
    T.StructField("flow_day", T.DateType(), True),
    T.StructField("router", T.StringType(), True),
])

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Stands for null in the name of a partition folder.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table (empty when nothing was loaded yet)."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).where(F.col("source_file").isNotNull())


def history_shape(rows: DataFrame) -> DataFrame:
    """The history's columns; capture columns that ``rows`` lacks are null."""
    given = set(rows.columns)
    return rows.select(*[f.name if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA])


def write_history(rows: DataFrame, path: str, by_day: bool = False) -> None:
    """Write the router-days present in ``rows``, replacing those partitions whole.

    ``rows`` must hold every row those router-days should keep. One task
    writes each router-day (at most the daily cut's rows), so each partition
    folder gets a single file. ``by_day`` tells that ``rows`` come that way already.
    """
    shaped = history_shape(rows)
    ((shaped if by_day else shaped.repartition("flow_day", "router"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("flow_day", "router").parquet(path))


def _read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """History rows in some of its folders; the others are neither listed nor read."""
    if not folders:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return (spark.read.schema(HISTORY_SCHEMA).option("basePath", path).parquet(*folders)
            .where(F.col("source_file").isNotNull()))


def held_folders(spark: SparkSession, path: str, days: DataFrame | list[Row]) -> list[str]:
    """The partition folders that the history has for the given router-days.

    Files whose name gives no router or day share the null partition.
    """
    # one row per partition, as many as a write of these days lists anyway
    listed = days if isinstance(days, list) else days.select("flow_day", "router").distinct().collect()
    wanted = {(row.flow_day and str(row.flow_day), row.router) for row in listed}
    found = []
    for day in {day for day, _ in wanted}:
        folder = f"{path}/flow_day={day or NO_VALUE}"
        for name in files.list_names(spark, folder):
            router = unquote(name.removeprefix("router="))
            if (day, None if router == NO_VALUE else router) in wanted:
                found.append(f"{folder}/{name}")
    return sorted(found)


def held_on_days(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """History rows of the given router-days; only their partitions are listed and read."""
    return _read_folders(spark, path, held_folders(spark, path, days))


def split_held(rows: DataFrame, path: str, days: list[Row] | None = None) -> tuple[DataFrame, DataFrame] | None:
    """What the history holds on the router-days of ``rows``: rows of the same files, and rows of other files.

    None if it has none of these router-days yet. ``days`` lists them, if they are known.
    """
    spark = rows.sparkSession
    folders = held_folders(spark, path, rows if days is None else days)
    if not folders:
        return None
    held = _read_folders(spark, path, folders)
    same_file = small_side(cut_lineage(rows.select(F.col("source_file").alias("_file")).distinct()))
    replaced = F.col("source_file") == F.col("_file")
    return held.join(same_file, replaced, "left_semi"), held.join(same_file, replaced, "left_anti")


def load_files(rows: DataFrame, path: str) -> None:
    """Add the files in ``rows`` to the history; each loaded file replaces its own rows.

    Rows of other files in the same router-days are read back and rewritten
    with the new ones; the merge is materialised in the shared checkpoint
    folder first, since a job may not overwrite what it reads.
    """
    new = history_shape(rows)
    if files.exists(rows.sparkSession, path):
        new = cut_lineage(new)
        held = split_held(new, path)
        if held:
            new = cut_lineage(new.unionByName(held[1]))
    write_history(new, path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def append_ledger(spark: SparkSession, path: str, filenames: DataFrame,
                  load_date: dt.date | str | None = None) -> None:
    """Append one row per file: exact path text, load day as YYYY-MM-DD, null checksum."""
    day = F.lit(str(load_date)) if load_date else F.date_format(F.current_date(), "yyyy-MM-dd")
    rows = filenames.select(F.col("filename").cast("string"), day.alias("date"),
                            F.lit(None).cast("string").alias("checksum"))
    rows.write.mode("append").parquet(path)


def seed_ledger(ledger: DataFrame, path: str) -> None:
    """Start a ledger table from existing ledger rows (kept as they are, repeats included)."""
    ledger.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]) \
        .write.mode("append").parquet(path)


def record_unlisted(spark: SparkSession, history: str, ledger: str,
                    first_day: dt.date, last_day: dt.date) -> None:
    """Add the files that the history holds for a range of days but the ledger does not list.

    Run after every load, this also records files whose run stopped between
    the history write and the ledger write.
    """
    days = [name for name in files.list_names(spark, history)
            if name.startswith("flow_day=") and str(first_day) <= name.removeprefix("flow_day=") <= str(last_day)]
    held = (_read_folders(spark, history, [f"{history}/{name}" for name in days])
            .select(F.col("source_file").alias("filename")).distinct())
    listed = read_ledger(spark, ledger).select("filename").distinct()
    append_ledger(spark, ledger, cut_lineage(held.join(listed, "filename", "left_anti")))
