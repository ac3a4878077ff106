"""Whole-table snapshots (the AS dimension, the pair summary) as Parquet and CSV.

A snapshot is replaced as a whole: each write goes to a new version folder
and becomes visible only when complete, so a failed write leaves the
previous snapshot readable (see :mod:`flowmatrix.sources.files`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowmatrix.sources import files

# CSV options for text that must come back unchanged: RFC 4180 quoting with
# doubled quotes, white space kept, records spanning lines allowed.
CSV_WRITE_OPTIONS = {
    "header": True, "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Reading: an unquoted empty field is null, a quoted one ("") the empty
# string. Spark compares each field with nullValue after unquoting, so the
# default nullValue "" would turn both into null; a sentinel that no text
# field holds keeps them apart (the parser substitutes it for unquoted
# empties only).
NULL_SENTINEL = "\u0000"
CSV_READ_OPTIONS = {
    "header": True, "escape": '"', "quote": '"', "multiLine": True, "nullValue": NULL_SENTINEL,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def replace_snapshot(df: DataFrame, root: str, csv_name: str | None = None,
                     csv_partitions: int | None = 1, csv_columns: Sequence[str] | None = None,
                     marker: str | None = None) -> str:
    """Write ``df`` as a new complete version of the snapshot at ``root``.

    The Parquet copy is the table other jobs read. With ``csv_name`` a headed
    CSV copy is written beside it; for registry-sized tables one file
    (``csv_partitions=1``), for larger ones one file per partition. It has
    ``csv_columns`` only, where given. ``marker`` names an empty file in the version.
    Returns the version folder.
    """
    spark = df.sparkSession
    version = files.new_version(root)
    df.write.mode("error").parquet(f"{version}/table")
    if csv_name:
        snapshot = spark.read.parquet(f"{version}/table").select(*(csv_columns or df.columns))
        if csv_partitions:
            snapshot = snapshot.coalesce(csv_partitions)
        folder = f"{version}/{csv_name}.parts"
        snapshot.write.mode("error").options(**CSV_WRITE_OPTIONS).csv(folder)
        if csv_partitions == 1:
            files.rename_single_part(spark, folder, f"{version}/{csv_name}", ".csv")
    if marker:
        files.write_marker(spark, version, marker)
    files.mark_complete(spark, version)
    return version


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a snapshot (its Parquet copy)."""
    version = files.latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(f"{version}/table")


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType,
                      multi_line: bool = True) -> DataFrame:
    """Read a snapshot CSV by header name with a fixed schema; extra columns are ignored.

    Without ``multi_line`` no field may hold a line break, and Spark splits large files.
    """
    options = CSV_READ_OPTIONS | {"multiLine": multi_line}
    header = spark.read.options(**options).csv(path).columns
    wanted = {f.name for f in schema.fields}
    fields = [schema[c] if c in wanted else T.StructField(c, T.StringType(), True) for c in header]
    df = (spark.read.schema(T.StructType(fields)).options(**options)
          .option("enforceSchema", False).csv(path))
    missing = wanted - set(header)
    if missing:
        raise ValueError(f"{path} lacks columns {sorted(missing)}")
    return df.select(*[f.name for f in schema.fields])


def read_asn_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Load a published AS dimension CSV instead of rebuilding it from the registries.

    Columns are read by header name: as_number as a long, the rest as text
    kept exactly ('nan' and 'NA' stay text; an empty unquoted field is null).
    """
    from flowmatrix.schemas import DIMENSION_SCHEMA

    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in DIMENSION_SCHEMA.fields])
    return read_csv_snapshot(spark, path, schema)


def read_asn_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an AS registry CSV (public or private list) by column name.

    Needs ``as_number``, ``as_name``, ``country_code`` and ``research_flag``;
    other columns are ignored and fields are never taken by position, so a
    reordered file reads the same. ``line_no`` is the 1-based record order in
    the file (later lines win when keys repeat); a registry file is one
    unsplit CSV read in one task, so its record order is the file's order.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    schema = T.StructType([
        T.StructField("as_number", T.LongType(), True),
        T.StructField("as_name", T.StringType(), True),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("research_flag", T.StringType(), True)])
    rows = read_csv_snapshot(spark, path, schema).withColumn("_order", F.monotonically_increasing_id())
    return rows.select(F.row_number().over(Window.orderBy("_order")).cast("long").alias("line_no"),
                       "as_number", "as_name", "country_code", "research_flag")
