"""Daily aggregate files: naming, reading and writing.

An aggregate file holds one router-day: the 48 capture columns for at most
the 1000 heaviest (sas, das, exporter) groups. Files keep the naming
``data/aggregated_netflow.<router>.<YYYYMMDD>.csv``; the router may contain
dots, so the pattern is anchored on the date at the end. Files written by
this package live under ``<root>/flow_day=<date>/router=<name>/`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmatrix.schemas import CAPTURE_COLUMNS, CAPTURE_SCHEMA

# Router and day encoded in an aggregate file name.
AGGREGATE_NAME_PATTERN = r"aggregated_netflow\.(.+)\.([0-9]{8})\.csv$"

# Lossless text form of microsecond UTC timestamps in CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Lines are read as text, so that nothing is lost or trimmed, and typed by typed_lines.
# Columns are checked against the header. A line with too few or too many fields
# keeps its whole text in the last column.
CSV_LINE_OPTIONS = {
    "header": True, "enforceSchema": False, "quote": '"', "escape": '"', "multiLine": True, "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "columnNameOfCorruptRecord": "broken_line",
}
CSV_LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in (*CAPTURE_COLUMNS, "broken_line")])


def typed_lines(lines: DataFrame) -> DataFrame:
    """Capture columns of CSV lines in their own types, with the text of the line in ``unreadable`` if one fails.

    Text stays as it stands, white space included; an empty field is null.
    Numbers and times may be padded with white space. Other columns are kept.
    """
    failed = F.col("broken_line").isNotNull()
    typed = []
    for field in CAPTURE_SCHEMA:
        text = F.nullif(F.col(field.name), F.lit(""))
        if isinstance(field.dataType, T.StringType):
            typed.append(text.alias(field.name))
            continue
        digits = F.nullif(F.trim(text), F.lit(""))
        value = digits.try_cast(field.dataType)
        failed = failed | (digits.isNotNull() & value.isNull())
        typed.append(value.alias(field.name))
    line = F.coalesce("broken_line", F.to_csv(F.struct(*CAPTURE_COLUMNS), {"escape": '"'}))
    others = [c for c in lines.columns if c not in CSV_LINE_SCHEMA.names]
    return lines.select(*typed, *others, F.when(failed, line).alias("unreadable"))


def readable_lines(typed: DataFrame) -> DataFrame:
    """The typed lines; the read fails at the first one that is unreadable."""
    problem = F.raise_error(F.concat(F.lit("unreadable line in an aggregate file: "), "unreadable")).cast("boolean")
    return typed.where(F.when(F.col("unreadable").isNull(), True).otherwise(problem)).drop("unreadable")


def _name_part(path: Column, group: int) -> Column:
    """A group of the file name pattern, null for other names."""
    # nullif would copy all columns of a wide row once more
    return F.get(F.regexp_extract_all(path, F.lit(AGGREGATE_NAME_PATTERN), F.lit(group)), F.lit(0))


def router_of_file(path: Column | str) -> Column:
    """Router named in an aggregate file name (text between prefix and final date)."""
    c = F.col(path) if isinstance(path, str) else path
    return _name_part(c, 1)


def day_of_file(path: Column | str) -> Column:
    """Day named in an aggregate file name, as a date."""
    c = F.col(path) if isinstance(path, str) else path
    return F.try_to_timestamp(_name_part(c, 2), F.lit("yyyyMMdd")).cast("date")


def with_file_router_day(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``router`` and ``flow_day`` recovered from each row's file name."""
    return (rows.withColumn("router", router_of_file(file_col))
            .withColumn("flow_day", day_of_file(file_col)))


def read_daily_aggregates(aggregates: DataFrame) -> DataFrame:
    """Aggregate rows with router and day from the file name; nothing is filtered."""
    rows = with_file_router_day(aggregates)
    return rows.select("source_file", "router", "flow_day", *CAPTURE_COLUMNS)


def read_aggregate_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read aggregate CSV files named ``aggregated_netflow.<router>.<day>.csv``.

    The header must name the capture columns in their order. Text comes back
    as it stands; a line that cannot be read fails the read rather than
    silently losing a value.
    """
    lines = spark.read.schema(CSV_LINE_SCHEMA).options(**CSV_LINE_OPTIONS).csv(paths)
    lines = lines.withColumn("source_file", F.col("_metadata.file_path"))
    return read_daily_aggregates(readable_lines(typed_lines(lines)))


def aggregate_file_name(router: Column | str, day: Column | str) -> Column:
    """The name under which the history and the ledger know a router-day's aggregate file."""
    return F.concat(F.lit("data/aggregated_netflow."), router, F.lit("."), F.date_format(day, "yyyyMMdd"), F.lit(".csv"))


def landed_file_name(path: Column | str) -> Column:
    """``data/aggregated_netflow.<router>.<day>.csv`` for the location of an aggregate file.

    Files carry that name themselves, or lie in the folders of
    :func:`write_daily_csv`. Any other location is returned as it is.
    """
    plain = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    location = plain(F.col(path) if isinstance(path, str) else path)
    own_name = F.regexp_extract(location, r"(aggregated_netflow\.[^/]+\.[0-9]{8}\.csv)$", 1)
    folders = r"/flow_day=([0-9-]{10})/router=([^/]+)/[^/]+$"
    day = F.replace(F.regexp_extract(location, folders, 1), F.lit("-"), F.lit(""))
    # a folder's name escapes special characters once more
    router = plain(F.regexp_extract(location, folders, 2))
    return (F.when(own_name != "", F.concat(F.lit("data/"), own_name))
            .when(day != "", F.concat(F.lit("data/aggregated_netflow."), router, F.lit("."), day, F.lit(".csv")))
            .otherwise(location))


def write_daily_csv(daily: DataFrame, root: str) -> None:
    """Write one headed 48-column CSV per router-day under ``root``.

    Rows are hash-partitioned on (flow_day, router) so one task writes each
    router-day and each partition folder receives exactly one file; a day
    holds at most the cut's row count, so no task grows with the flows.
    Rewriting a router-day replaces its folder only (dynamic overwrite).
    Capture columns without a value are left empty.
    """
    columns = [F.col(c) if c in daily.columns else F.lit(None).cast(CAPTURE_SCHEMA[c].dataType).alias(c)
               for c in CAPTURE_COLUMNS]
    order = ["flow_day", "router"] + (["rank"] if "rank" in daily.columns else ["ibyt"])
    out = (daily.repartition("flow_day", "router")
           .sortWithinPartitions(*[F.col(c) if c != "ibyt" else F.col(c).desc() for c in order])
           .select(*columns, "flow_day", "router"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("flow_day", "router").csv(root))


def read_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read back files written by :func:`write_daily_csv`; router and day come from folders."""
    schema = T.StructType(list(CSV_LINE_SCHEMA.fields) + [
        T.StructField("flow_day", T.DateType(), True),
        T.StructField("router", T.StringType(), True)])
    return readable_lines(typed_lines(spark.read.schema(schema).options(**CSV_LINE_OPTIONS).option("basePath", root).csv(root)))
