"""The capture store: listing capture files and reading decoded flow files.

Decoded flow files keep their capture name (``nfcapd.YYYYMMDDhhmm`` plus an
optional extension) under ``<root>/<router>[/ipv4]/``, so router, day and
slot come from the file's path, never from the records' timestamps.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatrix import defaults
from flowmatrix.operators.captures import parse_capture_path
from flowmatrix.schemas import CAPTURE_COLUMNS, CAPTURE_SCHEMA
from flowmatrix.session import run_folder
from flowmatrix.sources.aggregates import CSV_TIMESTAMP_FORMAT
from flowmatrix.sources.files import list_folders


def _plain_path(path_col: str) -> F.Column:
    """Paths on the local file system lose their ``file:`` scheme; others keep it."""
    return F.regexp_replace(F.col(path_col), r"^file:(//)?", "")


def _list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files of one folder with size and modification time, empty files included.

    The binaryFile source reads only metadata, but never plans empty files.
    Those are the ones that its own listing names and its rows lack; their
    modification times come from the file system.
    """
    source = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = source.select(_plain_path("path").alias("path"), F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("modified_at"))
    listed = spark.createDataFrame([(unquote(p), p) for p in source.inputFiles()], "uri string, raw string")
    listed = listed.select(_plain_path("uri").alias("path"), "raw")
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    empty = []
    for row in listed.join(files, "path", "left_anti").collect():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.raw))
        stamp = path.getFileSystem(conf).getFileStatus(path).getModificationTime()
        empty.append((row.path, 0, stamp))
    stamped = spark.createDataFrame(empty, "path string, size_bytes long, stamp long")
    return files.unionByName(stamped.select("path", "size_bytes", F.timestamp_millis("stamp").alias("modified_at")))


def list_capture_store(spark: SparkSession, root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Every file in the routers' folders under ``root`` with its size and modification time.

    One router's folder is listed after the other and appended to a table in the
    shared folder, so the driver never holds the paths of more than one router.
    """
    table = run_folder(spark, "capture-listing")
    spark.createDataFrame([], "path string, size_bytes long, modified_at timestamp").write.parquet(table)
    for router in list_folders(spark, root):
        _list_folder(spark, router).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def read_decoded_flows(spark: SparkSession, paths: str | list[str], file_format: str = "csv",
                       root: str = defaults.CAPTURE_ROOT) -> DataFrame:
    """Decoded flow records with ``router``, ``flow_day`` and ``capture_path`` from each file's path.

    CSV files carry the 48-column header and are read by name with the fixed
    capture schema; a malformed counter fails the read instead of becoming null.
    """
    if file_format == "csv":
        df = (spark.read.schema(CAPTURE_SCHEMA).option("header", True).option("enforceSchema", False)
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
              .option("mode", "FAILFAST").option("timestampFormat", CSV_TIMESTAMP_FORMAT)
              .option("recursiveFileLookup", True).csv(paths))
    else:
        df = spark.read.schema(CAPTURE_SCHEMA).option("recursiveFileLookup", True).format(file_format).load(paths)
    df = df.withColumn("capture_path", _plain_path("_metadata.file_path"))
    parsed = parse_capture_path("capture_path", root)
    return df.select(*CAPTURE_COLUMNS, parsed["router"].alias("router"),
                     parsed["flow_day"].alias("flow_day"), "capture_path")
