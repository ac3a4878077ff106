"""Reading the project's Parquet tables from a folder of ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the traffic jobs read, with what each holds.
TABLES = {
    "flow_records": "decoded sampled flow records, with router, flow_day and capture_path",
    "capture_files": "listing of the capture store: path, size_bytes, modified_at",
    "capture_archive": "listing of the capture store for the days that were aggregated earlier",
    "flow_aggregates": "rows of daily aggregate CSV files, with source_file",
    "load_ledger": "aggregate files already loaded: filename, date, checksum",
    "asn_public": "public AS registry in file order (line_no)",
    "asn_private": "private AS list; its rows win over the public list",
    "pinned_labels": "institutions always on the matrix axis, in pos order",
    "country_classes": "region class per lower-case country code",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
