"""Stable 1-based positions over a whole table without a single-task sort.

A window with no partition moves every row into one task. Instead the rows
are range-partitioned on the sort key (a distributed sort), each range is
counted, the counts are turned into offsets (one small row per range), and
a row's position is its range's offset plus its rank inside the range. The
ranged rows are materialised first so both uses see the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmatrix.session import cut_lineage


def global_positions(df: DataFrame, order: list[Column], name: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based position column following ``order`` (must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order)
                         .withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_range").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.row_number().over(inner)).cast("long"))
            .drop("_range", "_offset"))
