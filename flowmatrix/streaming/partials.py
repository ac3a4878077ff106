"""Partial sums of streamed flows, stored in pieces that are merged as batches add up.

Each batch writes one piece, a folder named for the batches that it holds. After
every ``merge_every`` batches their pieces are merged into one, after as many of
those again, and so on. A reader takes the widest complete pieces, so the files
it opens for a router-day grow with the logarithm of the number of batches, and
each row is rewritten as rarely.

A piece counts once its marker exists, and no piece is changed afterwards. A stop
at any point therefore leaves the earlier pieces in use; the replayed batch finds
its own piece complete, or writes it anew, and merges again. Merged pieces do not
remove what they replace: :func:`replaced_pieces` lists it for whoever cleans up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmatrix.operators.flows import GROUP_KEYS
from flowmatrix.schemas import COUNTERS
from flowmatrix.session import cut_lineage
from flowmatrix.sources import files

PARTIAL_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType(), True),
    T.StructField("sas", T.LongType(), True),
    T.StructField("das", T.LongType(), True),
    T.StructField("ra", T.StringType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("te", T.TimestampType(), True),
    *[T.StructField(c, T.LongType(), True) for c in COUNTERS],
    T.StructField("flow_day", T.DateType(), True),
    T.StructField("router", T.StringType(), True),
])

# Partial sums are not cut yet, so a busy router-day may hold many of them. Each
# piece has one file per router-day, and at most this many for a busy one.
FILES_PER_ROUTER_DAY = 8
BUSY_ROWS = 500_000
MERGE_EVERY = 16


def merge_sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("ts").alias("ts"), F.max("te").alias("te"),
                                   *[F.sum(c).alias(c) for c in COUNTERS])


def _pieces(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """First and last batch and name of every piece; of those with the same first batch the widest comes first."""
    names = [name for name in files.list_names(spark, root) if name.startswith("piece=")]
    bounds = [(*map(int, name.removeprefix("piece=").split("_")[:2]), name) for name in names]
    return sorted(bounds, key=lambda piece: (piece[0], -piece[1], piece[2]))


def live_pieces(spark: SparkSession, root: str, first: int = 0, last: int | None = None) -> list[str]:
    """The widest complete pieces that hold each batch from ``first`` to ``last`` once."""
    live, held = [], first - 1
    for low, high, name in _pieces(spark, root):
        if low > held and (last is None or high <= last) and files.exists(spark, f"{root}/{name}/{files.COMPLETE_MARKER}"):
            live.append(name)
            held = high
    return live


def replaced_pieces(spark: SparkSession, root: str) -> list[str]:
    """Folders that no reader opens any more: merged into wider pieces, or left incomplete by a stop.

    Only while no stream writes to ``root`` is an incomplete piece certain to be left over.
    """
    live = set(live_pieces(spark, root))
    return [f"{root}/{name}" for _, _, name in _pieces(spark, root) if name not in live]


def read_pieces(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    if not names:
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    paths = [f"{root}/{name}" for name in names]
    return spark.read.schema(PARTIAL_SCHEMA).option("basePath", root).parquet(*paths).select(*PARTIAL_SCHEMA.names)


def _write_piece(parts: DataFrame, root: str, first: int, last: int) -> None:
    path = f"{root}/piece={first:010d}_{last:010d}_{uuid.uuid4().hex[:8]}"
    parts.select(*PARTIAL_SCHEMA.names).write.partitionBy("flow_day", "router").parquet(path)
    files.mark_complete(parts.sparkSession, path)


def _dealt(rows: DataFrame) -> DataFrame:
    """Stored rows with each router-day in one task, a busy one in FILES_PER_ROUTER_DAY; each AS pair and exporter in one of them."""
    busy = rows.groupBy("flow_day", "router").count().where(F.col("count") > BUSY_ROWS).select(
        F.col("flow_day").alias("_day"), F.col("router").alias("_router"), F.lit(True).alias("_busy"))
    same_day = F.col("flow_day").eqNullSafe(F.col("_day")) & F.col("router").eqNullSafe(F.col("_router"))
    share = F.when(F.col("_busy"), F.pmod(F.xxhash64("sas", "das", "ra"), F.lit(FILES_PER_ROUTER_DAY))).otherwise(0)
    rows = rows.join(F.broadcast(busy), same_day, "left").withColumn("share", share).drop("_day", "_router", "_busy")
    return rows.repartition("flow_day", "router", "share")


def add_batch(spark: SparkSession, root: str, sums: DataFrame, batch_id: int, merge_every: int = MERGE_EVERY) -> None:
    """Store the sums of one batch, then merge the pieces of every full stretch of batches that it ends."""
    if not live_pieces(spark, root, batch_id, batch_id):
        _write_piece(_dealt(cut_lineage(sums)), root, batch_id, batch_id)
    width = merge_every
    while (batch_id + 1) % width == 0:
        first = batch_id + 1 - width
        names = live_pieces(spark, root, first, batch_id)
        if len(names) > 1:
            # dealt first and grouped by the same columns, so the rows are shuffled once
            merged = merge_sums(_dealt(read_pieces(spark, root, names)), *GROUP_KEYS, "folder", "share")
            _write_piece(merged, root, first, batch_id)
        width *= merge_every
