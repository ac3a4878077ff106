"""Intermediate tables in the folder that all executors share, and row numbers for Arrow functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatrix.session import run_folder

SLOTS = 1 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new table in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no
    recomputation, and Spark knows the table's real size when it plans joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(docs: DataFrame, *wanted: str) -> list[str]:
    """Names for helper columns, lengthened until ``docs`` has no column of that name in any case of letters."""
    taken = {name.lower() for name in docs.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``row``, doc_id and text, with a number in ``row`` that no two rows share.

    That is doc_id itself if all ids are different integers. Otherwise the rows
    are numbered and written to the shared folder, so that every later pass sees
    the same numbers.
    """
    if docs.schema["doc_id"].dataType.typeName() in ("long", "integer"):
        ids = docs.groupBy("doc_id").count()
        if not ids.where("doc_id is null or count > 1").head(1):
            return docs.select(F.col("doc_id").cast("long").alias("row"), "doc_id", "text")
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), name)


def rows_among(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` that may be among ``rows``, to spare a join most of the texts.

    Rows are compared by one of SLOTS slots, so the broadcast side never has more
    than SLOTS numbers; the join that follows removes the rest.
    """
    slot = F.pmod(F.xxhash64("row"), F.lit(SLOTS)).alias("slot")
    return docs.join(F.broadcast(rows.select(slot).distinct()), F.pmod(F.xxhash64("row"), F.lit(SLOTS)) == F.col("slot"), "left_semi")


def first_row_number() -> int:
    """Where this task's row numbers begin, so that rows of different tasks never share one."""
    from pyspark import TaskContext

    return TaskContext.get().partitionId() << 36
