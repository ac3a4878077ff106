"""The journal: what each run did with every router-day that it was asked for.

A run first writes down what it is going to do, before it changes anything: which
router-days are not ready, which the store holds already, and which it takes on.
Started again after a stop, it goes by that plan, so the journal does not depend
on the stop. The run's entries are written once its work is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatrix.session import cut_lineage, small_side
from flowmatrix.sources import files
from flowmatrix.sources import history as hs
from flowmatrix.sources.aggregates import aggregate_file_name

PLAN_SCHEMA = "run int, router string, flow_day date, outcome string"
JOURNAL_SCHEMA = PLAN_SCHEMA + ", n_rows long, filename string"


def _written(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")


def next_run(spark: SparkSession, root: str) -> int:
    """The number after the last run that made a plan."""
    return 1 + max((int(name.removeprefix("run=")) for name in files.list_names(spark, f"{root}/journal/plans") if name.startswith("run=")),
                   default=0)


def plan_run(spark: SparkSession, root: str, run: int, status: DataFrame, held: DataFrame) -> DataFrame:
    """The plan of a run: outcome is missing, skipped, or open for the router-days that it takes on.

    ``status`` has router, flow_day and ready, ``held`` the router-days that the
    store holds and that need not be computed again. An earlier plan of the same run stays.
    """
    path = f"{root}/journal/plans/run={run}"
    if not _written(spark, path):
        known = held.select("router", "flow_day").distinct().withColumn("held", F.lit(True))
        outcome = F.when(~F.col("ready"), "missing").when(F.col("held"), "skipped").otherwise("open")
        rows = status.join(known, ["router", "flow_day"], "left").select(
            F.lit(run).alias("run"), "router", "flow_day", outcome.alias("outcome"))
        rows.distinct().write.mode("append").parquet(path)
    # a stop while the plan was written may have left some rows twice
    return spark.read.schema(PLAN_SCHEMA).parquet(path).distinct()


def close_run(spark: SparkSession, root: str, run: int, plan: DataFrame) -> None:
    """Write the run's entries, with the rows that the history now has for the days that it took on."""
    path = f"{root}/journal/runs/run={run}"
    if _written(spark, path):
        return
    open_days = cut_lineage(plan.where("outcome = 'open'").select("router", "flow_day"))
    held = hs.held_on_days(spark, f"{root}/history", open_days)
    counts = held.groupBy("router", "flow_day").agg(F.count(F.lit(1)).alias("n_rows"))
    added = F.coalesce(F.when(F.col("outcome") == "open", F.col("n_rows")), F.lit(0))
    done = F.when(F.col("outcome") != "open", F.col("outcome")).when(added > 0, "aggregated").otherwise("empty")
    rows = plan.join(small_side(cut_lineage(counts)), ["router", "flow_day"], "left").select(
        "run", "router", "flow_day", done.alias("outcome"), added.alias("n_rows"),
        F.when(added > 0, aggregate_file_name(F.col("router"), F.col("flow_day"))).alias("filename"))
    rows.write.mode("append").parquet(path)


def read_journal(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and requested router-day, of all runs that came to their end."""
    path = f"{root}/journal/runs"
    if not files.exists(spark, path):
        return spark.createDataFrame([], JOURNAL_SCHEMA)
    return spark.read.schema(JOURNAL_SCHEMA).option("recursiveFileLookup", True).parquet(path).distinct()
