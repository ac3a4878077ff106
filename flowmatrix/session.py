"""Spark session settings, the shared work folder and lineage cuts.

Joins against data-derived small sides (the AS dimension, router folders,
ready router-days) carry no broadcast hint: adaptive execution measures the
side's real size once its stage has run and broadcasts it only below
``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping the sort-merge
join otherwise. Explicit broadcasts are reserved for sides whose size is
bounded by construction: an axis of at most pinned + top-n + 1 labels, a
one-row total, a fixed-size lookup table, and one row per router or per
requested router-day when joined with the flow tables (see bounded_side).
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "flowmatrix", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint: str | None = None) -> SparkSession:
    """Return a session configured for the traffic jobs.

    Settings every job relies on: UTC session time zone (days come from file
    names, timestamps are UTC), adaptive execution with skew-join handling,
    and no web UI. The runtime broadcast threshold is raised to 64 MB so a
    full AS registry (about 120,000 rows, 10-15 MB) is still broadcast once
    its size has been measured; larger sides keep the sort-merge join. The
    window-group-limit threshold is raised so daily cuts up to 10,000 rows
    are still pre-limited in every task before their shuffle. On a cluster the master and sizing come from spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "64MB")
        .config("spark.sql.optimizer.windowGroupLimitThreshold", "10000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint:
        builder = builder.config(CHECKPOINT_CONF, checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from the session (``spark.checkpoint.dir``, or a folder set
    with ``setCheckpointDir``). Only a local session without one gets a
    fresh folder of its own; a cluster session must name a shared folder,
    since a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master or ""):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for job output")
    folder = tempfile.mkdtemp(prefix="flowmatrix-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_dir(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a shared folder to write to."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def bounded_side(df: DataFrame) -> DataFrame:
    """Broadcast a join side whose size is bounded by construction.

    Used for one row per router, or per requested router-day (routers ×
    days of the request), when joined with the flow tables: such a side is
    thousands of rows at most, and broadcasting it keeps the flows from
    being shuffled, which adaptive execution could only avoid after the
    flows' shuffle had already been written.
    """
    return F.broadcast(df)


def small_side(stored: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast a stored join side of narrow rows when it is small enough to count as such.

    Beyond ``max_rows`` it comes back without a hint, and Spark shuffles both sides.
    """
    few = stored.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(stored) if few else stored


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reused by several branches of a plan.

    A reliable checkpoint in the shared folder survives lost executors,
    unlike cached blocks, and stops recomputation of the upstream stages.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
