"""File-system steps that Spark writers do not cover: atomic publishing.

Every path goes through the Hadoop FileSystem of the session, so the same
code works on a local disk, HDFS or an object store connector.

A *versioned* table lives in ``<root>/v=<stamp>-<id>/``; a version counts
only once its ``_COMPLETE`` marker exists, and readers take the newest
complete version. A failed or half-written replacement therefore leaves the
previous version readable, and no reader ever sees a mix of two versions.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when absent)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    # the names come as one text, since a call for each of them takes long in a large folder
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(jpath))
    text = jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString("\0")
    return sorted(path.rsplit("/", 1)[-1] for path in text.split("\0") if path)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Locations of the folders directly inside ``folder``."""
    fs, jpath = _fs(spark, folder)
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(jpath) if st.isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through a temporary name and a rename."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    fs.rename(tmp, jpath)


def rename_single_part(spark: SparkSession, folder: str, target: str, suffix: str) -> str:
    """Move the one ``part-*`` file Spark wrote into ``folder`` to ``target``."""
    fs, jfolder = _fs(spark, folder)
    parts = [st.getPath() for st in fs.listStatus(jfolder)
             if str(st.getPath().getName()).startswith("part-")
             and str(st.getPath().getName()).endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    jtarget = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if not fs.rename(parts[0], jtarget):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    return target


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """An empty file whose name says something about the folder."""
    write_text_file(spark, f"{folder}/{name}", "")


def new_version(root: str) -> str:
    """Folder for a new version; names sort by creation time."""
    return f"{root.rstrip('/')}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, version_folder: str) -> None:
    write_marker(spark, version_folder, COMPLETE_MARKER)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version folder of a versioned table, or None."""
    root = root.rstrip("/")
    for name in reversed(list_names(spark, root)):
        if name.startswith("v=") and exists(spark, f"{root}/{name}/{COMPLETE_MARKER}"):
            return f"{root}/{name}"
    return None
