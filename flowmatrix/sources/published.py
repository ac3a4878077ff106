"""Published chart files: ``matrix.json`` and ``institutions.csv``.

The two files are linked only by position (row i of the matrix is label i),
so they are written into one version folder and become visible together
when the version is marked complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmatrix.operators.matrix import matrix_json
from flowmatrix.sources import files
from flowmatrix.sources.snapshots import CSV_READ_OPTIONS

MATRIX_FILE = "matrix.json"
AXIS_FILE = "institutions.csv"
AXIS_HEADER = "name"


def csv_field(text_col) -> F.Column:
    """One CSV field: quoted, with inner quotes doubled, when it holds a comma,
    a double quote or a line break; otherwise written as it is."""
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    needs = c.rlike('[",\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(c)


def axis_csv_lines(axis: DataFrame) -> DataFrame:
    """Lines of the axis file: line 0 is the header, line i+1 the label with idx i."""
    spark = axis.sparkSession
    header = spark.range(1).select(F.lit(0).alias("line_no"), F.lit(AXIS_HEADER).alias("line"))
    body = axis.select((F.col("idx") + 1).cast("int").alias("line_no"), csv_field("label").alias("line"))
    return header.unionByName(body)


def _write_single_text(df: DataFrame, order: str, folder: str, target: str) -> None:
    (df.repartition(1).sortWithinPartitions(order).select("value")
     .write.mode("error").text(folder))
    files.rename_single_part(df.sparkSession, folder, target, ".txt")


def publish_matrix(matrix: DataFrame, axis: DataFrame, root: str) -> str:
    """Write both chart files into a new version under ``root``; return its folder.

    The matrix is folded to one JSON text (N ≤ 56 rows of N numbers) and the
    axis to its CSV lines; both are tiny and bounded by the axis size.
    """
    spark = matrix.sparkSession
    version = files.new_version(root)
    text = matrix_json(matrix).select(F.lit(0).alias("o"), F.col("matrix_json").alias("value"))
    _write_single_text(text, "o", f"{version}/_matrix", f"{version}/{MATRIX_FILE}")
    lines = axis_csv_lines(axis).select(F.col("line_no").alias("o"), F.col("line").alias("value"))
    _write_single_text(lines, "o", f"{version}/_axis", f"{version}/{AXIS_FILE}")
    files.mark_complete(spark, version)
    return version


def latest_published(spark: SparkSession, root: str) -> str:
    version = files.latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return version


def read_axis_lines(spark: SparkSession, version: str) -> DataFrame:
    """Records of a published axis file as they stand there; line 0 is the header.

    A quoted label may hold line breaks and is one record all the same.
    """
    text = spark.read.text(f"{version}/{AXIS_FILE}", wholetext=True)
    records = F.regexp_extract_all("value", F.lit(r'''("[^"]*(?:""[^"]*)*"|[^"\n]*)\n'''), 1)
    return text.select(F.posexplode(records).alias("line_no", "line"))


def read_matrix_files(spark: SparkSession, matrix_path: str, axis_path: str) -> DataFrame:
    """Long cells from a matrix JSON and its axis CSV, paired by position.

    Rejects files whose label count differs from the matrix size, or a
    matrix that is not square.
    """
    doc = spark.read.text(matrix_path, wholetext=True)
    rows = doc.select(F.posexplode(F.from_json("value", "array<array<bigint>>")).alias("src_idx", "row"))
    cells = (rows.select(F.col("src_idx").cast("int").alias("src_idx"),
                         F.posexplode("row").alias("dst_idx", "bytes"))
             .withColumn("dst_idx", F.col("dst_idx").cast("int")))
    labels = (spark.read.options(**CSV_READ_OPTIONS).schema("name string").csv(axis_path)
              .select(F.monotonically_increasing_id().alias("_order"), "name"))
    n_labels = labels.count()
    shape = rows.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("row")).alias("lo"),
                     F.max(F.size("row")).alias("hi")).first()
    if shape["n"] != n_labels or (shape["n"] and (shape["lo"] != n_labels or shape["hi"] != n_labels)):
        raise ValueError(f"{axis_path} has {n_labels} labels but {matrix_path} is "
                         f"{shape['n']} rows of {shape['lo']}..{shape['hi']} cells")
    positions = labels.select(
        (F.row_number().over(Window.orderBy("_order")) - 1).cast("int").alias("idx"), "name")
    pos = F.broadcast(positions)
    src = pos.select(F.col("idx").alias("src_idx"), F.col("name").alias("src"))
    dst = pos.select(F.col("idx").alias("dst_idx"), F.col("name").alias("dst"))
    return (cells.join(src, "src_idx").join(dst, "dst_idx")
            .select("src_idx", "dst_idx", "src", "dst", "bytes"))


def read_published(spark: SparkSession, version: str) -> DataFrame:
    """Long cells of one published version."""
    return read_matrix_files(spark, f"{version}/{MATRIX_FILE}", f"{version}/{AXIS_FILE}")
