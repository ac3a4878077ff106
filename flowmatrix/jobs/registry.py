"""Registry jobs: stacking, the latest row per AS, names, flags and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmatrix.jobs.common import tables
from flowmatrix.jobs.report_sql import DIMENSION_CTES, HANDLE, KEYWORDS
from flowmatrix.operators import registry as reg


def _stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return reg.stack_registries(t.asn_public, t.asn_private)


def stacked_registries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both registries read by column name and stacked with precedence and line order."""
    return _stacked(spark, tables_dir)


def latest_asn_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current registry row per AS: private beats public, a later line beats an earlier."""
    return reg.latest_per_asn(_stacked(spark, tables_dir))


def asn_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, research-flagged AS dimension (lazy; the build job also publishes it)."""
    return reg.build_dimension(tables(spark, tables_dir).asn_public,
                               tables(spark, tables_dir).asn_private)


def duplicate_asn_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AS numbers on more than one registry line, counted per list."""
    return reg.duplicate_asn_keys(_stacked(spark, tables_dir))


def institution_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every AS with its institution label."""
    return reg.institution_labels(asn_dimension(spark, tables_dir))


def asn_label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels shared by several AS numbers, which merge in the matrix."""
    return reg.label_collisions(institution_labels(spark, tables_dir))


def research_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Research flag of each distinct registry name."""
    return reg.name_flags(_stacked(spark, tables_dir))


def stripped_as_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct registry name with its handle removed once and twice."""
    return reg.stripped_names(_stacked(spark, tables_dir))


STACKED_REGISTRIES_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM stacked"
LATEST_ASN_ROWS_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM latest"
ASN_DIMENSION_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM asn_data"
DUPLICATE_ASN_KEYS_SQL = f"""WITH {DIMENSION_CTES}
SELECT as_number, count(*) FILTER (WHERE source_rank = 0) AS n_public,
       count(*) FILTER (WHERE source_rank = 1) AS n_private
FROM stacked WHERE as_number IS NOT NULL GROUP BY as_number HAVING count(*) > 1"""
INSTITUTION_LABELS_SQL = f"WITH {DIMENSION_CTES} SELECT as_number, label FROM ends"
ASN_LABEL_COLLISIONS_SQL = f"""WITH {DIMENSION_CTES}
SELECT label, count(*) AS n_as, list_sort(list(as_number)) AS as_numbers
FROM ends GROUP BY label HAVING count(*) > 1"""
RESEARCH_FLAGS_SQL = f"""WITH {DIMENSION_CTES}
SELECT as_name, CASE WHEN regexp_matches(lower(coalesce(as_name, 'nan')), '{KEYWORDS}') THEN 'Y' ELSE 'N' END
  AS flag
FROM (SELECT DISTINCT as_name FROM stacked) t"""
STRIPPED_AS_NAMES_SQL = f"""WITH {DIMENSION_CTES}
SELECT as_name, regexp_replace(as_name, '{HANDLE}', '') AS stripped_once,
       regexp_replace(regexp_replace(as_name, '{HANDLE}', ''), '{HANDLE}', '') AS stripped_twice
FROM (SELECT DISTINCT as_name FROM stacked WHERE as_name IS NOT NULL) t"""
