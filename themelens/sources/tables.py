"""Reading the input tables.

Tables are Parquet files or folders named ``<name>.parquet`` under a tables
folder. Column pruning and filters reach the scan because every reader returns
the plain ``spark.read.parquet`` relation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """Raised when an input lacks a column that a job needs."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str,
               required: Iterable[str] = ()) -> DataFrame:
    """Read ``<name>.parquet`` from a tables folder and check its required columns."""
    return require_columns(spark.read.parquet(table_path(tables_dir, name)), required, name)


POSTINGS_REQUIRED = ("id", "job_title", "description")
CODE_LOG_REQUIRED = ("entry_id", "run_id", "line")
TAXONOMIES_REQUIRED = ("taxonomy_id", "level", "form", "body")
REPLIES_REQUIRED = ("batch_id", "attempt", "line_ids", "reply", "error")
REVIEW_REQUIRED = ("record_id", "job_id", "line_id", "codes")
CATEGORY_RULES_REQUIRED = ("section", "category", "pattern", "rule_pos")
PROFILE_RULES_REQUIRED = ("profile", "main_themes", "theme_any", "sub_any_groups", "rule_pos")
