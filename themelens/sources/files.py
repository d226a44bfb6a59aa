"""Writers for the job outputs: Parquet tables, headered CSV reports, JSON lines and text.

CSV options are chosen so that fields round-trip: quotes are doubled, values
are never trimmed, empty strings stay empty strings and embedded newlines are
quoted. Small reports (bounded by the number of rules, labels or pairs) are
written as one ordered part file; large tables keep their partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, headings: Sequence[tuple[str, str]] | None = None,
              order_by: Sequence = (), bom: bool = False, single_file: bool = True,
              mode: str = "overwrite") -> None:
    """Write a headered CSV report.

    ``order_by`` names columns of ``df`` (they need not be exported).
    ``headings`` maps columns to report headings in output order. ``bom`` puts
    a byte-order mark before the first heading. ``single_file`` writes one
    ordered part; use it only for outputs whose size is bounded. Otherwise the
    rows are globally sorted across part files, read in name order.
    """
    if single_file:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    else:
        out = df.orderBy(*order_by) if order_by else df
    pairs = list(headings) if headings else [(c, c) for c in df.columns]
    if bom:
        pairs[0] = (pairs[0][0], BOM + pairs[0][1])
    out = out.select([F.col(c).alias(h) for c, h in pairs])
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Read a headered CSV (such as one written by :func:`write_csv`) as strings.

    A leading BOM is dropped from the first heading, and the call fails when
    a ``required`` column is missing. Columns are bound by heading, never by
    position; cast them by name afterwards.
    """
    from themelens.sources.tables import require_columns
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    first = df.columns[0]
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return require_columns(df, required, path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines with non-ASCII characters written as-is."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """One value per line, sorted.

    The sort is a range-partitioned global sort, so part files read in name
    order give the sorted list without funnelling it through one task.
    """
    df.select(column).orderBy(column).write.mode(mode).text(path)
