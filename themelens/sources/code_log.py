"""The append-only coding log: raw JSON lines to typed records.

Each log line is parsed into a Variant with :func:`json_object`; field
types are checked on the Variant so that a number in ``codes`` is dropped
instead of being turned into the string ``"1"``. Lines that are neither blank
nor a JSON object go to the quarantine side table. Everything is row-local:
parsing adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.functions.json import allow_repeated_keys, json_object
from themelens.functions.text import is_blank


class CorruptLogLineError(ValueError):
    """Raised in strict mode when the log holds a line that is not a JSON object."""


def variant_string(v: Column, path: str) -> Column:
    """The string value at ``path``; null when missing or not a JSON string."""
    field = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def variant_string_array(v: Column, path: str) -> Column:
    """The string elements of the JSON array at ``path`` in order; [] when not an array."""
    arr = F.try_variant_get(v, path, "array<variant>")
    strings = F.transform(
        F.filter(arr, lambda e: F.schema_of_variant(e) == "STRING"),
        lambda e: F.variant_get(e, "$", "string"),
    )
    return F.coalesce(strings, F.array().cast("array<string>"))


def _parsed(code_log: DataFrame) -> DataFrame:
    """The log with ``_blank`` and the line as the Variant ``_v``, null unless it is a JSON object."""
    return allow_repeated_keys(code_log).select("*", F.coalesce(is_blank("line"), F.lit(True)).alias("_blank"),
                           json_object("line").alias("_v"))


def _keep(parsed: DataFrame, cond: Column, fields: dict[str, Column],
          passthrough: list[str], order: list[str]) -> DataFrame:
    """Rows where ``cond`` holds: the ``passthrough`` columns and the computed ``fields``.

    The filter is on the output of a generator (``explode_outer`` of a one-element
    array), so the optimizer cannot push the parsing below an earlier repartition
    of the raw lines: the JSON is parsed once, in parallel. The array is a column
    of its own, as a generator's input does not run in generated code. Pass-through
    columns stay outside the generator, so a column no later step reads is pruned
    from the scan.
    """
    row = F.struct(F.lit(True).alias("_ok"), *[c.alias(n) for n, c in fields.items()])
    rows = parsed.select(*passthrough, F.when(cond, F.array(row)).alias("_rows"))
    picked = rows.select(*passthrough, F.explode_outer("_rows").alias("_r"))
    out = picked.where(F.col("_r").isNotNull())
    cols = {n: F.col(n) for n in passthrough}
    cols.update({n: F.col(f"_r.{n}") for n in fields})
    return out.select(*[cols[n].alias(n) for n in order])


def code_log_quarantine(code_log: DataFrame) -> DataFrame:
    """Log lines that are not blank and do not parse as a JSON object, as stored."""
    names = ["entry_id", "run_id", "written_at", "line"]
    return _keep(_parsed(code_log), ~F.col("_blank") & F.col("_v").isNull(), {}, names,
                 names)


def corrupt_lines(code_log: DataFrame) -> DataFrame:
    """``written_at, corrupt`` for every log line, blank ones included; ``corrupt`` lines are those in quarantine."""
    return _parsed(code_log).select("written_at", (~F.col("_blank") & F.col("_v").isNull()).alias("corrupt"))


def load_code_log(code_log: DataFrame, strict: bool = False, keep: tuple[str, ...] = (),
                  with_sentence: bool = True) -> DataFrame:
    """Parse log lines into ``entry_id, run_id, line_id, sentence, codes`` and the columns in ``keep``.

    Without ``with_sentence`` the logged sentences are not read out of the lines.

    Blank lines are skipped; corrupt lines are left out (see
    :func:`code_log_quarantine`). With ``strict`` the call fails on the first
    corrupt line, if any exists. Repeated ``line_id`` values stay separate rows.
    """
    if strict:
        first = code_log_quarantine(code_log).agg(F.min("entry_id")).first()[0]
        if first is not None:
            raise CorruptLogLineError(f"corrupt log line at entry_id {first}")
    v = F.col("_v")
    fields = {"line_id": variant_string(v, "$.line_id"),
              **({"sentence": variant_string(v, "$.sentence")} if with_sentence else {}),
              "codes": variant_string_array(v, "$.codes")}
    return _keep(_parsed(code_log), ~F.col("_blank") & v.isNotNull(), fields,
                 ["entry_id", "run_id", *keep],
                 ["entry_id", "run_id", *fields, *keep])


def read_code_log_lines(spark, path: str, run_id: str | None = None) -> DataFrame:
    """A JSON-lines log file or folder as raw log rows: entry_id, run_id, written_at, line.

    ``entry_id`` follows the order of lines within and across the files
    (``monotonically_increasing_id`` grows with the split and the position in
    it), so "later line wins" rules keep working. ``run_id`` defaults to the
    file name; ``written_at`` is unknown for plain files and left null.
    """
    raw = spark.read.text(path).withColumnRenamed("value", "line")
    run = F.lit(run_id) if run_id is not None else F.element_at(
        F.split(F.input_file_name(), "/"), -1)
    return raw.select(F.monotonically_increasing_id().alias("entry_id"), run.alias("run_id"),
                      F.lit(None).cast("timestamp").alias("written_at"), "line")
