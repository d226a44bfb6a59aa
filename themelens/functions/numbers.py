"""Percentages and report labels.

Two rounding rules appear in the reports:

* pair and prevalence tables round ``10 * x`` to the nearest integer with
  halves to even, on the double value (``rint``), as NumPy does;
* profile and category tables round the exact binary value of ``x`` to one
  decimal, as Python's ``round`` and ``'%.1f'`` do. Java's ``DecimalFormat``
  (behind ``format_number``) rounds the exact binary value too, so
  ``format_number`` followed by a cast gives the same digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str | int) -> Column:
    if isinstance(col, Column):
        return col
    if isinstance(col, str):
        return F.col(col)
    return F.lit(col)


def share(part: Column | str, whole: Column | str | int) -> Column:
    """``100 * part / whole`` in double precision; null when ``whole`` is 0."""
    return F.try_divide(F.lit(100.0) * _c(part).cast("double"), _c(whole).cast("double"))


def round_half_even(x: Column, decimals: int = 1) -> Column:
    """Round by ``rint(x * 10**d) / 10**d`` (halves to even on the double)."""
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct_half_even(part: Column | str, whole: Column | str | int, decimals: int = 1) -> Column:
    return round_half_even(share(part, whole), decimals)


def round_exact_one_decimal(x: Column) -> Column:
    """Round the exact binary value of ``x`` to one decimal (6.25 -> 6.2, 0.05 -> 0.1)."""
    return F.regexp_replace(F.format_number(x, 1), ",", "").cast("double")


def pct_exact(part: Column | str, whole: Column | str | int) -> Column:
    return round_exact_one_decimal(share(part, whole))


def count_label(count: Column | str, pct: Column | str) -> Column:
    """``3,255 / 96.6%``: the count with thousands commas and the share with one decimal."""
    return F.concat(
        F.format_number(_c(count), 0),
        F.lit(" / "),
        F.format_number(F.coalesce(_c(pct), F.lit(0.0)), 1),
        F.lit("%"),
    )
