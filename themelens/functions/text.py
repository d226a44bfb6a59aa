"""Text expressions shared by every stage.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Whitespace follows Python's ``str.isspace`` set rather than
Java's ASCII ``\\s``, so that stripping agrees for non-breaking and ideographic
spaces as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace characters: tab, LF, VT, FF, CR, the four information
# separators U+001C-U+001F, space, NEL, NBSP, ogham space, U+2000-U+200A,
# line and paragraph separators, narrow NBSP, medium math space, ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000b\\f\\r\\u001c-\\u001f \\u0085\\u00a0\\u1680"
    "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


# The same characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace (Python ``str.strip``).

    ``btrim`` with a character set only looks at the two ends of the value,
    where a regular expression would scan and copy the whole string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def collapse_whitespace(col: Column | str) -> Column:
    """Replace every run of whitespace by one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " ")


def normalize_label(col: Column | str) -> Column:
    """Stripped, lower-cased, inner whitespace runs collapsed to one space."""
    return collapse_whitespace(F.lower(strip(col)))


def is_blank(col: Column | str) -> Column:
    """True when the value is empty or whitespace only (null stays null)."""
    return strip(col) == F.lit("")


def newlines_to_spaces(col: Column | str) -> Column:
    """Replace each CR and each LF by one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "\r\n", "  ")


def blank_to_empty(col: Column | str, do_strip: bool) -> Column:
    """Null becomes ''; with ``do_strip`` the value is also stripped."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.coalesce(c, F.lit(""))
    return strip(c) if do_strip else c


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")
