"""The raw postings feed: one current row per posting, and feed checks.

Postings are fetched repeatedly; the fetch with the greatest ``fetched_at``
is current. Rows equal in ``(id, fetched_at)`` are copies, so picking the
maximum is deterministic whatever the row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themelens.functions.text import is_blank
from themelens.sources.tables import POSTINGS_REQUIRED, require_columns

POSTING_COLUMNS = ("id", "job_title", "description", "employer", "board",
                   "posted_at", "fetched_at")


def current_postings(postings: DataFrame,
                     columns: tuple[str, ...] = POSTING_COLUMNS) -> DataFrame:
    """One row per distinct ``id``: the fetch with the greatest ``fetched_at``.

    A ``max_by`` aggregation with map-side partial aggregation: each task
    keeps only the latest fetch per id before the shuffle, so repeated fetches
    never cross the network twice. ``columns`` limits what is carried (and so
    what the scan reads), since the optimizer cannot prune fields inside the
    aggregated struct.
    """
    require_columns(postings, POSTINGS_REQUIRED, "postings")
    cols = [c for c in POSTING_COLUMNS if c in postings.columns
            and (c in columns or c in ("id", "fetched_at"))]
    rest = [c for c in cols if c != "id"]
    latest = (postings.groupBy("id")
              .agg(F.max_by(F.struct(*rest), F.col("fetched_at")).alias("_row")))
    return latest.select("id", *[F.col("_row")[c].alias(c) for c in rest])


def postings_checks(postings: DataFrame) -> DataFrame:
    """One row of feed checks: repeats, refetches, empty descriptions and titles.

    Everything comes from a single aggregation by ``id``: per id the number of
    rows, of distinct fetch times and the flags of its current fetch; a second,
    global aggregation folds those into one row. Since rows equal in
    ``(id, fetched_at)`` are copies, distinct whole rows are distinct
    ``(id, fetched_at)`` pairs.
    """
    require_columns(postings, POSTINGS_REQUIRED, "postings")
    flags = F.struct(
        F.col("description").isNull().alias("null_desc"),
        (F.col("description").isNotNull() & is_blank("description")).alias("blank_desc"),
        F.col("job_title").isNull().alias("null_title"))
    per_id = (postings.groupBy("id")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("fetched_at").alias("n_fetches"),
                   F.max_by(flags, F.col("fetched_at")).alias("cur")))
    return per_id.agg(
        F.sum("n_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        (F.sum("n_rows") - F.sum("n_fetches")).cast("long").alias("exact_repeats"),
        F.count_if(F.col("n_fetches") >= 2).cast("long").alias("refetched_ids"),
        F.count_if(F.col("cur.null_desc")).cast("long").alias("null_descriptions"),
        F.count_if(F.col("cur.blank_desc")).cast("long").alias("blank_descriptions"),
        F.count_if(F.col("cur.null_title")).cast("long").alias("null_titles"),
    )
