"""DuckDB statements of the streaming jobs' final tables.

Once a stream has consumed its whole feed, each job's table equals the batch
job over the same tables, so the statements are the batch ones.
"""

from __future__ import annotations

from themelens.plans.coding_sql import STAND_IN_CODES, newlines_stripped
from themelens.plans.reports_sql import THEME_COOCCURRENCE_SQL
from themelens.plans.trace_sql import (SENTENCE_PIECES, BUILD_TRACE_SQL, CURRENT_POSTINGS_SQL,
                                       LOAD_CODE_LOG_SQL, RECORDS_CTE, SENTENCES_CTE)

STREAM_CURRENT_POSTINGS_SQL = CURRENT_POSTINGS_SQL

STREAM_CODE_LOG_SQL = LOAD_CODE_LOG_SQL

STREAM_TRACE_SQL = BUILD_TRACE_SQL

STREAM_THEME_COOCCURRENCE_SQL = THEME_COOCCURRENCE_SQL

# Streamed postings: a sentence id is coded from its text in the earliest fetch that
# has it, and kept when the current postings still have that id and the log lacks it.
STREAM_CODE_SENTENCES_SQL = "WITH" + SENTENCES_CTE + "," + RECORDS_CTE + f""",
all_fetch_sentences AS (
  SELECT p.id AS job_id, p.fetched_at, p.description FROM postings p
),
fetch_lists AS (
  SELECT job_id, fetched_at,
         CASE WHEN description IS NULL THEN [''] ELSE {SENTENCE_PIECES} END AS pieces
  FROM all_fetch_sentences
),
fetch_pieces AS (
  SELECT job_id, fetched_at, pieces, unnest(generate_series(1, len(pieces))) AS i
  FROM fetch_lists
),
first_seen AS (
  SELECT CAST(job_id AS VARCHAR) || '_' || CAST(i - 1 AS VARCHAR) AS line_id,
         arg_min(pieces[i], fetched_at) AS text
  FROM fetch_pieces GROUP BY 1
),
coded AS (
  SELECT f.line_id, {newlines_stripped('f.text')} AS sentence
  FROM first_seen f
  WHERE f.line_id IN (SELECT line_id FROM sentences)
    AND f.line_id NOT IN (SELECT line_id FROM records WHERE line_id IS NOT NULL)
)
SELECT line_id, sentence, {STAND_IN_CODES.format(text='sentence')} AS codes FROM coded"""
