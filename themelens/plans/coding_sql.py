"""DuckDB statements of the coding-log and reply queries, compared with the Spark jobs in tests."""

from __future__ import annotations

from themelens.plans.trace_sql import RECORDS_CTE, SENTENCES_CTE, strip_sql


def newlines_stripped(expr: str) -> str:
    """CR and LF replaced by spaces, then stripped."""
    return strip_sql(f"replace(replace({expr}, chr(13), ' '), chr(10), ' ')")


CODING_CTE = "WITH" + SENTENCES_CTE + "," + RECORDS_CTE + f""",
pending AS (
  SELECT s.job_id, s.line_id, s.line_no, s.text FROM sentences s
  WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.line_id = s.line_id)
),
reply_json AS (
  SELECT batch_id, attempt, sent_at, line_ids, reply, error,
         CASE WHEN reply IS NOT NULL AND json_valid(reply) THEN CAST(reply AS JSON) END AS j
  FROM coding_replies
),
attempts AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM reply_json
),
raw_items AS (
  SELECT a.batch_id, a.attempt, CAST(it.key AS INTEGER) AS item_pos, it.value AS item
  FROM attempts a, json_each(CASE WHEN json_type(a.j, '$.items') = 'ARRAY'
                                  THEN json_extract(a.j, '$.items') END) it
  WHERE a.ok
),
items AS (
  SELECT batch_id, attempt, {strip_sql("item ->> '$.line_id'")} AS line_id,
         CASE WHEN json_type(item, '$.sentence') = 'VARCHAR'
              THEN {strip_sql("item ->> '$.sentence'")} END AS sentence,
         CASE WHEN json_type(item, '$.codes') = 'ARRAY'
              THEN list_transform(list_filter(json_extract(item, '$.codes[*]'),
                                              lambda e: json_type(e) = 'VARCHAR'),
                                  lambda e: e ->> '$')
              ELSE CAST([] AS VARCHAR[]) END AS codes,
         item_pos
  FROM raw_items
  WHERE json_type(item) = 'OBJECT' AND {strip_sql("coalesce(item ->> '$.line_id', '')")} <> ''
  QUALIFY row_number() OVER (PARTITION BY batch_id, attempt,
                                          {strip_sql("item ->> '$.line_id'")}
                             ORDER BY item_pos DESC) = 1
),
first_success AS (
  SELECT * FROM attempts WHERE ok
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt) = 1
),
requested AS (
  SELECT f.batch_id, f.attempt, f.sent_at, CAST(i - 1 AS INTEGER) AS line_pos,
         {strip_sql('f.line_ids[i]')} AS line_id
  FROM (SELECT *, unnest(generate_series(1, len(line_ids))) AS i FROM first_success) f
),
reconciled AS (
  SELECT q.batch_id, q.line_id,
         coalesce(it.sentence, {newlines_stripped('s.text')}, '') AS sentence,
         coalesce(it.codes, CAST([] AS VARCHAR[])) AS codes,
         q.sent_at, q.line_pos
  FROM requested q
  LEFT JOIN items it ON it.batch_id = q.batch_id AND it.attempt = q.attempt
                    AND it.line_id = q.line_id
  LEFT JOIN sentences s ON s.line_id = q.line_id
)"""

PENDING_SENTENCES_SQL = CODING_CTE + "\nSELECT * FROM pending"

DISTINCT_PENDING_TEXTS_SQL = CODING_CTE + f"""
SELECT {newlines_stripped('text')} AS text, list_sort(list(line_id)) AS line_ids, count(*) AS n
FROM pending GROUP BY 1"""

PARSE_REPLIES_SQL = CODING_CTE + "\nSELECT batch_id, attempt, line_id, sentence, codes FROM items"

RECONCILE_REPLIES_SQL = CODING_CTE + "\nSELECT batch_id, line_id, sentence, codes FROM reconciled"

MERGE_CODING_REPLIES_SQL = CODING_CTE + """,
all_records AS (
  SELECT line_id, sentence, codes, 'log' AS source, 0 AS part, entry_id AS k1,
         NULL::TIMESTAMP AS k2, NULL::VARCHAR AS k3, NULL::INTEGER AS k4
  FROM records WHERE line_id IS NOT NULL
  UNION ALL
  SELECT line_id, sentence, codes, 'reply', 1, NULL, sent_at, batch_id, line_pos
  FROM reconciled
)
SELECT line_id, sentence, codes, source FROM all_records
QUALIFY row_number() OVER (PARTITION BY line_id
                           ORDER BY part DESC, k1 DESC, k2 DESC, k3 DESC, k4 DESC) = 1"""

FAILED_BATCHES_SQL = CODING_CTE + """,
failed AS (
  SELECT batch_id FROM attempts GROUP BY batch_id HAVING NOT bool_or(ok)
),
last_attempt AS (
  SELECT * FROM attempts QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC) = 1
)
SELECT f.batch_id, (SELECT count(*) FROM attempts a WHERE a.batch_id = f.batch_id) AS attempts,
       CASE WHEN l.reply IS NOT NULL AND NOT l.ok THEN 'unparseable reply' ELSE l.error END
         AS last_error,
       CAST(len(l.line_ids) AS BIGINT) AS lines
FROM failed f JOIN last_attempt l ON l.batch_id = f.batch_id"""

CODING_PROGRESS_SQL = CODING_CTE + """
SELECT (SELECT count(*) FROM sentences) AS sentences,
       (SELECT count(*) FROM sentences s
        WHERE EXISTS (SELECT 1 FROM records r WHERE r.line_id = s.line_id)) AS logged,
       (SELECT count(*) FROM pending) AS pending,
       (SELECT count(DISTINCT line_id) FROM records r WHERE line_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM sentences s WHERE s.line_id = r.line_id)) AS unknown_ids,
       (SELECT count(*) FROM (SELECT line_id FROM records WHERE line_id IS NOT NULL
                              GROUP BY line_id HAVING count(*) >= 2)) AS relogged,
       (SELECT count(*) FROM records) AS records,
       (SELECT count(*) FROM log_json WHERE NOT coalesce(json_type(j) = 'OBJECT', false))
         AS quarantined"""

REPEATED_LOG_LINES_SQL = CODING_CTE + """
SELECT line_id, count(*) AS records, min(entry_id) AS first_entry, max(entry_id) AS last_entry,
       count(DISTINCT codes) > 1 AS codes_differ
FROM records WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) >= 2"""

POSTINGS_CHECKS_SQL = "WITH" + SENTENCES_CTE + f"""
SELECT (SELECT count(*) FROM postings) AS rows,
       (SELECT count(DISTINCT id) FROM postings) AS distinct_ids,
       (SELECT count(*) FROM postings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings))
         AS exact_repeats,
       (SELECT count(*) FROM (SELECT id FROM postings GROUP BY id
                              HAVING count(DISTINCT fetched_at) >= 2)) AS refetched_ids,
       count(*) FILTER (WHERE description IS NULL) AS null_descriptions,
       count(*) FILTER (WHERE description IS NOT NULL AND {strip_sql('description')} = '')
         AS blank_descriptions,
       count(*) FILTER (WHERE job_title IS NULL) AS null_titles
FROM current_postings"""

# The deterministic stand-in model echoes each request line's text and codes it by
# the tokens between runs of space , . ; ! ? that are exactly six ASCII letters.
STAND_IN_CODES = ("list_filter(regexp_split_to_array({text}, '[ ,.;!?]+'), "
                  "lambda t: regexp_full_match(t, '[A-Za-z]{{6}}'))")

CODE_SENTENCES_SQL = CODING_CTE + f""",
requested_text AS (
  SELECT line_id, {newlines_stripped('text')} AS sentence FROM pending
)
SELECT line_id, sentence, {STAND_IN_CODES.format(text='sentence')} AS codes
FROM requested_text"""
