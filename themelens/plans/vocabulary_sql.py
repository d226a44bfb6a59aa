"""DuckDB statements of the vocabulary and taxonomy checks, compared with the Spark jobs in tests."""

from __future__ import annotations

from themelens.plans.trace_sql import EDGES_CTE, RECORDS_CTE, WS, strip_sql

VOCABULARY_CTE = "WITH" + RECORDS_CTE + "," + EDGES_CTE + f""",
occurrences AS (
  SELECT r.entry_id, c.code FROM records r, LATERAL (SELECT unnest(r.codes) AS code) c
),
code_frequencies AS (
  SELECT code, count(*) AS n FROM occurrences GROUP BY code
),
frequent_codes AS (
  SELECT code, n FROM code_frequencies WHERE n >= 10
),
stripped AS (
  SELECT {strip_sql('code')} AS code FROM occurrences WHERE {strip_sql('code')} <> ''
),
stripped_counts AS (
  SELECT code, count(*) AS n FROM stripped GROUP BY code
),
document_groups AS (
  SELECT taxonomy_id, count(*) AS groups FROM all_groups GROUP BY taxonomy_id
)"""

CODE_FREQUENCIES_SQL = VOCABULARY_CTE + "\nSELECT * FROM code_frequencies"

FREQUENT_CODES_SQL = VOCABULARY_CTE + "\nSELECT * FROM frequent_codes ORDER BY code"

DISTINCT_CODES_SQL = VOCABULARY_CTE + "\nSELECT code FROM stripped_counts ORDER BY code"

VOCABULARY_SUMMARY_SQL = VOCABULARY_CTE + """
SELECT sum(n) AS occurrences, count(*) AS distinct,
       count(*) FILTER (WHERE n >= 10) AS kept_codes,
       coalesce(sum(n) FILTER (WHERE n >= 10), 0) AS kept_occurrences,
       count(*) FILTER (WHERE n < 10) AS removed_codes,
       coalesce(sum(n) FILTER (WHERE n < 10), 0) AS removed_occurrences,
       coalesce((SELECT groups FROM document_groups WHERE taxonomy_id = 'run-subthemes'), 0)
         AS subthemes,
       coalesce((SELECT groups FROM document_groups WHERE taxonomy_id = 'run-themes'), 0)
         AS themes
FROM stripped_counts"""

VOCABULARY_REPORT_SQL = VOCABULARY_SUMMARY_SQL

CODE_VARIANT_GROUPS_SQL = VOCABULARY_CTE + f""",
keyed AS (
  SELECT regexp_replace(lower({strip_sql('code')}), '{WS}+', ' ', 'g') AS key, code, n
  FROM code_frequencies
)
SELECT key, list_sort(list(code)) AS variants, sum(n) AS n
FROM keyed WHERE key <> '' GROUP BY key HAVING count(*) >= 2"""


def _audit(taxonomy_id: str, expected: str, min_groups: int, max_groups: int,
           size_bad: str) -> str:
    return f"""
SELECT '{taxonomy_id}' AS taxonomy_id, 'missing' AS finding, x.member AS subject, 1 AS value
FROM ({expected}) x
WHERE x.member NOT IN (SELECT member FROM edges WHERE taxonomy_id = '{taxonomy_id}')
UNION ALL
SELECT '{taxonomy_id}', 'invented', e.member, 1
FROM (SELECT DISTINCT member FROM edges WHERE taxonomy_id = '{taxonomy_id}') e
WHERE e.member NOT IN (SELECT member FROM ({expected}))
UNION ALL
SELECT '{taxonomy_id}', 'repeated', member, count(*)
FROM edges WHERE taxonomy_id = '{taxonomy_id}' GROUP BY member HAVING count(*) >= 2
UNION ALL
SELECT '{taxonomy_id}', 'group_count', NULL, groups FROM document_groups
WHERE taxonomy_id = '{taxonomy_id}' AND (groups < {min_groups} OR groups > {max_groups})
UNION ALL
SELECT '{taxonomy_id}', 'group_size', g.parent, count(DISTINCT e.member)
FROM all_groups g LEFT JOIN edges e ON e.taxonomy_id = g.taxonomy_id AND e.parent = g.parent
WHERE g.taxonomy_id = '{taxonomy_id}'
GROUP BY g.parent HAVING {size_bad}"""


AUDIT_TAXONOMY_SQL = (
    VOCABULARY_CTE
    + _audit("run-subthemes", "SELECT DISTINCT code AS member FROM frequent_codes", 15, 30,
             "count(DISTINCT e.member) < 2 OR count(DISTINCT e.member) > 500")
    + "\nUNION ALL"
    + _audit("run-themes", "SELECT DISTINCT parent AS member FROM all_groups "
             "WHERE taxonomy_id = 'run-subthemes'", 3, 8, "count(DISTINCT e.member) < 2"))
