"""DuckDB statements of the review mapping queries, compared with the Spark jobs in tests."""

from __future__ import annotations

from themelens.plans.trace_sql import EDGES_CTE, LOOKUP_CTE, RECORDS_CTE, WS, strip_sql


def normalized(expr: str) -> str:
    """Stripped, lower-cased, inner whitespace runs collapsed to one space."""
    return f"regexp_replace(lower({strip_sql(expr)}), '{WS}+', ' ', 'g')"


REVIEW_CTE = "WITH" + EDGES_CTE + "," + LOOKUP_CTE + f""",
normalized_first AS (
  SELECT {normalized('member')} AS key,
         arg_min(parent, group_pos * 1000000 + member_pos) AS parent
  FROM edges WHERE taxonomy_id = 'review-subthemes' GROUP BY 1
),
review_codes AS (
  SELECT r.record_id, CAST(i - 1 AS INTEGER) AS code_pos, r.codes[i] AS code
  FROM (SELECT record_id, codes, unnest(generate_series(1, len(codes))) AS i
        FROM review_records WHERE codes IS NOT NULL) r
),
resolved AS (
  SELECT c.record_id, c.code_pos, c.code,
         coalesce(ex.first_parent, nf.parent) AS subtheme
  FROM review_codes c
  LEFT JOIN lookup ex ON ex.taxonomy_id = 'review-subthemes' AND ex.member = c.code
  LEFT JOIN normalized_first nf ON nf.key = {normalized('c.code')}
),
resolve_codes AS (
  SELECT r.record_id, r.code_pos, r.code, r.subtheme, th.last_parent AS theme,
         coalesce(r.subtheme <> '', false) AS matched
  FROM resolved r
  LEFT JOIN lookup th ON th.taxonomy_id = 'review-themes' AND th.member = r.subtheme
),
per_record AS (
  SELECT record_id,
         list(subtheme ORDER BY code_pos) FILTER (WHERE matched AND subtheme IS NOT NULL) AS subs,
         list(theme ORDER BY code_pos) FILTER (WHERE matched AND theme IS NOT NULL) AS ths
  FROM resolve_codes GROUP BY record_id
),
annotated AS (
  SELECT r.*,
         coalesce(list_filter(p.subs, lambda x, i: list_position(p.subs, x) = i),
                  CAST([] AS VARCHAR[])) AS subthemes,
         coalesce(list_filter(p.ths, lambda x, i: list_position(p.ths, x) = i),
                  CAST([] AS VARCHAR[])) AS themes
  FROM review_records r LEFT JOIN per_record p ON p.record_id = r.record_id
)"""

RESOLVE_CODES_SQL = REVIEW_CTE + "\nSELECT * FROM resolve_codes"

ANNOTATE_RECORDS_SQL = REVIEW_CTE + """
SELECT record_id, job_id, line_id, text, codes, coder, notes, coded_at, subthemes, themes
FROM annotated"""

MAP_REVIEW_RECORDS_SQL = ANNOTATE_RECORDS_SQL

MAPPING_COVERAGE_SQL = REVIEW_CTE + """
SELECT (SELECT count(*) FROM review_records) AS records, count(*) AS codes,
       count(*) FILTER (WHERE matched) AS matched, count(*) FILTER (WHERE NOT matched) AS unmatched,
       count(DISTINCT code) FILTER (WHERE NOT matched) AS distinct_unmatched
FROM resolve_codes"""

TOP_UNMATCHED_CODES_SQL = REVIEW_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, code) AS INTEGER) AS rank, code,
       count(*) AS n
FROM resolve_codes WHERE NOT matched GROUP BY code
ORDER BY rank LIMIT 50"""

REVIEW_CODE_AGREEMENT_SQL = "WITH" + RECORDS_CTE + f""",
latest AS (
  SELECT line_id, codes FROM records WHERE line_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY entry_id DESC) = 1
),
sets AS (
  SELECT r.record_id, r.line_id,
         list_sort(list_distinct(list_filter(list_transform(r.codes, lambda c: {normalized('c')}),
                                             lambda c: c <> ''))) AS human,
         list_sort(list_distinct(list_filter(list_transform(l.codes, lambda c: {normalized('c')}),
                                             lambda c: c <> ''))) AS model
  FROM review_records r JOIN latest l ON l.line_id = r.line_id
  WHERE r.codes IS NOT NULL
)
SELECT record_id, line_id, human, model, len(list_intersect(human, model)) AS both,
       CASE WHEN len(list_distinct(list_concat(human, model))) = 0 THEN 1.0
            ELSE len(list_intersect(human, model)) / len(list_distinct(list_concat(human, model)))
       END AS jaccard,
       human = model AS exact
FROM sets"""
