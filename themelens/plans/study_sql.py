"""DuckDB statements of whole studies, refreshed traces and comparisons of codings, for the tests."""

from __future__ import annotations

from themelens.plans.coding_sql import CODING_CTE, STAND_IN_CODES, newlines_stripped
from themelens.plans.review_sql import normalized
from themelens.plans.trace_sql import EDGES_CTE, LABEL_SETS_CTE, LOOKUP_CTE, RECORDS_CTE, SENTENCES_CTE, WS, strip_sql


def comparable(expr: str) -> str:
    """One space for each run of white space, stripped, and without closing punctuation."""
    one_spaced = strip_sql(f"regexp_replace({expr}, '{WS}+', ' ', 'g')")
    return f"regexp_replace({one_spaced}, '[ .!?]+$', '')"


RUN_STUDY_SQL = "WITH" + SENTENCES_CTE + f""",
coded AS (
  SELECT *, {STAND_IN_CODES.format(text=newlines_stripped('text'))} AS codes FROM sentences
),
code_rows AS (
  SELECT *, unnest(CASE WHEN len(codes) = 0 THEN [NULL] ELSE generate_series(1, len(codes)) END) AS k FROM coded
),
frequent AS (
  SELECT code, upper(code[1]) AS subtheme FROM (SELECT unnest(codes) AS code FROM coded)
  GROUP BY code HAVING count(*) >= 10
)
SELECT c.job_id, c.line_id, c.line_no, CAST(c.k - 1 AS INTEGER) AS code_pos, c.text AS sentence, c.codes[c.k] AS code,
       f.subtheme, CAST((ascii(f.subtheme) - 64) % 5 AS VARCHAR) AS theme
FROM code_rows c LEFT JOIN frequent f ON f.code = c.codes[c.k]"""

REFRESH_TRACE_SQL = CODING_CTE + "," + EDGES_CTE + "," + LOOKUP_CTE + f""",
everything AS (
  SELECT line_id, sentence, codes, 0 AS part, entry_id AS k1, NULL::TIMESTAMP AS k2, NULL::VARCHAR AS k3, NULL::INTEGER AS k4
  FROM records
  UNION ALL
  SELECT line_id, sentence, codes, 1, NULL, sent_at, batch_id, line_pos FROM reconciled
),
placed AS (
  SELECT *, regexp_replace(line_id, '_[^_]*$', '') AS posting, {comparable('sentence')} AS same
  FROM everything WHERE contains(line_id, '_') AND sentence IS NOT NULL
),
best AS (
  SELECT s.job_id, s.line_id, s.line_no, s.text, p.part IS NOT NULL AS found, coalesce(p.codes, CAST([] AS VARCHAR[])) AS codes
  FROM sentences s LEFT JOIN placed p ON p.posting = CAST(s.job_id AS VARCHAR) AND p.same = {comparable('s.text')}
  QUALIFY row_number() OVER (PARTITION BY s.line_id ORDER BY coalesce(p.line_id = s.line_id, false) DESC,
                             p.part DESC NULLS LAST, p.k1 DESC, p.k2 DESC, p.k3 DESC, p.k4 DESC) = 1
),
code_rows AS (
  SELECT *, unnest(CASE WHEN len(codes) = 0 THEN [NULL] ELSE generate_series(1, len(codes)) END) AS k FROM best
)
SELECT c.job_id, c.line_id, c.line_no, CAST(c.k - 1 AS INTEGER) AS code_pos, c.text AS sentence, c.codes[c.k] AS code,
       st.last_parent AS subtheme, th.last_parent AS theme,
       CASE WHEN NOT c.found THEN 'pending' WHEN len(c.codes) = 0 THEN 'empty' ELSE 'coded' END AS status
FROM code_rows c
LEFT JOIN lookup st ON st.taxonomy_id = 'run-subthemes' AND st.member = c.codes[c.k]
LEFT JOIN lookup th ON th.taxonomy_id = 'run-themes' AND th.member = st.last_parent"""

INCONSISTENT_CODINGS_SQL = "WITH" + RECORDS_CTE + f""",
codings AS (
  SELECT {comparable('sentence')} AS text,
         list_sort(list_distinct(list_filter(list_transform(codes, lambda c: {normalized('c')}), lambda c: c <> ''))) AS codes,
         count(*) AS n
  FROM records WHERE sentence IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY n DESC, codes) AS place FROM codings
)
SELECT text, CAST(sum(n) AS BIGINT) AS records, count(*) AS codings, any_value(codes) FILTER (WHERE place = 1) AS main_codes,
       any_value(n) FILTER (WHERE place = 1) AS main_records
FROM ranked GROUP BY text HAVING count(*) > 1"""

# Bundles of exactly three subthemes; larger ones have no fixed number of joins.
SUBTHEME_TRIPLES_SQL = LABEL_SETS_CTE + """,
carried AS (SELECT job_id, unnest(subthemes) AS s FROM label_sets),
own AS (SELECT s, count(*) / (SELECT postings FROM totals) AS share FROM carried GROUP BY s),
triples AS (
  SELECT a.s AS a, b.s AS b, c.s AS c, count(*) AS postings
  FROM carried a JOIN carried b ON b.job_id = a.job_id AND b.s > a.s JOIN carried c ON c.job_id = a.job_id AND c.s > b.s
  GROUP BY ALL HAVING 100 * count(*) >= (SELECT postings FROM totals)
)
SELECT concat_ws(' + ', t.a, t.b, t.c) AS bundle, [t.a, t.b, t.c] AS subthemes, t.postings,
       t.postings / (SELECT postings FROM totals) / (x.share * y.share * z.share) AS lift
FROM triples t JOIN own x ON x.s = t.a JOIN own y ON y.s = t.b JOIN own z ON z.s = t.c"""
