"""DuckDB statements of the trace stages, an independent check of the Spark plans.

Each ``*_SQL`` constant is one statement over the input tables registered as
views under their own names (``postings``, ``code_log``, ``taxonomies``). The
tests run them in DuckDB and compare the rows with the Spark jobs. Shared
``WITH`` parts are kept as ``*_CTE`` fragments so that every statement
derives the trace the same way.
"""

from __future__ import annotations

# Python's whitespace set (str.isspace) as an RE2 character class.
WS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
      "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def strip_sql(expr: str) -> str:
    """SQL that strips Python whitespace from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


CURRENT_POSTINGS_CTE = """
current_postings AS (
  SELECT id, job_title, description, employer, board, posted_at, fetched_at
  FROM postings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

_SANITIZED = ("replace(replace(replace(replace(replace(description, chr(13), ' '), chr(10), ' '), "
              "'\"', ''''), chr(8220), ''''), chr(8221), '''')")
_CUT = "chr(57344)"
FIRST_PIECES = (
    f"list_filter(list_transform(string_split(regexp_replace({strip_sql(_SANITIZED)}, "
    f"'([.!?]){WS}+', '\\1' || {_CUT}, 'g'), {_CUT}), lambda p: {strip_sql('p')}), lambda p: p <> '')")
SENTENCE_PIECES = (
    f"flatten(list_transform({FIRST_PIECES}, lambda p: CASE WHEN length(p) > 250 THEN "
    f"list_filter(list_transform(regexp_split_to_array(p, '[;,]| and | or '), "
    f"lambda q: {strip_sql('q')}), lambda q: q <> '') ELSE [p] END))")

SENTENCES_CTE = CURRENT_POSTINGS_CTE + f""",
sentence_lists AS (
  SELECT id AS job_id, job_title,
         CASE WHEN description IS NULL THEN [''] ELSE {SENTENCE_PIECES} END AS pieces
  FROM current_postings
),
sentence_positions AS (
  SELECT job_id, job_title, pieces, unnest(generate_series(1, len(pieces))) AS i
  FROM sentence_lists
),
sentences AS (
  SELECT job_id, CAST(job_id AS VARCHAR) || '_' || CAST(i - 1 AS VARCHAR) AS line_id,
         CAST(i - 1 AS INTEGER) AS line_no, pieces[i] AS text, job_title
  FROM sentence_positions
)"""

RECORDS_CTE = f"""
log_json AS (
  SELECT entry_id, run_id, written_at, line,
         CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
  FROM code_log
  WHERE {strip_sql('line')} <> ''
),
log_objects AS (
  SELECT * FROM log_json WHERE coalesce(json_type(j) = 'OBJECT', false)
),
records AS (
  SELECT entry_id, run_id,
         CASE WHEN json_type(j, '$.line_id') = 'VARCHAR' THEN j ->> '$.line_id' END AS line_id,
         CASE WHEN json_type(j, '$.sentence') = 'VARCHAR' THEN j ->> '$.sentence' END AS sentence,
         CASE WHEN json_type(j, '$.codes') = 'ARRAY'
              THEN list_transform(list_filter(json_extract(j, '$.codes[*]'),
                                              lambda e: json_type(e) = 'VARCHAR'), lambda e: e ->> '$')
              ELSE CAST([] AS VARCHAR[]) END AS codes
  FROM log_objects
)"""

EDGES_CTE = """
group_docs AS (
  SELECT t.taxonomy_id, t.level, g.id AS gid, g.value ->> '$.name' AS parent,
         json_extract(g.value, '$.members') AS members
  FROM taxonomies t, json_each(json_extract(t.body, '$.groups')) g
  WHERE t.form = 'groups'
),
map_docs AS (
  SELECT t.taxonomy_id, t.level, g.id AS gid, g.key AS parent, g.value AS members
  FROM taxonomies t, json_each(t.body) g
  WHERE t.form = 'map'
),
all_groups AS (
  SELECT taxonomy_id, level, parent, members,
         CAST(row_number() OVER (PARTITION BY taxonomy_id ORDER BY gid) - 1 AS INTEGER) AS group_pos
  FROM (SELECT * FROM group_docs UNION ALL SELECT * FROM map_docs)
),
edges AS (
  SELECT g.taxonomy_id, g.level, g.parent, m.value ->> '$' AS member, g.group_pos,
         CAST(m.key AS INTEGER) AS member_pos
  FROM all_groups g, json_each(g.members) m
)"""

LOOKUP_CTE = """
lookup AS (
  SELECT taxonomy_id, member,
         arg_min(parent, group_pos * 1000000 + member_pos) AS first_parent,
         arg_max(parent, group_pos * 1000000 + member_pos) AS last_parent,
         count(*) AS n_edges
  FROM edges GROUP BY taxonomy_id, member
)"""

TRACE_CTE = "WITH" + SENTENCES_CTE + "," + RECORDS_CTE + "," + EDGES_CTE + "," + LOOKUP_CTE + """,
attached AS (
  SELECT s.job_id, s.line_id, s.line_no, s.text, r.entry_id,
         coalesce(r.codes, CAST([] AS VARCHAR[])) AS codes
  FROM sentences s LEFT JOIN records r ON r.line_id = s.line_id
),
code_rows AS (
  SELECT job_id, line_id, line_no, entry_id, text, codes,
         unnest(CASE WHEN len(codes) = 0 THEN [NULL] ELSE generate_series(1, len(codes)) END) AS k
  FROM attached
),
trace AS (
  SELECT c.job_id, c.line_id, c.line_no, c.entry_id, CAST(c.k - 1 AS INTEGER) AS code_pos,
         c.text AS sentence, c.codes[c.k] AS code, st.last_parent AS subtheme, th.last_parent AS theme
  FROM code_rows c
  LEFT JOIN lookup st ON st.taxonomy_id = 'run-subthemes' AND st.member = c.codes[c.k]
  LEFT JOIN lookup th ON th.taxonomy_id = 'run-themes' AND th.member = st.last_parent
)"""


def clean_cte(strip: bool) -> str:
    """The ``clean`` part: trace text with nulls as '' and, with ``strip``, stripped."""
    def text(c: str) -> str:
        return strip_sql(f"coalesce({c}, '')") if strip else f"coalesce({c}, '')"
    name = "clean" if strip else "clean_unstripped"
    return f""",
{name} AS (
  SELECT job_id, {text('line_id')} AS line_id, line_no, entry_id, code_pos,
         {text('sentence')} AS sentence, {text('code')} AS code,
         {text('subtheme')} AS subtheme, {text('theme')} AS theme
  FROM trace
)"""


CLEAN_CTE = TRACE_CTE + clean_cte(True)

LABEL_SETS_CTE = CLEAN_CTE + """,
totals AS (
  SELECT count(DISTINCT job_id) AS postings, count(*) FILTER (WHERE code <> '') AS coded_rows
  FROM clean
),
label_sets AS (
  SELECT job_id,
         coalesce(list_sort(list_distinct(list(theme) FILTER (WHERE theme <> ''))),
                  CAST([] AS VARCHAR[])) AS themes,
         coalesce(list_sort(list_distinct(list(subtheme) FILTER (WHERE subtheme <> '' AND theme <> ''))),
                  CAST([] AS VARCHAR[])) AS subthemes
  FROM clean GROUP BY job_id
)"""

CURRENT_POSTINGS_SQL = "WITH" + CURRENT_POSTINGS_CTE + "\nSELECT * FROM current_postings"

SEGMENT_POSTINGS_SQL = "WITH" + SENTENCES_CTE + "\nSELECT * FROM sentences"

LOAD_CODE_LOG_SQL = "WITH" + RECORDS_CTE + "\nSELECT * FROM records"

CODE_LOG_QUARANTINE_SQL = "WITH" + RECORDS_CTE + """
SELECT entry_id, run_id, written_at, line FROM log_json
WHERE NOT coalesce(json_type(j) = 'OBJECT', false)"""

TAXONOMY_EDGES_SQL = "WITH" + EDGES_CTE + "\nSELECT * FROM edges"

TAXONOMY_LOOKUP_SQL = "WITH" + EDGES_CTE + "," + LOOKUP_CTE + "\nSELECT * FROM lookup"

TAXONOMY_SIZES_SQL = "WITH" + EDGES_CTE + """
SELECT taxonomy_id, group_pos, parent, count(*) AS members, 1 AS groups
FROM edges GROUP BY taxonomy_id, group_pos, parent
UNION ALL
SELECT taxonomy_id, NULL, NULL, count(*), count(DISTINCT group_pos)
FROM edges GROUP BY taxonomy_id"""

DUPLICATE_MEMBERS_SQL = "WITH" + EDGES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY taxonomy_id, member ORDER BY group_pos, member_pos) AS k
  FROM edges
),
dups AS (
  SELECT taxonomy_id, member,
         list(parent ORDER BY group_pos, member_pos) FILTER (WHERE k > 1) AS later_parents,
         min(group_pos * 1000000 + member_pos) FILTER (WHERE k = 2) AS second_at
  FROM ranked GROUP BY taxonomy_id, member HAVING count(*) > 1
)
SELECT taxonomy_id, member, later_parents,
       CAST(row_number() OVER (PARTITION BY taxonomy_id ORDER BY second_at) AS INTEGER) AS repeat_rank
FROM dups"""

ATTACH_CODES_SQL = TRACE_CTE + "\nSELECT job_id, line_id, line_no, text, entry_id, codes FROM attached"

BUILD_TRACE_SQL = TRACE_CTE + "\nSELECT * FROM trace"

CLEAN_TRACE_SQL = CLEAN_CTE + "\nSELECT * FROM clean"

CORPUS_TOTALS_SQL = LABEL_SETS_CTE + "\nSELECT * FROM totals"

JOB_LABEL_SETS_SQL = LABEL_SETS_CTE + "\nSELECT * FROM label_sets"
