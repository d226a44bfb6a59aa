"""DuckDB statements of the co-occurrence and prevalence reports.

Independent statements of what the Spark report jobs return, built on the
trace fragments of :mod:`themelens.plans.trace_sql`; the tests compare the two.
"""

from __future__ import annotations

from themelens.plans.trace_sql import LABEL_SETS_CTE, WS, clean_cte, strip_sql


def pct_half_even(part: str, whole: str, decimals: int = 1) -> str:
    """``100 * part / whole`` in double precision, ``10**d`` times rounded half-even."""
    scale = 10 ** decimals
    return (f"round_even(100.0 * CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) * {scale}, 0)"
            f" / {scale}")


COOCCURRENCE_CTE = LABEL_SETS_CTE + f""",
theme_pairs AS (
  SELECT a.t AS theme_a, b.t AS theme_b, count(*) AS postings
  FROM label_sets l, LATERAL (SELECT unnest(l.themes) AS t) a, LATERAL (SELECT unnest(l.themes) AS t) b
  WHERE a.t < b.t
  GROUP BY a.t, b.t
),
theme_cooccurrence AS (
  SELECT theme_a || ' + ' || theme_b AS theme_pair, theme_a, theme_b, postings,
         {pct_half_even('postings', '(SELECT postings FROM totals)')} AS pct
  FROM theme_pairs
),
parent_counts AS (
  SELECT subtheme, theme, count(DISTINCT job_id) AS postings
  FROM clean WHERE subtheme <> '' AND theme <> ''
  GROUP BY subtheme, theme
),
dominant_parent AS (
  SELECT subtheme, theme, postings FROM parent_counts
  QUALIFY row_number() OVER (PARTITION BY subtheme ORDER BY postings DESC, theme) = 1
),
subtheme_pairs AS (
  SELECT a.t AS subtheme_a, b.t AS subtheme_b, count(*) AS postings
  FROM label_sets l, LATERAL (SELECT unnest(l.subthemes) AS t) a,
       LATERAL (SELECT unnest(l.subthemes) AS t) b
  WHERE a.t < b.t
  GROUP BY a.t, b.t
),
subtheme_cooccurrence AS (
  SELECT p.subtheme_a || ' + ' || p.subtheme_b AS subtheme_pair,
         da.theme || ' + ' || db.theme AS parent_themes,
         p.subtheme_a, p.subtheme_b, da.theme AS parent_a, db.theme AS parent_b, p.postings,
         {pct_half_even('p.postings', '(SELECT postings FROM totals)')} AS pct
  FROM subtheme_pairs p
  LEFT JOIN dominant_parent da ON da.subtheme = p.subtheme_a
  LEFT JOIN dominant_parent db ON db.subtheme = p.subtheme_b
)"""

THEME_COOCCURRENCE_SQL = COOCCURRENCE_CTE + """
SELECT * FROM theme_cooccurrence ORDER BY postings DESC, theme_pair"""

COOCCURRENCE_REPORT_SQL = THEME_COOCCURRENCE_SQL

DOMINANT_PARENT_SQL = COOCCURRENCE_CTE + "\nSELECT * FROM dominant_parent"

SUBTHEME_COOCCURRENCE_SQL = COOCCURRENCE_CTE + """
SELECT * FROM subtheme_cooccurrence ORDER BY postings DESC, subtheme_pair"""

CROSS_THEME_PAIRS_SQL = COOCCURRENCE_CTE + """
SELECT * FROM subtheme_cooccurrence WHERE parent_a <> parent_b ORDER BY postings DESC, subtheme_pair"""

THEME_PAIR_SHARE_SQL = COOCCURRENCE_CTE + f"""
SELECT theme_pair, theme_a, theme_b, postings,
       {pct_half_even('postings', "(SELECT count(*) FROM label_sets WHERE len(themes) > 0)", 2)} AS pct
FROM theme_cooccurrence ORDER BY postings DESC, theme_pair"""

THEME_PREVALENCE_SQL = COOCCURRENCE_CTE + f""",
theme_counts AS (
  SELECT t AS theme, count(*) AS postings
  FROM label_sets l, LATERAL (SELECT unnest(l.themes) AS t) a GROUP BY t
)
SELECT theme, postings, {pct_half_even('postings', '(SELECT postings FROM totals)')} AS pct
FROM theme_counts"""

SUBTHEME_PREVALENCE_SQL = COOCCURRENCE_CTE + f""",
subtheme_counts AS (
  SELECT t AS subtheme, count(*) AS postings
  FROM label_sets l, LATERAL (SELECT unnest(l.subthemes) AS t) a GROUP BY t
)
SELECT s.subtheme, d.theme, s.postings,
       {pct_half_even('s.postings', '(SELECT postings FROM totals)')} AS pct
FROM subtheme_counts s LEFT JOIN dominant_parent d ON d.subtheme = s.subtheme"""

THEME_EVIDENCE_SQL = COOCCURRENCE_CTE + """,
theme_rows AS (SELECT * FROM clean WHERE theme <> '' AND code <> ''),
code_counts AS (
  SELECT theme, code, count(DISTINCT job_id) AS n FROM theme_rows GROUP BY theme, code
),
top_codes AS (
  SELECT theme, string_agg(code, ', ' ORDER BY n DESC, code) AS representative_codes
  FROM (SELECT * FROM code_counts
        QUALIFY row_number() OVER (PARTITION BY theme ORDER BY n DESC, code) <= 5)
  GROUP BY theme
),
short_evidence AS (
  SELECT theme, sentence AS evidence FROM theme_rows WHERE length(sentence) > 30
  QUALIFY row_number() OVER (PARTITION BY theme
                             ORDER BY length(sentence), job_id, line_no, code_pos) = 1
)
SELECT t.theme, t.representative_codes, e.evidence
FROM top_codes t LEFT JOIN short_evidence e ON e.theme = t.theme"""

TITLE_CTE = f""",
titled AS (
  SELECT l.job_id, l.themes,
         regexp_replace(lower({strip_sql("coalesce(c.job_title, '')")}),
                        '{WS}+',
                        ' ', 'g') AS title,
         strftime(c.posted_at, '%Y-%m') AS month
  FROM label_sets l JOIN current_postings c ON c.id = l.job_id
)"""

THEME_SHARE_BY_TITLE_SQL = COOCCURRENCE_CTE + TITLE_CTE + f""",
title_sizes AS (SELECT title, count(*) AS title_postings FROM titled GROUP BY title),
title_themes AS (
  SELECT title, t AS theme, count(*) AS postings
  FROM titled l, LATERAL (SELECT unnest(l.themes) AS t) a GROUP BY title, t
)
SELECT t.title, t.theme, t.postings, s.title_postings,
       {pct_half_even('t.postings', 's.title_postings')} AS pct
FROM title_themes t JOIN title_sizes s ON s.title = t.title"""

MONTHLY_THEME_PREVALENCE_SQL = COOCCURRENCE_CTE + TITLE_CTE + f""",
month_sizes AS (SELECT month, count(*) AS month_postings FROM titled GROUP BY month),
month_themes AS (
  SELECT month, t AS theme, count(*) AS postings
  FROM titled l, LATERAL (SELECT unnest(l.themes) AS t) a GROUP BY month, t
)
SELECT t.month, t.theme, t.postings, s.month_postings,
       {pct_half_even('t.postings', 's.month_postings')} AS pct
FROM month_themes t JOIN month_sizes s ON s.month = t.month"""


# ---------------------------------------------------------------- profiles

def exact_one_decimal(x: str) -> str:
    """``x`` rounded to one decimal by its exact binary value, as a double."""
    return f"CAST(printf('%.1f', {x}) AS DOUBLE)"


def count_label_sql(count: str, x: str) -> str:
    """``3,255 / 96.6%`` from a count and its share."""
    return f"format('{{:,}}', {count}) || ' / ' || printf('%.1f', {x}) || '%'"


PROFILES_CTE = COOCCURRENCE_CTE + """,
job_text AS (
  SELECT job_id, string_agg(sentence, ' ' ORDER BY line_no, entry_id, code_pos) AS text
  FROM clean GROUP BY job_id
),
text_matches AS (
  SELECT r.profile, j.job_id
  FROM profile_rules r, job_text j
  WHERE r.regex_any IS NOT NULL AND regexp_matches(j.text, r.regex_any, 'i')
),
members AS (
  SELECT r.profile, l.job_id
  FROM profile_rules r, label_sets l
  WHERE list_has_all(l.themes, r.main_themes)
    AND (len(r.theme_any) = 0 OR list_has_any(l.themes, r.theme_any))
    AND len(list_filter(r.sub_any_groups, lambda g: NOT list_has_any(l.subthemes, g))) = 0
    AND (r.regex_any IS NULL OR EXISTS (SELECT 1 FROM text_matches t
                                        WHERE t.profile = r.profile AND t.job_id = l.job_id))
),
member_rows AS (
  SELECT m.profile, c.job_id, c.line_id, c.line_no, c.entry_id, c.code_pos, c.sentence, c.code,
         c.subtheme, c.theme
  FROM members m JOIN clean c ON c.job_id = m.job_id
),
rule_subthemes AS (
  SELECT profile, flatten(sub_any_groups) AS subs FROM profile_rules
),
inside_rule AS (
  SELECT mr.* FROM member_rows mr JOIN rule_subthemes s ON s.profile = mr.profile
  WHERE list_contains(s.subs, mr.subtheme)
),
profile_rows AS (
  SELECT * FROM inside_rule
  UNION ALL
  SELECT * FROM member_rows mr
  WHERE NOT EXISTS (SELECT 1 FROM inside_rule i WHERE i.profile = mr.profile)
),
label_counts AS (
  SELECT profile, 'theme' AS kind, theme AS label, count(DISTINCT job_id) AS postings
  FROM member_rows WHERE theme <> '' GROUP BY profile, theme
  UNION ALL
  SELECT profile, 'subtheme', subtheme, count(DISTINCT job_id)
  FROM profile_rows WHERE subtheme <> '' GROUP BY profile, subtheme
  UNION ALL
  SELECT profile, 'code', code, count(DISTINCT job_id)
  FROM profile_rows WHERE code <> '' GROUP BY profile, code
),
top_labels AS (
  SELECT profile, kind,
         CAST(row_number() OVER (PARTITION BY profile, kind ORDER BY postings DESC, label) AS INTEGER)
           AS rank,
         label, postings
  FROM label_counts
  QUALIFY rank <= CASE kind WHEN 'theme' THEN 4 ELSE 8 END
),
keywords AS (
  SELECT profile,
         list_filter(string_split_regex(lower(replace(array_to_string(list_sort(list_distinct(subs)), ' '),
                                                      ',', ' ')),
                                        '""" + WS + """+'),
                     lambda w: length(w) > 4) AS words
  FROM rule_subthemes
),
top_lists AS (
  SELECT r.profile,
         coalesce((SELECT list(lower(label)) FROM top_labels t
                   WHERE t.profile = r.profile AND t.kind = 'subtheme'), []) AS subs8,
         coalesce((SELECT list(lower(label)) FROM top_labels t
                   WHERE t.profile = r.profile AND t.kind = 'code'), []) AS codes8,
         coalesce((SELECT list(lower(label)) FROM top_labels t
                   WHERE t.profile = r.profile AND t.kind = 'code' AND t.rank <= 6), []) AS codes6,
         k.words
  FROM profile_rules r JOIN keywords k ON k.profile = r.profile
),
scored AS (
  SELECT p.profile, p.job_id, p.line_id, p.line_no, p.code_pos, p.sentence,
         (CASE WHEN list_contains(t.subs8, lower(p.subtheme)) THEN 4 ELSE 0 END
          + CASE WHEN list_contains(t.codes8, lower(p.code)) THEN 3 ELSE 0 END
          + len(list_filter(t.codes6, lambda c: contains(lower(p.sentence), c)))
          + 0.25 * len(list_filter(t.words, lambda w: contains(lower(p.sentence), w)))
          + least(length(p.sentence), 250) / 1000.0) AS score
  FROM profile_rows p JOIN top_lists t ON t.profile = p.profile
  WHERE p.sentence <> ''
),
evidence AS (
  SELECT profile, job_id, line_id, sentence, CAST(score AS DOUBLE) AS score FROM scored
  QUALIFY row_number() OVER (PARTITION BY profile ORDER BY score DESC, job_id, line_no, code_pos) = 1
),
member_counts AS (SELECT profile, count(*) AS n FROM members GROUP BY profile),
summary AS (
  SELECT r.profile,
         coalesce((SELECT string_agg(label, '; ' ORDER BY rank) FROM top_labels t
                   WHERE t.profile = r.profile AND t.kind = 'theme'), '') AS main_themes,
         coalesce((SELECT string_agg(label, '; ' ORDER BY rank) FROM top_labels t
                   WHERE t.profile = r.profile AND t.kind = 'subtheme' AND t.rank <= 6), '')
           AS main_subthemes,
         coalesce((SELECT string_agg(label, '; ' ORDER BY rank) FROM top_labels t
                   WHERE t.profile = r.profile AND t.kind = 'code' AND t.rank <= 6), '')
           AS representative_codes,
         coalesce(mc.n, 0) AS job_count,
         100.0 * CAST(coalesce(mc.n, 0) AS DOUBLE) / (SELECT postings FROM totals) AS x,
         e.sentence AS example_evidence, e.job_id AS evidence_job_id,
         e.line_id AS evidence_line_id, r.operational_definition, r.rule_pos
  FROM profile_rules r
  LEFT JOIN member_counts mc ON mc.profile = r.profile
  LEFT JOIN evidence e ON e.profile = r.profile
)"""

JOB_TEXT_MATCHES_SQL = PROFILES_CTE + "\nSELECT * FROM text_matches"

PROFILE_MEMBERS_SQL = PROFILES_CTE + "\nSELECT * FROM members"

PROFILE_ROWS_SQL = PROFILES_CTE + "\nSELECT * FROM profile_rows"

PROFILE_TOP_LABELS_SQL = PROFILES_CTE + "\nSELECT * FROM top_labels"

PROFILE_EVIDENCE_SQL = PROFILES_CTE + "\nSELECT * FROM evidence"

PROFILE_SUMMARY_SQL = PROFILES_CTE + f"""
SELECT profile, main_themes, main_subthemes, representative_codes, job_count,
       {exact_one_decimal('x')} AS pct_jobs, {count_label_sql('job_count', 'x')} AS count_label,
       example_evidence, evidence_job_id, evidence_line_id, operational_definition
FROM summary ORDER BY job_count DESC, rule_pos"""

PROFILE_SAMPLES_SQL = PROFILES_CTE + """,
first_members AS (
  SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY profile ORDER BY job_id) <= 25
),
first_sentences AS (
  SELECT job_id, sentence FROM clean WHERE sentence <> ''
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY line_no, entry_id, code_pos) = 1
)
SELECT f.profile, f.job_id, array_to_string(l.themes, '; ') AS matched_themes,
       array_to_string(l.subthemes, '; ') AS matched_subthemes, s.sentence AS example_sentence
FROM first_members f JOIN first_sentences s ON s.job_id = f.job_id
JOIN label_sets l ON l.job_id = f.job_id"""


# -------------------------------------------------------------- categories

CATEGORIES_CTE = COOCCURRENCE_CTE + clean_cte(False) + f""",
category_matches AS (
  SELECT r.section, r.category, c.job_id, c.line_id, c.line_no, c.entry_id, c.code_pos, c.code,
         c.sentence, regexp_matches(c.code, coalesce(r.rep_pattern, r.pattern), 'i') AS direct
  FROM clean_unstripped c, category_rules r
  WHERE {strip_sql('c.code')} <> ''
    AND regexp_matches(lower(c.code || ' ' || c.subtheme
                             || CASE WHEN r.count_text = 'code_sub_sentence'
                                     THEN ' ' || c.sentence ELSE '' END),
                       r.pattern, 'i')
),
category_prevalence AS (
  SELECT r.section, r.category, coalesce(j.jobs, 0) AS jobs,
         100.0 * CAST(coalesce(j.jobs, 0) AS DOUBLE) / (SELECT postings FROM totals) AS x,
         r.rule_pos
  FROM category_rules r
  LEFT JOIN (SELECT section, category, count(DISTINCT job_id) AS jobs
             FROM category_matches GROUP BY section, category) j
    ON j.section = r.section AND j.category = r.category
),
code_sources AS (
  SELECT * FROM category_matches m
  WHERE direct OR NOT EXISTS (SELECT 1 FROM category_matches d
                              WHERE d.section = m.section AND d.category = m.category AND d.direct)
),
code_counts AS (
  SELECT section, category, code, {strip_sql('code')} AS stripped, count(DISTINCT job_id) AS n
  FROM code_sources GROUP BY section, category, code
),
first_spellings AS (
  SELECT * FROM code_counts WHERE stripped <> ''
  QUALIFY row_number() OVER (PARTITION BY section, category, lower(stripped)
                             ORDER BY n DESC, code) = 1
),
category_top_codes AS (
  SELECT section, category,
         CAST(row_number() OVER (PARTITION BY section, category ORDER BY n DESC, code) AS INTEGER)
           AS rank,
         stripped AS code
  FROM first_spellings
  QUALIFY rank <= 5
),
evidence_candidates AS (
  SELECT m.*,
         CASE WHEN length(m.sentence) BETWEEN 35 AND 220 AND m.direct THEN 0
              WHEN length(m.sentence) BETWEEN 35 AND 220 THEN 1 ELSE 2 END AS tier,
         coalesce(t.rank - 1, 999) AS code_rank
  FROM category_matches m
  LEFT JOIN category_top_codes t
    ON t.section = m.section AND t.category = m.category AND lower(t.code) = lower(m.code)
),
best_evidence AS (
  SELECT * FROM evidence_candidates
  QUALIFY row_number() OVER (PARTITION BY section, category
                             ORDER BY tier, code_rank, job_id, line_id, code_pos, entry_id) = 1
),
category_evidence AS (
  SELECT r.section, r.category, e.job_id, e.line_id, e.code, e.sentence, r.rule_pos
  FROM category_rules r
  LEFT JOIN best_evidence e ON e.section = r.section AND e.category = r.category
),
category_summary AS (
  SELECT p.section, p.category, p.jobs, {exact_one_decimal('p.x')} AS pct_jobs,
         {count_label_sql('p.jobs', 'p.x')} AS count_label,
         coalesce((SELECT string_agg(t.code, ', ' ORDER BY t.rank) FROM category_top_codes t
                   WHERE t.section = p.section AND t.category = p.category), '')
           AS representative_codes,
         chr(8220) || coalesce(e.sentence, '') || chr(8221) AS example_evidence,
         p.rule_pos
  FROM category_prevalence p
  LEFT JOIN category_evidence e ON e.section = p.section AND e.category = p.category
)"""

CATEGORY_MATCHES_SQL = CATEGORIES_CTE + "\nSELECT * FROM category_matches"

CATEGORY_PREVALENCE_SQL = CATEGORIES_CTE + f"""
SELECT section, category, jobs, {exact_one_decimal('x')} AS pct FROM category_prevalence"""

CATEGORY_TOP_CODES_SQL = CATEGORIES_CTE + "\nSELECT * FROM category_top_codes"

CATEGORY_EVIDENCE_SQL = CATEGORIES_CTE + """
SELECT section, category, job_id, line_id, code, sentence FROM category_evidence"""

CATEGORY_SUMMARY_SQL = CATEGORIES_CTE + """
SELECT section, category, jobs, pct_jobs, count_label, representative_codes, example_evidence
FROM category_summary"""

CATEGORY_REPORT_SQL = CATEGORY_SUMMARY_SQL

OVERRIDE_REPRESENTATIVES_SQL = CATEGORIES_CTE + """
SELECT section, category, jobs, pct_jobs, count_label, representative_codes, example_evidence,
       CASE WHEN category = 'Cloud' THEN 'Nimbra cloud, serverless functions'
            WHEN category = 'Databases' THEN 'Ferrodb, relational databases'
            ELSE representative_codes END AS representative_tools
FROM category_summary WHERE section = 'tooling'"""

EVIDENCE_TRACE_SQL = CATEGORIES_CTE + """
SELECT category, job_id, line_id, code, sentence, section, rule_pos FROM category_evidence
ORDER BY rule_pos"""
