"""Report jobs over the trace: co-occurrence, prevalence, profiles and categories.

Query functions take ``(spark, tables_dir)``. The two report jobs
(:func:`cooccurrence_report_job`, :func:`category_report_job`) first write the
cleaned trace as a table and read it back, so the five or so outputs they
produce share one computed trace instead of re-deriving it from raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.operators import categories as cat
from themelens.operators import cooccurrence as co
from themelens.operators import profiles as pr
from themelens.operators.trace import clean_trace, corpus_totals, job_label_sets
from themelens.plans import inputs as I
from themelens.plans.trace_jobs import materialize
from themelens.session import new_work_dir
from themelens.sources import files
from themelens.sources.tables import require_columns


# ---------------------------------------------------------------- co-occurrence

def _sets_and_totals(spark, tables_dir, written: bool = False):
    """Cleaned trace, label sets and totals; ``written`` stores the trace first.

    Jobs that only need label sets read the trace once; jobs that also scan
    the trace itself (dominant parents) use the written copy.
    """
    clean = I.clean_table(spark, tables_dir) if written else I.clean(spark, tables_dir)
    return clean, job_label_sets(clean), corpus_totals(clean)


def _sets(spark, tables_dir):
    """Label sets and their number, written once as both are read."""
    sets = materialize(job_label_sets(I.clean(spark, tables_dir)), new_work_dir(spark, "label-sets"))
    return sets, sets.agg(F.count(F.lit(1)).alias("postings"))


def theme_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per unordered theme pair with their share of all postings."""
    sets, totals = _sets(spark, tables_dir)
    return co.theme_cooccurrence(sets, totals)


def theme_pair_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme pair counts as a share of the postings that carry a theme, to two decimals."""
    sets, _ = _sets(spark, tables_dir)
    return co.theme_pair_share(sets)


def dominant_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each subtheme, the theme it appears under in the most postings."""
    return co.dominant_parent(I.clean(spark, tables_dir))


def subtheme_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per unordered subtheme pair, with each subtheme's dominant theme."""
    clean, sets, totals = _sets_and_totals(spark, tables_dir, written=True)
    return co.subtheme_cooccurrence(sets, co.dominant_parent(clean), totals)


def cross_theme_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtheme pairs whose dominant themes differ."""
    return co.cross_theme_pairs(subtheme_cooccurrence(spark, tables_dir))


def theme_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings carrying each theme and their share of all postings."""
    sets, totals = _sets(spark, tables_dir)
    return co.theme_prevalence(sets, totals)


def subtheme_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings carrying each subtheme, with its dominant theme and share."""
    clean, sets, totals = _sets_and_totals(spark, tables_dir, written=True)
    return co.subtheme_prevalence(sets, co.dominant_parent(clean), totals)


def theme_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each theme's most widespread codes and its shortest sentence over 30 characters."""
    return co.theme_evidence(I.clean(spark, tables_dir))


def theme_share_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised job title, the share of its postings carrying each theme."""
    sets, _ = _sets(spark, tables_dir)
    return co.theme_share_by_title(sets, I.current(spark, tables_dir, ("job_title",)))


def monthly_theme_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each theme's share of the postings published in each month."""
    sets, _ = _sets(spark, tables_dir)
    return co.monthly_theme_prevalence(sets, I.current(spark, tables_dir, ("posted_at",)))


def theme_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme shares by board, employer and month of publication, with every subtotal."""
    sets, _ = _sets(spark, tables_dir)
    return co.theme_cube(sets, I.current(spark, tables_dir, ("board", "employer", "posted_at")))


def subtheme_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of three or more subthemes that at least 1 percent of the postings carry."""
    sets, _ = _sets(spark, tables_dir)
    return co.subtheme_bundles(sets)


def theme_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each theme's share of postings moves from month to month."""
    sets, _ = _sets(spark, tables_dir)
    return co.theme_trends(sets, I.current(spark, tables_dir, ("posted_at",)))


# --------------------------------------------------------------------- profiles

def _profile_inputs(spark, tables_dir, clean=None):
    clean = clean if clean is not None else I.clean_table(spark, tables_dir)
    rules = I.profile_rules(spark, tables_dir)
    sets = job_label_sets(clean)
    needs_text = rules.where(F.col("regex_any").isNotNull()).limit(1).count() > 0
    text = pr.posting_text(clean) if needs_text else None
    members = materialize(pr.profile_members(sets, rules, text),
                          new_work_dir(spark, "profile-members"))
    return clean, rules, sets, members


def job_text_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose joined trace text matches a profile's regular expression."""
    return pr.job_text_matches(I.clean(spark, tables_dir), I.profile_rules(spark, tables_dir))


def profile_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings meeting every condition of each profile rule."""
    return _profile_inputs(spark, tables_dir)[3]


def profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's evidence rows: members' rows inside the rule's subthemes, else all of them."""
    clean, rules, _, members = _profile_inputs(spark, tables_dir)
    return pr.profile_rows(members, clean, rules)


def profile_top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's top themes, subthemes and codes by distinct postings."""
    clean, rules, sets, members = _profile_inputs(spark, tables_dir)
    return pr.profile_top_labels(members, sets, pr.profile_rows(members, clean, rules))


def profile_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's best-scoring example sentence."""
    clean, rules, sets, members = _profile_inputs(spark, tables_dir)
    rows = pr.profile_rows(members, clean, rules)
    return pr.profile_evidence(rows, pr.profile_top_labels(members, sets, rows), rules)


def _profile_summary(clean, rules, sets, members):
    rows = materialize(pr.profile_rows(members, clean, rules),
                       new_work_dir(clean.sparkSession, "profile-rows"))
    top = pr.profile_top_labels(members, sets, rows)
    ev = pr.profile_evidence(rows, top, rules)
    return pr.profile_summary(members, top, ev, co.n_postings(corpus_totals(clean)), rules)


def profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per profile: size, share, top labels, evidence and definition; also as CSV."""
    out = new_work_dir(spark, "profile-summary")
    summary = materialize(_profile_summary(*_profile_inputs(spark, tables_dir)), f"{out}/_summary")
    _write_profile_table(summary, out)
    return summary.orderBy(F.desc("job_count"), "rule_pos").drop("rule_pos")


def profile_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 25 member postings per profile with their labels and first sentence; also as CSV."""
    clean, _, sets, members = _profile_inputs(spark, tables_dir)
    out = new_work_dir(spark, "profile-samples")
    samples = materialize(pr.profile_samples(members, sets, clean), f"{out}/_samples")
    _write_profile_samples(samples, out)
    return samples


# ----------------------------------------------------------- report headings

THEME_PAIR_HEADINGS = [("theme_pair", "Theme Pair"), ("theme_a", "Theme A"),
                       ("theme_b", "Theme B"), ("postings", "Number of Job Postings"),
                       ("pct", "% Jobs")]
SUBTHEME_PAIR_HEADINGS = [("subtheme_pair", "Subtheme Pair"), ("parent_themes", "Parent Themes"),
                          ("subtheme_a", "Subtheme A"), ("subtheme_b", "Subtheme B"),
                          ("parent_a", "Parent Theme A"), ("parent_b", "Parent Theme B"),
                          ("postings", "Number of Job Postings"), ("pct", "% Jobs")]
PROFILE_HEADINGS = [("profile", "Profile Name"), ("main_themes", "Main Themes"),
                    ("main_subthemes", "Main Subthemes"),
                    ("representative_codes", "Representative Codes"),
                    ("job_count", "Job Count"), ("pct_jobs", "% Jobs"),
                    ("count_label", "Job Count / % Jobs"),
                    ("example_evidence", "Example Evidence"),
                    ("evidence_job_id", "Evidence Job ID"),
                    ("evidence_line_id", "Evidence Line ID"),
                    ("operational_definition", "Operational Definition")]
SAMPLE_HEADINGS = [("profile", "Profile Name"), ("job_id", "job_id"),
                   ("matched_themes", "Matched Themes"),
                   ("matched_subthemes", "Matched Subthemes"),
                   ("example_sentence", "Example Sentence")]
EVIDENCE_TRACE_HEADINGS = [("category", "category"), ("job_id", "job_id"),
                           ("line_id", "line_id"), ("code", "code"),
                           ("sentence", "sentence"), ("section", "section")]
REPORT_TRACE_COLUMNS = ("job_id", "line_id", "sentence", "code", "subtheme", "theme")


def _write_profile_table(summary: DataFrame, out_dir: str) -> None:
    files.write_csv(summary, f"{out_dir}/candidate_profile_table", PROFILE_HEADINGS,
                    order_by=[F.desc("job_count"), "rule_pos"])


def _write_profile_samples(samples: DataFrame, out_dir: str) -> None:
    files.write_csv(samples, f"{out_dir}/profile_samples", SAMPLE_HEADINGS, order_by=["profile", "job_id"])


def cooccurrence_report_job(trace: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Write the five co-occurrence and profile CSVs from a trace; return the theme pairs."""
    require_columns(trace, REPORT_TRACE_COLUMNS, "trace")
    clean = materialize(clean_trace(_with_order_columns(trace)), f"{out_dir}/_clean_trace")
    sets = materialize(job_label_sets(clean), f"{out_dir}/_label_sets")
    totals = corpus_totals(clean)
    themes = materialize(co.theme_cooccurrence(sets, totals), f"{out_dir}/_theme_pairs")
    subs = materialize(co.subtheme_cooccurrence(sets, co.dominant_parent(clean), totals),
                       f"{out_dir}/_subtheme_pairs")
    files.write_csv(themes, f"{out_dir}/theme_level_cooccurrence", THEME_PAIR_HEADINGS,
                    order_by=[F.desc("postings"), "theme_pair"])
    files.write_csv(subs, f"{out_dir}/subtheme_level_cooccurrence", SUBTHEME_PAIR_HEADINGS,
                    order_by=[F.desc("postings"), "subtheme_pair"])
    files.write_csv(co.cross_theme_pairs(subs), f"{out_dir}/cross_theme_subtheme_pairs",
                    SUBTHEME_PAIR_HEADINGS, order_by=[F.desc("postings"), "subtheme_pair"])
    needs_text = rules.where(F.col("regex_any").isNotNull()).limit(1).count() > 0
    members = materialize(
        pr.profile_members(sets, rules, pr.posting_text(clean) if needs_text else None),
        f"{out_dir}/_profile_members")
    _write_profile_table(_profile_summary(clean, rules, sets, members), out_dir)
    _write_profile_samples(pr.profile_samples(members, sets, clean), out_dir)
    return themes.orderBy(F.desc("postings"), "theme_pair")


def _with_order_columns(trace: DataFrame) -> DataFrame:
    """Add ``line_no``, ``entry_id`` and ``code_pos`` when an imported trace lacks them.

    ``line_no`` comes from the ``line_id`` suffix; ``code_pos`` orders a
    sentence's codes by value.
    """
    out = trace
    if "line_no" not in out.columns:
        out = out.withColumn("line_no",
                             F.regexp_extract("line_id", "_([0-9]+)$", 1).try_cast("int"))
    if "entry_id" not in out.columns:
        out = out.withColumn("entry_id", F.lit(None).cast("long"))
    if "code_pos" not in out.columns:
        out = out.withColumn("code_pos", F.lit(None).cast("int"))
    return out


def cooccurrence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trace and run the co-occurrence report into a fresh folder."""
    return cooccurrence_report_job(I.checked_trace(spark, tables_dir), I.profile_rules(spark, tables_dir),
                                   new_work_dir(spark, "cooccurrence-report"))


# ------------------------------------------------------------------ categories

def _matches(spark, tables_dir):
    return cat.category_matches(clean_trace(I.trace(spark, tables_dir, coded=True), strip=False),
                                I.category_rules(spark, tables_dir), I.subthemes_of_codes(spark, tables_dir))


def _written_matches(spark, tables_dir):
    """Category matches written once, as the regex tagging is the costly pass and several results read them."""
    return materialize(_matches(spark, tables_dir), new_work_dir(spark, "category-matches"))


def category_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace rows tagged with every category rule they match."""
    return _matches(spark, tables_dir)


def category_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per category rule and their share of all postings."""
    return cat.category_prevalence(_matches(spark, tables_dir), I.n_postings(spark, tables_dir),
                                   I.category_rules(spark, tables_dir)).drop("rule_pos")


def category_top_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five representative codes per category, direct matches preferred."""
    return cat.category_top_codes(_matches(spark, tables_dir))


def category_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One example row per category, by tiered preference."""
    m = _written_matches(spark, tables_dir)
    return cat.category_evidence(m, cat.category_top_codes(m),
                                 I.category_rules(spark, tables_dir)).drop("rule_pos")


def _category_summary(matches: DataFrame, rules: DataFrame, n) -> tuple:
    top = cat.category_top_codes(matches)
    ev = cat.category_evidence(matches, top, rules)
    summary = cat.category_summary(cat.category_prevalence(matches, n, rules), top, ev)
    return summary, ev


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four section tables: postings, share, representative codes and quoted evidence; also as CSV."""
    m, n = _written_matches(spark, tables_dir), I.n_postings(spark, tables_dir)
    rules, out = I.category_rules(spark, tables_dir), new_work_dir(spark, "category-summary")
    summary = materialize(_category_summary(m, rules, n)[0], f"{out}/_summary")
    _write_sections(summary, rules, out)
    return summary.orderBy("section", F.desc("jobs"), "rule_pos").drop("rule_pos")


def override_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tooling table with curated display lists where one is given."""
    return cat.override_representatives(category_summary(spark, tables_dir))


def evidence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category's evidence row under its section, in rule order; also as CSV."""
    m = _written_matches(spark, tables_dir)
    evidence = cat.category_evidence(m, cat.category_top_codes(m), I.category_rules(spark, tables_dir))
    out = new_work_dir(spark, "evidence-trace")
    trace = materialize(cat.evidence_trace(evidence), f"{out}/_trace")
    _write_evidence_trace(trace, out)
    return trace.orderBy("rule_pos")


def _section_headings(section: str) -> list[tuple[str, str]]:
    return [("category", cat.SECTION_LABELS.get(section, "Category")), ("jobs", "Jobs"),
            ("pct_jobs", "Pct Jobs"), ("count_label", "Count / % Jobs"),
            ("representative_codes", "Representative Codes"),
            ("example_evidence", "Example Evidence")]


def _write_sections(summary: DataFrame, rules: DataFrame, out_dir: str) -> None:
    """One CSV for each section, in the order of the rules."""
    for section in [r["section"] for r in rules.groupBy("section")
                    .agg(F.min("rule_pos").alias("p")).orderBy("p").collect()]:
        rows = summary.where(F.col("section") == section)
        headings = _section_headings(section)
        if section == "tooling":
            rows = cat.override_representatives(rows)
            headings = headings + [("representative_tools", "Representative Tools")]
        files.write_csv(rows, f"{out_dir}/{section}_expectations", headings,
                        order_by=[F.desc("jobs"), "rule_pos"])


def _write_evidence_trace(trace: DataFrame, out_dir: str) -> None:
    files.write_csv(trace, f"{out_dir}/example_evidence_trace", EVIDENCE_TRACE_HEADINGS,
                    order_by=["rule_pos"])


def category_report_job(trace: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV per section and the evidence trace CSV; return all sections' rows."""
    require_columns(trace, REPORT_TRACE_COLUMNS, "trace")
    unstripped = materialize(clean_trace(_with_order_columns(trace), strip=False),
                             f"{out_dir}/_trace")
    n = co.n_postings(corpus_totals(unstripped))
    known = materialize(unstripped.where("subtheme != ''").select("code", "subtheme").distinct(), f"{out_dir}/_known")
    matches = materialize(cat.category_matches(unstripped, rules, known), f"{out_dir}/_matches")
    summary, ev = _category_summary(matches, rules, n)
    summary = materialize(summary, f"{out_dir}/_summary")
    _write_sections(summary, rules, out_dir)
    _write_evidence_trace(cat.evidence_trace(ev), out_dir)
    return summary.orderBy(F.desc("jobs"), "rule_pos").drop("rule_pos")


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trace and run the category report into a fresh folder."""
    return category_report_job(I.checked_trace(spark, tables_dir), I.category_rules(spark, tables_dir),
                               new_work_dir(spark, "category-report"))
