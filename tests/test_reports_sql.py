"""The report jobs agree with their DuckDB statements on the small and odd tables."""

from __future__ import annotations

import pytest

from oracle import compare
from themelens.plans import reports
from themelens.plans import reports_sql as S

NAMES = [
    "theme_cooccurrence", "dominant_parent", "subtheme_cooccurrence", "cross_theme_pairs",
    "theme_pair_share", "theme_evidence", "theme_prevalence", "subtheme_prevalence",
    "theme_share_by_title", "monthly_theme_prevalence", "job_text_matches", "profile_members",
    "profile_rows", "profile_top_labels", "profile_evidence", "profile_summary",
    "profile_samples", "category_matches", "category_prevalence", "category_top_codes",
    "category_evidence", "category_summary", "override_representatives", "evidence_trace",
]
ORDERED = {"theme_cooccurrence", "subtheme_cooccurrence", "cross_theme_pairs",
           "theme_pair_share", "profile_summary", "evidence_trace"}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    job = getattr(reports, name)
    sql = getattr(S, name.upper() + "_SQL")
    assert compare(job(spark, folder), folder, sql, ordered=name in ORDERED) == []


@pytest.mark.parametrize("name", ["cooccurrence_report", "category_report"])
def test_report_jobs_match_duckdb(spark, small_dir, name):
    job = getattr(reports, name)
    sql = getattr(S, name.upper() + "_SQL")
    assert compare(job(spark, small_dir), small_dir, sql) == []
