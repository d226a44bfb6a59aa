"""The trace stages agree with their DuckDB statements on the small and odd tables."""

from __future__ import annotations

import pytest

from oracle import compare
from themelens.plans import trace_jobs
from themelens.plans import trace_sql as S

CASES = {
    "current_postings": (trace_jobs.current_postings_table, S.CURRENT_POSTINGS_SQL),
    "segment_postings": (trace_jobs.segment_postings_table, S.SEGMENT_POSTINGS_SQL),
    "load_code_log": (trace_jobs.load_code_log_table, S.LOAD_CODE_LOG_SQL),
    "code_log_quarantine": (trace_jobs.code_log_quarantine, S.CODE_LOG_QUARANTINE_SQL),
    "taxonomy_edges": (trace_jobs.taxonomy_edges, S.TAXONOMY_EDGES_SQL),
    "taxonomy_lookup": (trace_jobs.taxonomy_lookup, S.TAXONOMY_LOOKUP_SQL),
    "taxonomy_sizes": (trace_jobs.taxonomy_sizes, S.TAXONOMY_SIZES_SQL),
    "duplicate_members": (trace_jobs.duplicate_members, S.DUPLICATE_MEMBERS_SQL),
    "attach_codes": (trace_jobs.attach_codes, S.ATTACH_CODES_SQL),
    "build_trace": (trace_jobs.build_trace_table, S.BUILD_TRACE_SQL),
    "clean_trace": (trace_jobs.clean_trace, S.CLEAN_TRACE_SQL),
    "corpus_totals": (trace_jobs.corpus_totals, S.CORPUS_TOTALS_SQL),
    "job_label_sets": (trace_jobs.job_label_sets, S.JOB_LABEL_SETS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert compare(job(spark, folder), folder, sql) == []
