"""Plan shapes: no cartesian products, and Python only where phonetic codes are made."""

import contextlib
import io

import pytest

from matchbook.plans import jobs

LAZY_JOBS = [
    "strip_trailing_digits", "strip_punctuation", "unmask_postal_codes", "punctuation_cleanup_report",
    "cut_at_legal_suffix", "strip_final_legal_suffix", "standardize_names", "standardize_names_whole_word",
    "standardize_company_names", "cleaning_rule_impact", "approx_distinct_names_by_state", "quality_gate",
    "quality_rejects", "reject_counts_by_state", "count_staging_rows", "add_phonetic_keys",
    "phonetic_variant_groups", "edit_distance_search", "sound_alike_search", "trigram_search",
    "trigram_vs_edit_search", "hybrid_search", "hybrid_search_batch", "edit_distance_search_batch",
    "sound_alike_search_batch", "trigram_search_batch", "postings_search", "approx_trigram_search_batch",
    "phonetic_lookup", "phonetic_block_search", "read_company_files", "load_audit_by_file", "inject_trailing_ids", "inject_typos",
    "inject_lowercase", "inject_leading_ids", "vary_money_formats", "capped_noise_run",
]

PYTHON_ALLOWED = {"add_phonetic_keys", "phonetic_variant_groups", "phonetic_block_search"}


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    python = any(op in plan for op in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))
    assert python == (name in PYTHON_ALLOWED), name


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.reject_counts_by_state(spark, small))
    assert "ReadSchema: struct<nome_fantasia:string,uf:string>" in plan
    plan = _plan(jobs.strip_trailing_digits(spark, small))
    assert "ReadSchema: struct<cnpj_basico:string,nome_fantasia:string,uf:string>" in plan


@pytest.mark.parametrize("name", ["trigram_search", "trigram_vs_edit_search", "hybrid_search"])
def test_trigram_sets_are_made_once_per_row(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    made = [line for line in plan.splitlines() if "regexp_extract_all" in line]
    assert len(made) == 1 and made[0].count("regexp_extract_all") == 1


def test_postings_search_reads_only_parts_with_a_term(spark, small):
    assert "dynamicpruning" in _plan(jobs.postings_search(spark, small)).lower()
