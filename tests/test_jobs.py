"""Every named job runs on the smallest tables and returns its columns."""

import pytest

from matchbook.plans import jobs

COLUMNS = {
    "strip_trailing_digits": ["cnpj_basico", "uf", "nome_original", "nome_limpo"],
    "strip_punctuation": ["cnpj_basico", "nome_original", "nome_limpo"],
    "unmask_postal_codes": ["cnpj_basico", "cep_original", "cep_numerico"],
    "punctuation_cleanup_report": ["cnpj_basico", "nome_original", "nome_limpo", "cep_original", "cep_numerico",
                                   "validacao"],
    "cut_at_legal_suffix": ["cnpj_basico", "original", "nome_normalizado"],
    "strip_final_legal_suffix": ["cnpj_basico", "original", "nome_normalizado"],
    "standardize_company_names": ["cnpj_basico", "razao_social", "sem_documento", "nucleo", "nome_padronizado"],
    "cleaning_rule_impact": ["rule", "affected", "rows", "share"],
    "approx_distinct_names_by_state": ["uf", "est_distinct_names"],
    "neighbor_pairs": ["id_a", "empresa_a", "id_b", "empresa_b", "block"],
    "duplicate_report": ["id_a", "empresa_a", "id_b", "empresa_b", "score"],
    "top_duplicates": ["id_a", "empresa_a", "id_b", "empresa_b", "score"],
    "audit_duplicate_pairs": ["id_a", "original_a", "limpo_a", "id_b", "original_b", "limpo_b", "score"],
    "duplicate_pairs_by_root": ["id_a", "id_b", "score", "root_a", "ordem_a", "root_b", "ordem_b", "same_root"],
    "phonetic_block_sizes": ["block", "rows", "distinct_names", "candidate_pairs"],
    "duplicate_clusters": ["id_golden", "cluster_id", "cluster_size"],
    "duplicate_report_both_keys": ["id_a", "empresa_a", "id_b", "empresa_b", "score", "found_by"],
    "phonetic_variant_groups": ["codigo_fonetico", "qtd_variacoes", "variacoes_agrupadas"],
    "approx_block_heavy_hitters": ["block", "est_rows"],
    "build_golden": ["id_golden", "nome_original", "nome_padronizado", "fonetica_primaria", "fonetica_secundaria",
                     "data_processamento"],
    "quality_rejects": ["nome_fantasia", "motivo"],
    "reject_counts_by_state": ["uf", "rows", "accepted", "rejected", "reject_rate"],
    "add_phonetic_keys": ["nome_fantasia", "fonetica_primaria", "fonetica_secundaria"],
    "count_staging_rows": ["row_count"],
    "load_audit_by_file": ["file_id", "kind", "physical_lines", "data_records", "loaded", "quarantined",
                           "latin1_lines", "nul_bytes", "crlf"],
    "edit_distance_search": ["nome_fantasia", "alvo", "distancia_edicao"],
    "edit_distance_search_batch": ["term_id", "term", "nome_fantasia", "distance", "occurrences"],
    "sound_alike_search": ["nome_fantasia", "termo_alvo", "soundex_code", "nota_0_a_4"],
    "trigram_search": ["nome_fantasia", "score"],
    "trigram_vs_edit_search": ["nome_fantasia", "alvo", "distancia_levenshtein", "score_trigram"],
    "hybrid_search": ["nome_fantasia", "trgm", "lev", "sound", "super_score"],
    "hybrid_search_batch": ["term_id", "rank", "nome_fantasia", "trgm", "lev", "sound", "super_score"],
    "build_trigram_postings": ["trigram", "id_golden", "n_trigrams"],
    "trigram_search_batch": ["term_id", "id_golden", "score"],
    "postings_search": ["term_id", "id_golden", "score"],
    "phonetic_lookup": ["term_id", "id_golden", "nome_original", "matched_on"],
    "phonetic_block_search": ["term_id", "rank", "id_golden", "nome_padronizado", "block", "score"],
    "approx_trigram_search_batch": ["term_id", "id_golden", "score"],
    "sound_alike_search_batch": ["term_id", "nome_fantasia", "soundex_code", "occurrences"],
    "company_duplicate_report": ["id_a", "root_a", "empresa_a", "id_b", "root_b", "empresa_b", "score"],
    "inject_typos": ["cnpj_basico", "original", "noisy"],
    "vary_money_formats": ["cnpj_basico", "original", "formatted"],
    "read_company_files": ["cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
                           "capital_social", "porte_empresa", "ente_federativo", "source_file", "source_line",
                           "name_column", "money_column"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_job_columns(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    assert df.columns == COLUMNS[name]
    df.limit(5).collect()


def test_search_jobs_agree(spark, small):
    a = {tuple(r) for r in jobs.trigram_search_batch(spark, small).collect()}
    b = {tuple(r) for r in jobs.postings_search(spark, small).collect()}
    assert a == b


def test_refresh_is_idempotent(spark, small):
    n1 = jobs.refresh_golden_from_files(spark, small).count()
    n2 = jobs.refresh_golden_from_files(spark, small).count()
    assert n1 == n2 > 0
