"""Reference SQL for jobs whose result plain SQL can state.

Each constant is a DuckDB query over views named after the input tables
(``establishments_raw``, ``company_master``).  The test suite runs them and
compares the rows with the Spark jobs.  Patterns are rewritten for RE2,
which has no look-around: an end-of-word check becomes an optional non-word
character followed by the rest of the text.
"""

# Shared pieces: the quality gate on the raw trade name.
_GATE = (
    "nome_fantasia IS NOT NULL AND trim(nome_fantasia, ' ') <> '' "
    "AND regexp_matches(nome_fantasia, '[a-zA-Z]') AND length(trim(nome_fantasia, ' ')) >= 3"
)

COUNT_STAGING_ROWS_SQL = "SELECT count(*) AS row_count FROM establishments_raw"

ACCEPTED_ROWS_SQL = f"SELECT * FROM establishments_raw WHERE {_GATE}"

REJECTED_ROWS_SQL = (
    "SELECT nome_fantasia, 'Rejeitado por qualidade' AS motivo FROM establishments_raw "
    f"WHERE NOT coalesce({_GATE}, false)"
)

REJECTS_BY_STATE_SQL = f"""
SELECT upper(trim(uf, ' ')) AS uf, count(*) AS rows,
       sum(CASE WHEN coalesce({_GATE}, false) THEN 1 ELSE 0 END) AS accepted,
       count(*) - sum(CASE WHEN coalesce({_GATE}, false) THEN 1 ELSE 0 END) AS rejected,
       (count(*) - sum(CASE WHEN coalesce({_GATE}, false) THEN 1 ELSE 0 END)) / count(*) AS reject_rate
FROM establishments_raw GROUP BY 1
"""

UNMASKED_POSTAL_CODES_SQL = (
    "SELECT cnpj_basico, cep AS cep_original, translate(cep, '.- ', '') AS cep_numerico FROM establishments_raw"
)

NAMES_ENDING_IN_DIGITS_SQL = """
SELECT cnpj_basico, uf, nome_fantasia AS nome_original,
       trim(regexp_replace(nome_fantasia, '[0-9]+$', ''), ' ') AS nome_limpo
FROM establishments_raw WHERE regexp_matches(nome_fantasia, '[0-9]+$')
"""

NAMES_WITH_DOT_OR_SLASH_SQL = """
SELECT cnpj_basico, nome_fantasia AS nome_original, translate(nome_fantasia, '.-/', '') AS nome_limpo
FROM establishments_raw WHERE regexp_matches(nome_fantasia, '[./]')
"""

PUNCTUATION_REVIEW_SQL = """
SELECT cnpj_basico, nome_fantasia AS nome_original, translate(nome_fantasia, '.-/', '') AS nome_limpo,
       cep AS cep_original, translate(cep, '.- ', '') AS cep_numerico,
       CASE WHEN translate(nome_fantasia, '.-/', '') =
                 replace(replace(replace(nome_fantasia, '.', ''), '-', ''), '/', '')
            THEN 'Mesmo Resultado (Mas código mais limpo)' END AS validacao
FROM establishments_raw WHERE regexp_matches(nome_fantasia, '[./]')
"""

# First legal-form word after white space, ending a word, and all after it.
_CUT = (
    r"(?is)[ \t\n\r\f\v]+(?:EIRELI|EPP|LIMITADA|LTDA|MEI?|S\.?[AC]\.?|S/[AS]|SOCIEDADE[ \t\n\r\f\v]+ANONIMA)"
    r"(?:[^\pL\pN_].*)?$"
)

NAMES_CUT_AT_LEGAL_FORM_SQL = f"""
SELECT cnpj_basico, nome_fantasia AS original,
       trim(regexp_replace(nome_fantasia, '{_CUT}', ''), ' ') AS nome_normalizado
FROM establishments_raw WHERE regexp_matches(nome_fantasia, '{_CUT}')
"""

_FINAL = r"(?i)[ \t\n\r\f\v]+(?:EIRELI|EPP|LIMITADA|LTDA|ME|S\.A\.|S/A)\.?$"

NAMES_WITHOUT_FINAL_LEGAL_FORM_SQL = f"""
SELECT cnpj_basico, nome_fantasia AS original, regexp_replace(nome_fantasia, '{_FINAL}', '') AS nome_normalizado
FROM establishments_raw
"""

_STANDARD = r" (?:LTDA|S[./]A|EPP|(?:- )?ME)|[-.,0-9]"

STANDARD_NAMES_SQL = f"""
SELECT nome_fantasia, trim(regexp_replace(upper(nome_fantasia), '{_STANDARD}', '', 'g'), ' ') AS nome_padronizado
FROM establishments_raw
"""

COMPANY_NAMES_CLEANED_SQL = f"""
SELECT cnpj_basico, razao_social, sem AS sem_documento,
       CASE WHEN regexp_matches(sem, '{_CUT}') THEN trim(regexp_replace(sem, '{_CUT}', ''), ' ') ELSE sem END
         AS nucleo,
       trim(regexp_replace(upper(razao_social), '{_STANDARD}', '', 'g'), ' ') AS nome_padronizado
FROM (SELECT *, trim(regexp_replace(razao_social, '[0-9]+$', ''), ' ') AS sem FROM company_master)
"""

STAGING_AS_EXPORTED_SQL = """
SELECT coalesce(cnpj_basico, '') AS cnpj_basico, coalesce(cnpj_ordem, '') AS cnpj_ordem,
       coalesce(cnpj_dv, '') AS cnpj_dv, coalesce(identificador, '') AS identificador,
       coalesce(nome_fantasia, '') AS nome_fantasia, coalesce(situacao_cadastral, '') AS situacao_cadastral,
       coalesce(data_situacao_cadastral, '') AS data_situacao_cadastral,
       coalesce(motivo_situacao_cadastral, '') AS motivo_situacao_cadastral,
       coalesce(nome_da_cidade_no_exterior, '') AS nome_da_cidade_no_exterior, coalesce(pais, '') AS pais,
       coalesce(data_de_inicio_atividade, '') AS data_de_inicio_atividade,
       coalesce(cnae_fiscal_principal, '') AS cnae_fiscal_principal,
       coalesce(cnae_fiscal_secundaria, '') AS cnae_fiscal_secundaria,
       coalesce(tipo_de_logradouro, '') AS tipo_de_logradouro, coalesce(logradouro, '') AS logradouro,
       coalesce(numero, '') AS numero, coalesce(complemento, '') AS complemento, coalesce(bairro, '') AS bairro,
       coalesce(cep, '') AS cep, coalesce(uf, '') AS uf, coalesce(municipio, '') AS municipio
FROM establishments_raw
"""

_ALL = (
    "cnpj_basico, cnpj_ordem, cnpj_dv, identificador, nome_fantasia, situacao_cadastral, "
    "data_situacao_cadastral, motivo_situacao_cadastral, nome_da_cidade_no_exterior, pais, "
    "data_de_inicio_atividade, cnae_fiscal_principal, cnae_fiscal_secundaria, tipo_de_logradouro, "
    "logradouro, numero, complemento, bairro, cep, uf, municipio"
)

STAGING_NUMBERED_SQL = (
    f"SELECT row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in _ALL.split(', '))}) AS id, "
    f"{_ALL} FROM establishments_raw"
)

# Trigram sets: words are runs of letters and digits, each padded with two
# spaces before and one after; the set of 3-character windows.
_TRIGRAMS = (
    "list_distinct(flatten(list_transform("
    "list_filter(regexp_split_to_array(lower({x}), '[^\\pL\\p{{Nd}}]+'), lambda w: w <> ''), "
    "lambda w: list_transform(range(1, length(w) + 2), lambda i: substring('  ' || w || ' ', i, 3)))))"
)

NAMES_LIKE_SERVICOS_SQL = f"""
WITH t AS (
  SELECT nome_fantasia, {_TRIGRAMS.format(x='nome_fantasia')} AS a, {_TRIGRAMS.format(x="'SERVICOS'")} AS b
  FROM establishments_raw WHERE nome_fantasia IS NOT NULL
), s AS (
  SELECT nome_fantasia,
         CAST(CASE WHEN len(a) = 0 OR len(b) = 0 THEN 0
                   ELSE len(list_intersect(a, b)) / (len(a) + len(b) - len(list_intersect(a, b))) END AS FLOAT)
           AS score
  FROM t
)
SELECT nome_fantasia, score FROM s WHERE CAST(score AS DOUBLE) >= 0.3
"""

# Query name -> reference SQL.
BY_JOB = {
    "count_staging_rows": COUNT_STAGING_ROWS_SQL,
    "quality_gate": ACCEPTED_ROWS_SQL,
    "quality_rejects": REJECTED_ROWS_SQL,
    "reject_counts_by_state": REJECTS_BY_STATE_SQL,
    "unmask_postal_codes": UNMASKED_POSTAL_CODES_SQL,
    "strip_trailing_digits": NAMES_ENDING_IN_DIGITS_SQL,
    "strip_punctuation": NAMES_WITH_DOT_OR_SLASH_SQL,
    "punctuation_cleanup_report": PUNCTUATION_REVIEW_SQL,
    "cut_at_legal_suffix": NAMES_CUT_AT_LEGAL_FORM_SQL,
    "strip_final_legal_suffix": NAMES_WITHOUT_FINAL_LEGAL_FORM_SQL,
    "standardize_names": STANDARD_NAMES_SQL,
    "standardize_company_names": COMPANY_NAMES_CLEANED_SQL,
    "write_quoted_csv": STAGING_AS_EXPORTED_SQL,
    "assign_surrogate_ids": STAGING_NUMBERED_SQL,
    "trigram_search": NAMES_LIKE_SERVICOS_SQL,
}
