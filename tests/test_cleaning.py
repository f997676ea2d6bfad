from pyspark.sql import functions as F

from matchbook.functions import text as T
from matchbook.operators import cleaning as C
from matchbook.plans import jobs

# Input, then expected C1 (trailing digits), C2 (punctuation), C5 (cut at
# suffix), C6 (final suffix), standard name, whole-word standard name.
# "=" means unchanged.
CASES = [
    ("PADARIA SOL 12345678901", "PADARIA SOL", "=", "=", "=", "PADARIA SOL", "PADARIA SOL"),
    ("PADARIA SOL LTDA", "=", "=", "PADARIA SOL", "PADARIA SOL", "PADARIA SOL", "PADARIA SOL"),
    ("Padaria Sol - ME", "=", "Padaria Sol  ME", "Padaria Sol -", "Padaria Sol -", "PADARIA SOL", "PADARIA SOL"),
    ("OFICINA MECANICA", "=", "=", "=", "=", "OFICINACANICA", "="),
    ("SUPER MERCADO S.A.", "=", "SUPER MERCADO SA", "SUPER MERCADO", "SUPER MERCADO", "SUPERRCADO", "SUPER MERCADO"),
    ("JOAO SILVA MEI", "=", "=", "JOAO SILVA", "=", "JOAO SILVAI", "="),
    ("J.B. TRANSPORTES S/A", "=", "JB TRANSPORTES SA", "J.B. TRANSPORTES", "J.B. TRANSPORTES", "JB TRANSPORTES",
     "JB TRANSPORTES"),
    ("LAVA-JATO", "=", "LAVAJATO", "=", "=", "LAVAJATO", "LAVAJATO"),
    ("ALFA LTDA FILIAL 2", "ALFA LTDA FILIAL", "=", "ALFA", "=", "ALFA FILIAL", "ALFA FILIAL"),
    ("POSTO 24 HORAS", "=", "=", "=", "=", "POSTO  HORAS", "POSTO  HORAS"),
    ("CASA MEÇA", "=", "=", "=", "=", "CASAÇA", "="),
    ("1 ME", "=", "=", "1", "1", "", ""),
    ("12345678901", "", "=", "=", "=", "", ""),
]


def test_cleaning_rules_known_answers(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "x string")
    got = df.select(
        "x",
        T.strip_trailing_digits("x").alias("c1"),
        T.delete_chars("x", T.NAME_PUNCTUATION).alias("c2"),
        T.cut_at_legal_suffix("x").alias("c5"),
        T.strip_final_legal_suffix("x").alias("c6"),
        T.standardize("x").alias("c7"),
        T.standardize("x", whole_word=True).alias("c7w"),
    ).collect()
    by_input = {r["x"]: r for r in got}
    for case in CASES:
        row = by_input[case[0]]
        for expected, key in zip(case[1:], ["c1", "c2", "c5", "c6", "c7", "c7w"]):
            want = case[0] if expected == "=" else expected
            assert row[key] == want, (case[0], key, row[key], want)


def test_filters_select_only_affected_rows(spark):
    df = spark.createDataFrame(
        [("PADARIA SOL 1",), ("PADARIA SOL 1 ",), ("LAVA-JATO",), ("J.B. X",), ("A/B",), ("CASA MEÇA",),
         ("X\tLTDA",), ("X LTDA",), (None,)],
        "nome_fantasia string",
    )
    digits = {r[0] for r in C.strip_trailing_digits(df).select("nome_fantasia").collect()}
    assert digits == {"PADARIA SOL 1"}
    punct = {r[0] for r in C.strip_punctuation(df).select("nome_fantasia").collect()}
    assert punct == {"J.B. X", "A/B"}
    cut = {r[0] for r in C.cut_at_legal_suffix(df).select("nome_fantasia").collect()}
    assert cut == {"X\tLTDA"}


def test_quality_gate_known_answers(spark):
    rejected = [None, "", "   ", "12345678901", "***", "AB", "ÇÃÉ"]
    accepted = ["ABC", "A12", "1 ME", "\t\tA"]
    df = spark.createDataFrame([(v,) for v in rejected + accepted], "nome_fantasia string")
    ok = {r[0] for r in C.quality_gate(df).collect()}
    bad = C.quality_rejects(df).collect()
    assert ok == set(accepted)
    assert sorted((r[0] for r in bad), key=str) == sorted(rejected, key=str)
    assert {r[1] for r in bad} == {T.GATE_REASON}


def test_gate_and_rejects_partition_the_input(spark, small):
    stg = jobs.staging(spark, small)
    assert C.quality_gate(stg).count() + C.quality_rejects(stg).count() == stg.count()


def test_postal_codes_and_rule_check(spark):
    df = spark.createDataFrame(
        [("01.234-567", "A.B"), ("01234-567", "A-B/C"), ("01234 567", None), ("1234567", ""), (None, "X")],
        "cep string, nome_fantasia string",
    )
    got = C.compare_cleaning_rules(C.unmask_postal_codes(df)).collect()
    assert [r["cep_numerico"] for r in got] == ["01234567", "01234567", "01234567", "1234567", None]
    assert all(r["validacao"] == T.SAME_RESULT_LABEL for r in got if r["nome_fantasia"] is not None)
    assert [r["validacao"] for r in got if r["nome_fantasia"] is None] == [None]


def test_reject_counts_by_state_groups(spark):
    df = spark.createDataFrame(
        [("ABC", " sp"), ("AB", "SP"), ("ABC", None), ("", ""), ("XYZ", "rj")], "nome_fantasia string, uf string"
    )
    got = {r["uf"]: (r["rows"], r["accepted"], r["rejected"]) for r in C.reject_counts_by_state(df).collect()}
    assert got == {"SP": (2, 1, 1), None: (1, 1, 0), "": (1, 0, 1), "RJ": (1, 1, 0)}


def test_cleaning_rule_impact_counts_match_single_rules(spark, small):
    stg = jobs.staging(spark, small)
    impact = {r["rule"]: r["affected"] for r in C.cleaning_rule_impact(stg).collect()}
    assert impact["strip_trailing_digits"] == jobs.strip_trailing_digits(spark, small).count()
    assert impact["strip_punctuation"] == jobs.strip_punctuation(spark, small).count()
    assert impact["cut_at_legal_suffix"] == jobs.cut_at_legal_suffix(spark, small).count()
    changed = stg.filter(F.col("nome_fantasia") != T.standardize("nome_fantasia")).count()
    assert impact["standardize_names"] == changed


def test_approx_distinct_within_five_percent(spark, data_root):
    import os

    stg = jobs.staging(spark, os.path.join(data_root, "sf0.01"))
    est = {r["uf"]: r["est_distinct_names"] for r in C.approx_distinct_names_by_state(stg).collect()}
    exact = {r["uf"]: r["n"] for r in stg.filter(F.col("nome_fantasia").isNotNull())
             .groupBy(T.normalized_state("uf").alias("uf")).agg(F.count_distinct("nome_fantasia").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
