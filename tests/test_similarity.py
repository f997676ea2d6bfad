import regex
from pyspark.sql import functions as F

from matchbook.functions import similarity as S
from matchbook.operators.search import hybrid_parts

# a, b, shared, union, edit distance, Soundex a, Soundex b.
SCORES = [
    ("word", "two words", 4, 11, 5, "W630", "T632"),
    ("PECAS AUTO", "AUTO PECAS", 11, 11, 10, "P223", "A312"),
    ("servicos", "SERVICOS", 9, 9, 8, "S612", "S612"),
    ("SERVIÇOS", "SERVICOS", 6, 12, 1, "S612", "S612"),
    ("SERVISSOS", "SERVICOS", 6, 13, 2, "S612", "S612"),
    ("KOMERCIO", "COMERCIO", 6, 12, 1, "K562", "C562"),
    ("123 COMERCIO", "COMERCIO", 9, 13, 4, "C562", "C562"),
    ("ABC", "ABCDEFGH", 3, 10, 5, "A120", "A123"),
    ("OFISINA MECANICA", "OFICINA MECANICA", 14, 20, 1, "O125", "O125"),
    ("MECANICA OFICINA", "OFICINA MECANICA", 17, 17, 12, "M252", "O125"),
    ("OFICINA", "OFICINA MECANICA", 8, 17, 9, "O125", "O125"),
]


def python_trigrams(text):
    out = set()
    for word in regex.split(r"[^\p{L}\p{Nd}]+", text.lower()):
        if word:
            padded = "  " + word + " "
            out.update(padded[i:i + 3] for i in range(len(padded) - 2))
    return out


def test_scores_known_answers(spark):
    df = spark.createDataFrame([(s[0], s[1]) for s in SCORES], "a string, b string")
    got = df.select(
        "a", "b",
        S.trigram_similarity("a", "b").alias("sim"),
        S.edit_distance("a", "b").alias("lev"),
        S.soundex_code("a").alias("sa"),
        S.soundex_code("b").alias("sb"),
    ).collect()
    import numpy as np

    for row, case in zip(got, SCORES):
        assert row["sim"] == np.float32(case[2] / case[3]), case
        assert (row["lev"], row["sa"], row["sb"]) == case[4:], case


def test_threshold_compares_widened_float(spark):
    df = spark.createDataFrame([("ABC", "ABCDEFGH"), ("OFISINA MECANICA", "OFICINA MECANICA")], "a string, b string")
    got = df.select(
        S.passes(S.trigram_similarity("a", "b"), 0.3, strict=True).alias("gt03"),
        S.passes(S.trigram_similarity("a", "b"), 0.7, strict=True).alias("gt07"),
    ).collect()
    assert got[0]["gt03"] is True
    assert got[1]["gt07"] is False


def test_hybrid_scores_known_answers(spark):
    df = spark.createDataFrame(
        [("OFISINA MECANICA",), ("MECANICA OFICINA",), ("OFICINA",)], "n string"
    )
    parts = hybrid_parts(F.col("n"), F.lit("OFICINA MECANICA"), S.trigram_similarity("n", F.lit("OFICINA MECANICA")))
    got = [r[0] for r in df.select(parts["super_score"]).collect()]
    assert got == [83.1, 57.5, 56.7]


def test_rounding_goes_through_decimal(spark):
    df = spark.createDataFrame([(23, 40)], "a int, b int")
    got = df.select(S.round_float_score((F.col("a") / F.col("b")).cast("float"), 2)).first()[0]
    assert got == 0.58


def test_similarity_matches_brute_force_and_is_symmetric(spark, small):
    from matchbook.plans import jobs

    names = [r[0] for r in jobs.staging(spark, small).select("nome_fantasia").dropna().distinct().limit(300).collect()]
    pairs = [(a, b) for a, b in zip(names, names[1:] + names[:1])]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", S.trigram_similarity("a", "b").alias("s"), S.trigram_similarity("b", "a").alias("r")).collect()
    import numpy as np

    for row in got:
        ta, tb = python_trigrams(row["a"]), python_trigrams(row["b"])
        shared = len(ta & tb)
        want = 0.0 if not ta or not tb else shared / (len(ta) + len(tb) - shared)
        assert row["s"] == np.float32(want)
        assert row["s"] == row["r"]
        assert 0.0 <= row["s"] <= 1.0


def test_null_and_empty_inputs(spark):
    df = spark.createDataFrame([(None, "A"), ("", "ABC"), ("***", "***")], "a string, b string")
    got = [r[0] for r in df.select(S.trigram_similarity("a", "b")).collect()]
    assert got == [None, 0.0, 0.0]
    codes = [r[0] for r in df.select(S.soundex_code("a")).collect()]
    assert codes == [None, "", ""]
