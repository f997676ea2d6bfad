import numpy as np
import pytest
from pyspark.sql import functions as F

from matchbook.functions import similarity as S
from matchbook.operators import golden as G
from matchbook.operators import search as SR
from matchbook.plans import jobs


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module")
def names(spark, small):
    return jobs.staging(spark, small)


@pytest.fixture(scope="module")
def terms(spark):
    # made-up search terms for the test, with odd ones
    rows = [(1, "SERVICOS", "edit"), (2, "COMERCIO", "any"), (3, "", "any"), (4, "***", "sound"),
            (5, "AB", "any"), (6, "PADARIA", "any"), (7, "COMERCIO", "sound"), (8, "SRFK", "phonetic_code"),
            (9, "OFICINA MECANICA", "hybrid"), (10, "SUPERMERCADO", "hybrid")]
    return spark.createDataFrame(rows, "term_id bigint, term string, purpose string")


def test_edit_batch_equals_brute_force(names, terms):
    got = {(r["term_id"], r["nome_fantasia"]): (r["distance"], r["occurrences"])
           for r in SR.edit_distance_search_batch(names, terms).collect()}
    counts = {}
    for r in names.select("nome_fantasia").dropna().collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
    want = {}
    for t in terms.filter(F.col("purpose").isin("edit", "any")).collect():
        for name, occ in counts.items():
            d = _lev(t["term"], name)
            if 1 <= d <= 4:
                want[(t["term_id"], name)] = (d, occ)
    assert got == want


def test_sound_batch_equals_brute_force(spark, names, terms):
    distinct = names.select("nome_fantasia").dropna().distinct()
    t = terms.filter(F.col("purpose").isin("sound", "any"))
    pairs = distinct.crossJoin(t).select(
        "term_id", "nome_fantasia", "term", S.soundex_code("nome_fantasia").alias("c"), S.soundex_code("term").alias("tc")
    )
    want = {
        (r["term_id"], r["nome_fantasia"])
        for r in pairs.filter((S.soundex_grade(F.col("c"), F.col("tc")) == 4)
                              & ~F.lower("nome_fantasia").contains(F.lower("term"))).collect()
    }
    got = {(r["term_id"], r["nome_fantasia"]) for r in SR.sound_alike_search_batch(names, terms).collect()}
    assert got == want


@pytest.fixture(scope="module")
def golden(spark, names):
    return G.build_golden(names).golden.cache()


def _brute_trigram(golden, terms, threshold):
    g = [(r["id_golden"], r["nome_padronizado"]) for r in golden.select("id_golden", "nome_padronizado").collect()]
    t = terms.filter(F.col("purpose") != "phonetic_code").collect()
    from tests.test_similarity import python_trigrams

    out = {}
    for term in t:
        tt = python_trigrams(term["term"])
        for gid, name in g:
            ng = python_trigrams(name)
            if not tt or not ng:
                continue
            shared = len(tt & ng)
            score = np.float32(shared / (len(tt) + len(ng) - shared))
            if float(score) >= threshold:
                out[(term["term_id"], gid)] = score
    return out


def test_trigram_batch_scan_and_postings_equal_brute_force(spark, golden, terms, scratch):
    want = _brute_trigram(golden, terms, 0.3)
    scan = {(r["term_id"], r["id_golden"]): r["score"] for r in SR.trigram_search_batch(golden, terms).collect()}
    assert scan == want
    postings = SR.cluster_postings(SR.build_trigram_postings(golden), 4)
    postings.write.partitionBy("part").parquet(f"{scratch}/postings")
    stored = spark.read.parquet(f"{scratch}/postings")
    idx = {(r["term_id"], r["id_golden"]): r["score"] for r in SR.postings_search(stored, terms).collect()}
    assert idx == want


def test_postings_of_distinct_names_find_every_row(golden, terms):
    more = golden.unionByName(golden.withColumn("id_golden", F.col("id_golden") + 1_000_000))
    postings = SR.cluster_postings(SR.build_trigram_postings(SR.first_of_each_name(more)), 4)
    assert postings.agg(F.max("id_golden")).first()[0] < 1_000_000
    found = SR.repeat_for_equal_names(SR.postings_search(postings, terms), SR.rows_by_first(more))
    assert {(r["term_id"], r["id_golden"]): r["score"] for r in found.collect()} == _brute_trigram(more, terms, 0.3)


def test_prefix_filtered_search_has_full_recall(golden, terms):
    want = _brute_trigram(golden, terms, 0.5)
    for method in ("count", "prefix"):
        got = {(r["term_id"], r["id_golden"]): r["score"]
               for r in SR.approx_trigram_search_batch(golden, terms, method=method).collect()}
        assert got == want, method


def test_postings_rows(golden):
    p = SR.build_trigram_postings(golden)
    n = {r["id_golden"]: r["n"] for r in p.groupBy("id_golden").agg(F.count("*").alias("n")).collect()}
    sizes = {r["id_golden"]: r["n_trigrams"] for r in p.select("id_golden", "n_trigrams").distinct().collect()}
    assert n == sizes
    assert p.select("trigram", "id_golden").distinct().count() == p.count()


def test_hybrid_batch_equals_single_searches(names, terms):
    batch = SR.hybrid_search_batch(names, terms).collect()
    for term_id, term in [(9, "OFICINA MECANICA"), (10, "SUPERMERCADO")]:
        single = [(r["nome_fantasia"], r["super_score"]) for r in SR.hybrid_search(names, target=term).collect()]
        mine = sorted((r for r in batch if r["term_id"] == term_id), key=lambda r: r["rank"])
        assert [(r["nome_fantasia"], r["super_score"]) for r in mine] == single
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))


def test_single_target_searches(names):
    ed = SR.edit_distance_search(names).collect()
    assert all(1 <= r["distancia_edicao"] <= 4 and 9 <= len(r["nome_fantasia"]) <= 13 for r in ed)
    assert [r["distancia_edicao"] for r in ed] == sorted(r["distancia_edicao"] for r in ed)
    snd = SR.sound_alike_search(names).collect()
    assert all(r["nota_0_a_4"] >= 3 and "comercio" not in r["nome_fantasia"].lower() for r in snd)
    tri = SR.trigram_search(names).collect()
    assert all(float(r["score"]) >= 0.3 for r in tri)
    assert [r["score"] for r in tri] == sorted((r["score"] for r in tri), reverse=True)
    tve = SR.trigram_vs_edit_search(names).collect()
    assert len(tve) <= 15
    keys = [(-r["score_trigram"], -r["distancia_levenshtein"]) for r in tve]
    assert keys == sorted(keys)


def test_phonetic_lookup_matches_both_keys(spark, terms):
    ts = None
    g = spark.createDataFrame(
        [(1, "SERVICOS", "SRFK", "SRFK", ts), (2, "X", "SRFK", "SRFS", ts), (3, "Y", "AAAA", "SRFK", ts),
         (4, "Z", None, None, ts)],
        "id_golden bigint, nome_original string, fonetica_primaria string, fonetica_secundaria string, "
        "data_processamento timestamp",
    )
    got = sorted((r["term_id"], r["id_golden"], r["matched_on"]) for r in SR.phonetic_lookup(g, terms).collect())
    assert got == [(8, 1, "alternate"), (8, 1, "primary"), (8, 2, "primary"), (8, 3, "alternate")]


def test_phonetic_block_search_reads_only_term_blocks(spark, golden, terms):
    from matchbook.functions.phonetics import double_metaphone

    got = SR.phonetic_block_search(golden, terms, purposes=["any"], k=5).collect()
    blocks = {r["term_id"]: set(double_metaphone(r["term"]))
              for r in terms.filter(F.col("purpose") == "any").collect()}
    by_term = {}
    for r in got:
        assert r["block"] in blocks.get(r["term_id"], set()), r
        by_term.setdefault(r["term_id"], []).append(r)
    for rows in by_term.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
    assert 2 in by_term and 6 in by_term


def _levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_searches_equal_brute_force(names):
    every = [r[0] for r in names.select("nome_fantasia").collect() if r[0] is not None]
    near = sorted((d, n) for n in every if 9 <= len(n) <= 13 and 1 <= (d := _levenshtein(n, "SERVICOS")) <= 4)
    got = SR.edit_distance_search(names, k=None).collect()
    assert near and [(r["distancia_edicao"], r["nome_fantasia"]) for r in got] == near

    alike = {r["nome_fantasia"] for r in SR.trigram_search(names, target="AUTO PECAS").collect() if r["score"] > 0.31}
    both = SR.trigram_vs_edit_search(names, k=None).collect()
    assert alike and alike <= {r["nome_fantasia"] for r in both}
    assert all(r["distancia_levenshtein"] == _levenshtein(r["nome_fantasia"], "AUTO PECAS") for r in both)


def test_sound_alike_search_finds_worked_codes(spark):
    """COMERCIO is C562; KOMERCIO agrees in three places, CONRADO (C563) in three, PADARIA (P360) in one."""
    rows = spark.createDataFrame([("KOMERCIO",), ("CONRADO",), ("PADARIA",), ("COMERCIO X",), (None,)], "nome_fantasia string")
    got = [(r["nome_fantasia"], r["soundex_code"], r["nota_0_a_4"]) for r in SR.sound_alike_search(rows).collect()]
    assert got == [("CONRADO", "C563", 3), ("KOMERCIO", "K562", 3)]


def test_shared_trigrams_are_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(SR, "NAMES_PER_TASK", 10)
    names = spark.createDataFrame([(f"PADARIA {i}",) for i in range(95)], "name string")
    terms = spark.range(1).select(F.col("id").alias("term_id"), F.lit("PADARIA").alias("term"))
    found = SR.trigram_matches_by_counting(names, ["name"], "name", terms, 0.3)
    assert found.count() == 95 and found.rdd.getNumPartitions() == 10


def test_phonetic_block_search_makes_each_trigram_set_once(golden, terms):
    plan = SR.phonetic_block_search(golden, terms)._jdf.queryExecution().optimizedPlan().toString()
    made = [line for line in plan.splitlines() if "regexp_extract_all" in line]
    assert len(made) == 2 and all(line.count("regexp_extract_all") == 1 for line in made)


def test_postings_meet_the_terms_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(SR, "POSTINGS_PER_TASK", 100)
    names = spark.range(1, 96).select(F.col("id").alias("id_golden"), F.concat(F.lit("PADARIA "), "id").alias("nome_padronizado"))
    terms = spark.range(5).select(F.col("id").alias("term_id"), F.lit("PADARIA").alias("term"), F.lit("any").alias("purpose"))
    found = SR.postings_search(SR.cluster_postings(SR.build_trigram_postings(names)), terms)
    # Each name shares the eight trigrams of PADARIA: 760 postings, whatever the number of terms.
    assert found.count() == 5 * 95 and found.rdd.getNumPartitions() == 8
