import datetime as dt
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from matchbook.functions.similarity import trigram_similarity
from matchbook.operators import duplicates as DUP
from matchbook.operators import golden as G
from matchbook.plans import jobs

# id, original name, standard name and block, worked by hand.
ROWS = [
    (1, "PADARIA SOL LTDA", "PADARIA SOL", "PTRS"),
    (2, "Padaria Sol - ME", "PADARIA SOL", "PTRS"),
    (3, "PADARIA SOL 12345678901", "PADARIA SOL", "PTRS"),
    (4, "PADARIA SOLAR", "PADARIA SOLAR", "PTRS"),
    (5, "PADARIA SUL", "PADARIA SUL", "PTRS"),
    (6, "AUTO PECAS", "AUTO PECAS", "ATPK"),
    (7, "PECAS AUTO", "PECAS AUTO", "PKST"),
    (8, "OFICINA MECANICA", "OFICINACANICA", "AFSN"),
    (9, "OFISINA MECANICA", "OFISINACANICA", "AFSN"),
]


def _golden(spark, rows=ROWS):
    ts = dt.datetime(2026, 1, 1)
    data = [(i, o, s, b, b, ts) for i, o, s, b in rows]
    return spark.createDataFrame(
        data,
        "id_golden bigint, nome_original string, nome_padronizado string, fonetica_primaria string, "
        "fonetica_secundaria string, data_processamento timestamp",
    )


def test_report_known_answer(spark):
    golden = _golden(spark)
    report = DUP.duplicate_report(golden, partitions=3).collect()
    got = sorted((r["id_a"], r["id_b"], round(float(r["score"]), 6)) for r in report)
    assert got == [(1, 2, 1.0), (2, 3, 1.0), (3, 4, round(11 / 15, 6))]
    audit = DUP.audit_duplicate_pairs(DUP.duplicate_report(golden), golden).collect()
    assert sorted((r["id_a"], r["id_b"]) for r in audit) == [(1, 2), (2, 3)]


def _window_pairs(golden):
    w = Window.partitionBy("fonetica_primaria").orderBy("nome_padronizado", "id_golden")
    return (
        golden.filter(F.col("fonetica_primaria").isNotNull())
        .select(
            F.col("id_golden").alias("id_a"), F.col("nome_padronizado").alias("empresa_a"),
            F.lead("id_golden").over(w).alias("id_b"), F.lead("nome_padronizado").over(w).alias("empresa_b"),
            F.col("fonetica_primaria").alias("block"),
        )
        .filter(F.col("id_b").isNotNull())
    )


def test_neighbor_pairs_equal_a_plain_window_for_any_partitioning(spark, small):
    golden = G.build_golden(jobs.staging(spark, small)).golden.cache()
    want = sorted(tuple(r) for r in _window_pairs(golden).collect())
    for parts in (None, 1, 5, 23):
        got = sorted(tuple(r) for r in DUP.neighbor_pairs(golden, partitions=parts).collect())
        assert got == want, parts


def test_block_of_n_rows_gives_n_minus_1_pairs(spark):
    rows = [(i, "X", "SAME", "B") for i in range(1, 41)] + [(100, "Y", "Y", None)]
    golden = _golden(spark, rows)
    pairs = DUP.neighbor_pairs(golden, partitions=6).collect()
    assert len(pairs) == 39
    assert sorted((r["id_a"], r["id_b"]) for r in pairs) == [(i, i + 1) for i in range(1, 40)]


def _components_by_python(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_match_union_find(spark):
    # a long chain, a star, a cycle and a lone pair, in mixed directions
    edges = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(1, 60)]
    edges += [(100, 101), (102, 100), (100, 103), (200, 201), (201, 202), (202, 200), (300, 301), (301, 300)]
    df = spark.createDataFrame(edges, "id_a bigint, id_b bigint")
    got = {r["id_golden"]: (r["cluster_id"], r["cluster_size"]) for r in DUP.duplicate_clusters(df).collect()}
    assert got == _components_by_python(edges)


def test_block_sizes_and_heavy_hitters(spark):
    golden = _golden(spark)
    sizes = {r["block"]: (r["rows"], r["distinct_names"], r["candidate_pairs"])
             for r in DUP.phonetic_block_sizes(golden).collect()}
    assert sizes["PTRS"] == (5, 3, 4)
    top = DUP.block_heavy_hitters(golden, k=2).collect()
    assert [(r["block"], r["est_rows"]) for r in top] == [("PTRS", 5), ("AFSN", 2)]


def test_pairs_scores_above_threshold_only(spark, small):
    golden = G.build_golden(jobs.staging(spark, small)).golden
    report = DUP.duplicate_report(golden)
    rescored = report.select(trigram_similarity("empresa_a", "empresa_b").alias("s"), "score")
    assert rescored.filter(F.col("s") != F.col("score")).count() == 0
    assert report.filter(F.col("score").cast("double") <= 0.7).count() == 0


def test_report_from_both_keys(spark):
    ts = dt.datetime(2026, 1, 1)
    # made-up golden rows whose alternate keys join blocks the primary keys split
    rows = [(1, "A", "FARMACIA SOL", "FRMS", "FRMX"), (2, "B", "FARMACIA SOL", "FRMX", "FRMX"),
            (3, "C", "PADARIA SOL", "PTRS", "PTRS"), (4, "D", "PADARIA SOL", "PTRS", "PTRS")]
    golden = spark.createDataFrame(
        [(i, o, s, p, a, ts) for i, o, s, p, a in rows],
        "id_golden bigint, nome_original string, nome_padronizado string, fonetica_primaria string, "
        "fonetica_secundaria string, data_processamento timestamp",
    )
    got = {(r["id_a"], r["id_b"]): r["found_by"] for r in DUP.duplicate_report_both_keys(golden).collect()}
    assert got == {(1, 2): "alternate", (3, 4): "both"}


def test_hot_block_is_spread_over_partitions(spark):
    # made-up golden rows: one block holds 40% of all rows, with few names
    hot = [(i, "X", f"REDE SUPER {i % 7}", "RTSP") for i in range(1, 4001)]
    rest = [(10000 + i, "Y", f"LOJA {i}", f"B{i % 300:03d}") for i in range(6000)]
    golden = _golden(spark, hot + rest)
    sizes = [r["n"] for r in DUP.ranged_rows(golden, partitions=10).groupBy(F.spark_partition_id().alias("p"))
             .agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 10 and max(sizes) < 2 * (10000 / 10)
    got = sorted(tuple(r) for r in DUP.neighbor_pairs(golden, partitions=10).collect())
    assert got == sorted(tuple(r) for r in _window_pairs(golden).collect())


def test_pairs_are_scored_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(DUP, "ROWS_PER_TASK", 10)
    golden = spark.range(200).select(F.col("id").alias("id_golden"), F.format_string("PADARIA SOL %03d", "id").alias("nome_padronizado"),
                                     F.lit("PTRS").alias("fonetica_primaria"))
    pairs = DUP.neighbor_pairs(golden)
    assert pairs.count() == 199 and pairs.rdd.getNumPartitions() >= 20


def test_trigram_sets_of_a_pair_are_compared_once(spark):
    pairs = spark.createDataFrame([(1, "PADARIA SOL", 2, "PADARIA SOLAR")], "id_a long, empresa_a string, id_b long, empresa_b string")
    report = DUP.score_pairs(pairs)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("array_intersect") == 1
    assert [r["id_b"] for r in report.collect()] == [2]


def test_equal_names_are_scored_without_trigram_sets(spark):
    rows = [(1, "PADARIA SOL", 2, "PADARIA SOL"), (3, "*** /", 4, "*** /"), (5, "", 6, ""), (7, "ÇÃÉ", 8, "ÇÃÉ"), (9, None, 10, None),
            (11, "PADARIA SOL", 12, "padaria/sol"), (13, "PADARIA SOL", 14, "PADARIA SUL")]
    report = DUP.score_pairs(spark.createDataFrame(rows, "id_a long, empresa_a string, id_b long, empresa_b string"))
    assert "CASE WHEN NOT (empresa_a" in report._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["id_a"], r["score"]) for r in report.collect()) == [(1, 1.0), (7, 1.0), (11, 1.0)]
