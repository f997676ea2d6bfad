"""Merged clusters, their quality, and current rows, against brute force on small made-up tables."""

import random
from collections import Counter
from itertools import combinations

import pytest

from matchbook.operators import duplicates, merging
from matchbook.schemas import STAGING_COLUMNS


@pytest.fixture(scope="module")
def rows():
    """(id, company root, standard name, cluster), with one company and one cluster that hold many rows."""
    draw = random.Random(3)
    made = [(k, draw.choice(["1", "1", "1", "2", "3", str(k)]), draw.choice(["SOL", "SOL", "MAR", "", "ÓTICA"]), draw.randint(0, 40) // 8 * 8)
            for k in range(400)]
    return [(k, root, name, min(i for i, *_, c in made if c == cluster)) for k, root, name, cluster in made]


@pytest.fixture(scope="module")
def members(spark, rows):
    golden = spark.createDataFrame([r[:3] for r in rows], "id_golden long, cnpj_basico string, nome_padronizado string")
    several = Counter(c for *_, c in rows)
    clusters = spark.createDataFrame([(r[0], r[3]) for r in rows if several[r[3]] > 1], "id_golden long, cluster_id long")
    return merging.cluster_members(golden, clusters).cache()


def test_merged_rows_equal_brute_force(members, rows):
    got = {r.cluster_id: (r.cluster_size, r.nome_padronizado, r.company_roots) for r in merging.merge_clusters(members).collect()}
    wanted = {}
    for cluster in {r[3] for r in rows}:
        own = [r for r in rows if r[3] == cluster]
        names = Counter(r[2] for r in own)
        wanted[cluster] = (len(own), min(names, key=lambda n: (-names[n], n.encode())), sorted({r[1] for r in own}))
    assert got == wanted and sum(size for size, *_ in got.values()) == len(rows)


def test_quality_equals_brute_force(members, rows):
    counts = merging.company_counts(members)
    got = {r.cnpj_basico: tuple(r)[1:] for r in merging.quality_by_company(counts).collect()}
    wanted = {}
    for root, n in Counter(r[1] for r in rows).items():
        if n > 1:
            spread = Counter(r[3] for r in rows if r[1] == root)
            wanted[root] = (n, len(spread), max(spread.values()), sum(r[3] in spread and r[1] != root for r in rows))
    assert got == wanted
    company, cluster = ({(a[0], b[0]) for a, b in combinations(rows, 2) if a[k] == b[k]} for k in (1, 3))
    quality = merging.pair_quality(counts).first()
    assert quality.precision == pytest.approx(len(company & cluster) / len(cluster))
    assert quality.recall == pytest.approx(len(company & cluster) / len(company))


def test_latest_whole_row_stays(spark):
    def row(root, number, day, **more):
        return tuple({"cnpj_basico": root, "cnpj_ordem": number, "data_situacao_cadastral": day, **more}.get(c, "x") for c in STAGING_COLUMNS)

    days = ["20240229", "20230229", "01/03/2024", "00000000", "0", None, "20241301", "20240431", "2024031", "99/99/9999", "00010101"]
    old = [row("1", "0001", d, uf=str(k)) for k, d in enumerate(days)]
    ties = [row("2", "1", "20200101", uf=None), row("2", "1", "01/01/2020", uf="AA"), row("2", "1", "20200101", uf="AB")]
    undated = [row("3", "1", "0", uf="B"), row("3", "1", None, uf="C")]
    unknown = [row("4", "", "20200101"), row("4", "", "20200101"), row("4", None, "0")]
    schema = ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    table = spark.createDataFrame(old + ties + undated + unknown + old[:2], schema).repartition(3)
    current = merging.current_establishments(table)
    kept = Counter(map(tuple, current.collect()))
    assert kept == Counter([old[2], ties[2], undated[0], *unknown])
    assert Counter(map(tuple, merging.current_establishments(current).collect())) == kept
    assert merging.current_establishments(table.limit(0)).count() == 0


def test_dictionary_order_finds_other_pairs(spark):
    names = ["PADARIA SOL", "PADARIA SOLX", "PÁDARIA SOL", "PADARIA SOLZ", "PADARIAA SOL", "", "PADARIA SOL"]
    golden = spark.createDataFrame([(k, n, "PTRS") for k, n in enumerate(names)],
                                   "id_golden long, nome_padronizado string, fonetica_primaria string")
    got = {(r.id_a, r.id_b): r for r in duplicates.duplicate_report_collated(golden, 0.4).collect()}
    plain = {(r.id_a, r.id_b): r.score for r in duplicates.duplicate_report(golden, 0.4).collect()}
    assert {k: r.score for k, r in got.items() if r.found_by != "collated"} == plain
    # Á comes after Z by code points, but beside A in a dictionary.
    assert got[6, 2].found_by == "collated" and got[0, 6].found_by == "both"
    assert all((r.empresa_a, r.id_a) < (r.empresa_b, r.id_b) for r in got.values())
