"""Golden tables that keep their ids over deliveries, and learned score weights; all rows are made up for the test."""

import math
import random
from collections import Counter

import pytest

from matchbook.operators import golden, weights
from matchbook.plans import jobs
from matchbook.schemas import STAGING_COLUMNS


def staging(spark, rows, partitions=3):
    made = [tuple(dict(zip(("cnpj_basico", "cnpj_ordem", "nome_fantasia"), r)).get(c) for c in STAGING_COLUMNS) for r in rows]
    return spark.createDataFrame(made, ", ".join(f"{c} string" for c in STAGING_COLUMNS)).repartition(partitions)


def test_copies_are_numbered_across_blocks(spark):
    rows = [(k, "1", None, "SOL" if k % 3 else "MAR") for k in range(1, 101)]
    table = spark.createDataFrame(rows, "id_golden long, cnpj_basico string, cnpj_ordem string, nome_original string")
    got = golden.number_copies(table, block=7).collect()
    for name, n in (("SOL", 67), ("MAR", 33)):
        assert sorted((r.id_golden, r.copy) for r in got if r.nome_original == name) == list(
            zip([r[0] for r in rows if r[3] == name], range(1, n + 1)))


def test_known_rows_keep_their_ids(spark, scratch):
    draw = random.Random(5)
    pool = [("1", "1", "SOL")] * 30 + [(str(draw.randint(1, 9)), draw.choice(["1", "2", None]), draw.choice(["MAR", "LUA", "??", None])) for _ in range(60)]
    old, new = draw.sample(pool, 60), draw.sample(pool, 70)
    keys = ("cnpj_basico", "cnpj_ordem")
    golden.write_golden(golden.build_golden(staging(spark, old), keep=keys), scratch)
    earlier = {r.id_golden: r for r in spark.read.parquet(scratch).collect()}
    rows = jobs.refresh_keeping_ids(spark, scratch, staging(spark, new, 5), scratch).collect()

    def same(r):
        return r.cnpj_basico, r.cnpj_ordem, r.nome_original

    usable = Counter(r for r in new if r[2] not in ("??", None))
    assert Counter(map(same, rows)) == usable
    kept = [r for r in rows if r.kept]
    assert Counter(map(same, kept)) == usable & Counter(map(same, earlier.values()))
    assert all(same(earlier[r.id_golden]) == same(r) and earlier[r.id_golden].data_processamento == r.data_processamento for r in kept)
    assert len({r.id_golden for r in kept}) == len(kept)
    added = sorted(r.id_golden for r in rows if not r.kept)
    assert added == list(range(max(earlier) + 1, max(earlier) + 1 + len(added))) and added
    retired = {r.id_golden for r in spark.read.parquet(jobs.table_path(spark, "refresh_golden_keeping_ids", scratch, "retired_ids")).collect()}
    assert retired == set(earlier) - {r.id_golden for r in kept}

    again = jobs.refresh_keeping_ids(spark, scratch, staging(spark, new, 2), scratch).collect()
    assert all(r.kept for r in again)
    assert {(r.id_golden, r.data_processamento, *same(r)) for r in again} == {(r.id_golden, r.data_processamento, *same(r)) for r in rows}


def test_next_company_follows_sorted_names(spark):
    table = spark.createDataFrame([("3", "B"), ("2", "B"), ("1", "É"), ("4", "A")], "cnpj_basico string, razao_social string")
    assert {tuple(r) for r in weights.with_next_company(table).collect()} == {("4", "A", "B"), ("2", "B", "B"), ("3", "B", "É"), ("1", "É", "A")}


def test_weights_are_at_the_minimum(spark):
    draw = random.Random(2)
    rows = [(draw.random() * (1 + label), draw.random(), draw.randint(0, 4) / 4, float(label), draw.randint(1, 9)) for label in (0, 1) * 150]
    learned = {r.term: r.weight for r in weights.learn_weights(
        spark.createDataFrame(rows, "trgm double, lev double, sound double, label double, rows long")).collect()}

    def slope(part):
        total = sum(r[4] for r in rows)
        loss = 0.0
        for r in rows:
            z = learned["intercept"] + sum(learned[t] * r[i] for i, t in enumerate(weights.PARTS))
            loss += r[4] * (1 / (1 + math.exp(-z)) - r[3]) * (1 if part is None else r[part])
        return loss / total + (0 if part is None else 0.002 * learned[weights.PARTS[part]])

    assert list(learned) == ["intercept", *weights.PARTS]
    assert all(slope(part) == pytest.approx(0, abs=1e-6) for part in (None, 0, 1, 2))


def test_examples_add_up_repeats(spark):
    names = weights.usable_names(staging(spark, [("1", "1", "SOL")] * 3 + [("1", "1", "??"), ("9", "1", "MAR")]))
    companies = weights.with_next_company(spark.createDataFrame([("1", "SOL"), ("2", "XYZ")], "cnpj_basico string, razao_social string"))
    got = {tuple(r) for r in weights.scored_examples(names, companies).collect()}
    assert got == {(1.0, 1.0, 1.0, 1.0, 3), (0.0, 0.0, 0.5, 0.0, 3)}
    assert weights.learn_weights(weights.scored_examples(names.limit(0), companies)).count() == 0


def test_examples_are_scored_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(weights, "NAMES_PER_TASK", 10)
    names = spark.createDataFrame([("1", f"SOL {i}", 1) for i in range(95)], "cnpj_basico string, name string, rows long")
    companies = spark.createDataFrame([("1", "SOL", "MAR")], "cnpj_basico string, own string, other string")
    scored = weights.scored_examples(names, companies)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [cnpj_basico" in plan and ", 10" in plan and plan.count("array_intersect") == 1
    assert scored.agg({"rows": "sum"}).first()[0] == 190
