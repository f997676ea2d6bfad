import datetime as dt

from pyspark.sql import functions as F

from matchbook.functions import text as T
from matchbook.operators import golden as G
from matchbook.operators.sampling import sample_rows
from matchbook.plans import jobs
from matchbook.schemas import STAGING_COLUMNS


def test_ids_are_dense_and_follow_the_order(spark, small):
    stg = jobs.staging(spark, small)
    for parts in (1, 7):
        ided = G.assign_surrogate_ids(stg.repartition(parts), order_by=STAGING_COLUMNS, id_col="id")
        rows = ided.orderBy("id").collect()
        assert [r["id"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [tuple("" if r[c] is None else "\x00" + r[c] for c in STAGING_COLUMNS) for r in rows]
        assert keys == sorted(keys)


def test_golden_build_gates_and_numbers(spark, small):
    stg = jobs.staging(spark, small)
    ts = dt.datetime(2026, 5, 1, 12, 0)
    build = G.build_golden(stg, processed_at=ts)
    golden = build.golden.collect()
    accepted = stg.filter(T.passes_gate("nome_fantasia")).count()
    assert len(golden) == accepted
    assert sorted(r["id_golden"] for r in golden) == list(range(1, accepted + 1))
    assert {r["data_processamento"] for r in golden} == {ts}
    assert build.rejects.count() == stg.count() - accepted
    counts = G.gate_counts(stg)
    assert counts["accepted"] == accepted


def test_append_continues_ids(spark, small, scratch):
    stg = jobs.staging(spark, small)
    digit = F.substring("cnpj_basico", -1, 1).cast("int")
    path = f"{scratch}/golden"
    first = G.write_golden(G.build_golden(stg.filter(digit % 2 == 0)), path).collect()
    batch = stg.filter(digit % 2 == 1)
    m = batch.filter(T.passes_gate("nome_fantasia")).count()
    after = G.append_golden(batch, path).collect()
    old_max = max(r["id_golden"] for r in first)
    new_ids = sorted(r["id_golden"] for r in after if r["id_golden"] > old_max)
    assert new_ids == list(range(old_max + 1, old_max + m + 1))
    before = {r["id_golden"]: tuple(r) for r in first}
    assert all(before[i] == tuple(r) for r in after for i in [r["id_golden"]] if i in before)
    again = G.append_golden(batch, path).count()
    assert again == len(first) + 2 * m


def test_sample_is_repeatable_and_partition_free(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "k")
    a = [r["k"] for r in sample_rows(df, 15, "k", 7).collect()]
    b = [r["k"] for r in sample_rows(df.repartition(9), 15, "k", 7).collect()]
    c = [r["k"] for r in sample_rows(df, 15, "k", 8).collect()]
    assert a == b and len(set(a)) == 15 and a != c
