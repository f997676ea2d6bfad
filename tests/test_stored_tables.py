"""Stored tables follow their input."""

import os
import re

from pyspark.sql import functions as F

from matchbook.operators import sampling
from matchbook.plans import jobs
from matchbook.schemas import STAGING_COLUMNS


def trigrams(name):
    words = (f"  {w} " for w in re.findall(r"[^\W_]+", name.lower()))
    return {w[k:k + 3] for w in words for k in range(len(w) - 2)}


def test_changed_input_is_never_answered_from_old_tables(spark, small, scratch):
    whole = spark.read.parquet(f"{small}/establishments_raw.parquet")
    table = os.path.join(scratch, "establishments_raw.parquet")
    sizes = []
    for rows in (whole.filter("identificador = '1'"), whole):
        rows.coalesce(1).write.mode("overwrite").parquet(table)
        golden = jobs.build_golden(spark, scratch)
        standard = {r.id_golden: r.nome_padronizado for r in golden.collect()}
        blocks = jobs.phonetic_block_sizes(spark, scratch).groupBy().sum("rows").first()[0]
        assert blocks == golden.filter("fonetica_primaria is not null").count()
        pairs = jobs.duplicate_report(spark, scratch).collect()
        assert pairs and {r.id_a for r in pairs} | {r.id_b for r in pairs} <= set(standard)
        audit = jobs.audit_duplicate_pairs(spark, scratch).collect()
        assert all((r.limpo_a, r.limpo_b) == (standard[r.id_a], standard[r.id_b]) for r in audit)
        assert {(r.id_a, r.id_b) for r in audit} <= {(r.id_a, r.id_b) for r in pairs}
        sizes.append(len(standard))
    assert sizes[0] < sizes[1]


def test_tables_of_an_earlier_golden_build_are_made_again(spark, small, scratch):
    """Ids follow how Spark splits the files, so the same input can give other ids."""
    whole = spark.read.parquet(f"{small}/establishments_raw.parquet")
    whole.repartition(3).write.parquet(os.path.join(scratch, "establishments_raw.parquet"))
    spark.read.parquet(f"{small}/search_terms.parquet").write.parquet(os.path.join(scratch, "search_terms.parquet"))
    size, seen = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    try:
        for most in (size, "20k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", most)
            golden = {r.id_golden: (r.nome_original, r.nome_padronizado) for r in jobs.build_golden(spark, scratch).collect()}
            audit = jobs.audit_duplicate_pairs(spark, scratch).collect()
            assert audit and all(((r.original_a, r.limpo_a), (r.original_b, r.limpo_b)) == (golden[r.id_a], golden[r.id_b]) for r in audit)
            assert all(len(trigrams(r.limpo_a) & trigrams(r.limpo_b)) >= 0.98 * len(trigrams(r.limpo_a)) for r in audit)
            found = {tuple(r) for r in jobs.postings_search(spark, scratch).collect()}
            assert found == {tuple(r) for r in jobs.trigram_search_batch(spark, scratch).collect()}
            clustered = {r.id_golden for r in jobs.duplicate_clusters(spark, scratch).collect()}
            assert clustered == {i for r in jobs.duplicate_report(spark, scratch).collect() for i in (r.id_a, r.id_b)}
            seen.append(golden)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert seen[0] != seen[1] and sorted(seen[0].values()) == sorted(seen[1].values())


def test_sampled_pairs_get_their_names_without_a_shuffle_of_the_golden_table(spark, scratch):
    rows = spark.range(60).select(*[F.lit(None).cast("string").alias(c) for c in STAGING_COLUMNS if c not in ("cnpj_basico", "nome_fantasia")],
                                  F.format_string("%08d", "id").alias("cnpj_basico"), F.format_string("PADARIA SOL %d", "id").alias("nome_fantasia"))
    rows.write.parquet(os.path.join(scratch, "establishments_raw.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a large golden table
        sample = jobs.audit_sample(spark, scratch)
        assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
        audited = sampling.sample_rows(jobs.audit_duplicate_pairs(spark, scratch), 20, "id_a", jobs.DEFAULT_SEED)
        assert sample.count() == 20 and sample.collect() == audited.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
