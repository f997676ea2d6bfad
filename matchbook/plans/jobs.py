"""Named jobs: each reads the input tables from a data folder and returns a
DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``establishments_raw``, ``company_master``, ``export_lines`` and
``search_terms``.  Jobs that store tables (the golden table, the duplicate
report, postings, staging, CSV exports) write them below the session's
``spark.checkpoint.dir`` and return what they stored, read back.

The golden table, the duplicate report and the trigram postings of a data
folder are shared: ``build_golden``, ``duplicate_report`` and
``build_trigram_postings`` rebuild and replace them, and the jobs that use
them read the stored snapshot.  Each table notes what it was made from, so one
made from earlier input or from an earlier golden table, whose ids may differ,
is built again and never read.  Loads and builds store their row counts in a
table ``counts`` beside their result.
Variants (whole-word names, kept source keys, the company file, corrupted
input) store their own tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.functions import text as T
from matchbook.functions.phonetics import metaphone_code
from matchbook.operators import cleaning as C
from matchbook.operators import duplicates as DUP
from matchbook.operators import golden as G
from matchbook.operators import linking, merging
from matchbook.operators import noise as N
from matchbook.operators import profiling, sampling
from matchbook.operators import search as SR
from matchbook.operators import typos, weights
from matchbook.schemas import COMPANY, COMPANY_COLUMNS, STAGING_COLUMNS
from matchbook.sources import csv_files, deliveries, export_lines
from matchbook.sources.tables import build_table, origin_of, reload_table, source_version, table_path

DEFAULT_SEED = 42


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "establishments_raw").select(*STAGING_COLUMNS)


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_master").select(*COMPANY_COLUMNS)


def terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms")


def store_counts(spark: SparkSession, data_dir: str, job: str, **tables: DataFrame) -> DataFrame:
    """``(table, rows)``: how many rows a job stored in each of its tables, kept beside them."""
    counts = [(name, table.count()) for name, table in tables.items()]
    return reload_table(spark.createDataFrame(counts, "table string, rows long"), table_path(spark, job, data_dir, "counts"))


# -- cleaning -----------------------------------------------------------------

def strip_trailing_digits(spark, data_dir):
    """Names ending in a digit run (a pasted id), before and after removing it."""
    df = staging(spark, data_dir).withColumnRenamed("nome_fantasia", "nome_original")
    return C.strip_trailing_digits(df, "nome_original").select("cnpj_basico", "uf", "nome_original", "nome_limpo")


def strip_punctuation(spark, data_dir):
    """Names holding '.' or '/', with dots, hyphens and slashes deleted."""
    df = staging(spark, data_dir).withColumnRenamed("nome_fantasia", "nome_original")
    return C.strip_punctuation(df, "nome_original").select("cnpj_basico", "nome_original", "nome_limpo")


def unmask_postal_codes(spark, data_dir):
    """Every postal code with its mask characters removed."""
    df = staging(spark, data_dir).withColumnRenamed("cep", "cep_original")
    return C.unmask_postal_codes(df, "cep_original").select("cnpj_basico", "cep_original", "cep_numerico")


def punctuation_cleanup_report(spark, data_dir):
    """Cleaned name and unmasked postal code side by side, with the rule check."""
    df = staging(spark, data_dir).withColumnRenamed("nome_fantasia", "nome_original").withColumnRenamed(
        "cep", "cep_original"
    )
    df = C.strip_punctuation(df, "nome_original")
    df = C.unmask_postal_codes(df, "cep_original")
    df = C.compare_cleaning_rules(df, "nome_original")
    return df.select("cnpj_basico", "nome_original", "nome_limpo", "cep_original", "cep_numerico", "validacao")


def cut_at_legal_suffix(spark, data_dir):
    """Names cut at their first legal-form word."""
    df = staging(spark, data_dir).withColumnRenamed("nome_fantasia", "original")
    return C.cut_at_legal_suffix(df, "original").select("cnpj_basico", "original", "nome_normalizado")


def strip_final_legal_suffix(spark, data_dir):
    """Every name with one final legal-form suffix removed."""
    df = staging(spark, data_dir).withColumnRenamed("nome_fantasia", "original")
    return C.strip_final_legal_suffix(df, "original").select("cnpj_basico", "original", "nome_normalizado")


def standardize_names(spark, data_dir):
    """Every trade name beside its standard matching name."""
    return C.standardize_names(staging(spark, data_dir)).select("nome_fantasia", "nome_padronizado")


def standardize_names_whole_word(spark, data_dir):
    """Standard names that drop legal suffixes only as whole words."""
    return C.standardize_names(staging(spark, data_dir), whole_word=True).select("nome_fantasia", "nome_padronizado")


def standardize_company_names(spark, data_dir):
    """Legal names without pasted ids, cut at the legal form, and standardized."""
    df = companies(spark, data_dir)
    sem = T.strip_trailing_digits("razao_social")
    return df.select(
        "cnpj_basico",
        "razao_social",
        sem.alias("sem_documento"),
        F.when(T.has_legal_suffix(sem), T.cut_at_legal_suffix(sem)).otherwise(sem).alias("nucleo"),
        T.standardize("razao_social").alias("nome_padronizado"),
    )


def cleaning_rule_impact(spark, data_dir):
    """How many staging rows each cleaning rule changes."""
    return C.cleaning_rule_impact(staging(spark, data_dir))


def approx_distinct_names_by_state(spark, data_dir):
    """Estimated distinct trade names per state."""
    return C.approx_distinct_names_by_state(staging(spark, data_dir))


def quality_gate(spark, data_dir):
    """Staging rows whose trade name is usable."""
    return C.quality_gate(staging(spark, data_dir))


def quality_rejects(spark, data_dir):
    """Staging rows the gate drops, with the reason."""
    return C.quality_rejects(staging(spark, data_dir))


def reject_counts_by_state(spark, data_dir):
    """Accepted and rejected staging rows per state."""
    return C.reject_counts_by_state(staging(spark, data_dir))


def count_staging_rows(spark, data_dir):
    """The number of staging rows, repeats included."""
    return sampling.count_rows(staging(spark, data_dir))


def correct_name_typos(spark, data_dir):
    """Every trade name with its typing errors corrected by the table's own frequent words.

    The corrections are stored with both words' frequencies, for review.
    """
    names = staging(spark, data_dir).select("nome_fantasia")
    distinct = names.filter(F.col("nome_fantasia").isNotNull()).groupBy(F.col("nome_fantasia").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"))
    frequencies = reload_table(typos.word_frequencies(distinct), table_path(spark, "correct_name_typos", data_dir, "words"))
    found = typos.find_corrections(frequencies)
    corrections = reload_table(found, table_path(spark, "correct_name_typos", data_dir, "corrections"))
    return typos.correct_names(names, corrections)


def link_orphan_establishments(spark, data_dir):
    """A company for each establishment whose root the company file lacks, where its name fits just one."""
    rows = staging(spark, data_dir).select("cnpj_basico", "cnpj_ordem", "nome_fantasia")
    return linking.link_orphans(rows, companies(spark, data_dir))


def profile_staging_columns(spark, data_dir):
    """Missing, blank and distinct values, top value and top format of each staging column."""
    return profiling.profile_columns(staging(spark, data_dir))


def check_staging_constraints(spark, data_dir):
    """Staging rows with a wrong number, a repeated key, an unknown company or a state that does not fit.

    Repeated keys, unknown roots and each municipality's usual state are stored, for review.
    """
    rows = staging(spark, data_dir)

    def stored(name: str, table: DataFrame) -> DataFrame:
        return reload_table(table, table_path(spark, "check_staging_constraints", data_dir, name))

    return profiling.broken_constraints(
        rows, stored("repeated_keys", profiling.repeated_keys(rows)),
        stored("unknown_roots", profiling.unknown_roots(rows, companies(spark, data_dir))),
        stored("usual_states", profiling.usual_states(rows)))


def discover_name_suffixes(spark, data_dir):
    """Last words that companies' trade names carry in some rows and lack in others."""
    names = profiling.company_names(staging(spark, data_dir))
    return profiling.suffix_words(reload_table(names, table_path(spark, "discover_name_suffixes", data_dir, "names")))


def registry_changes(spark, data_dir, since: str = "20241231", until: str = "20251231"):
    """Establishments that are new or differ between the ends of two days, by default over the year 2025."""
    return merging.registry_changes(staging(spark, data_dir), since, until)


# -- golden table -----------------------------------------------------------

def add_phonetic_keys(spark, data_dir):
    """Every trade name with its two Double Metaphone blocking keys."""
    return G.add_phonetic_keys(staging(spark, data_dir).select("nome_fantasia"))


def assign_surrogate_ids(spark, data_dir):
    """Staging rows numbered 1..N in the order of all 21 columns."""
    return G.assign_surrogate_ids(staging(spark, data_dir), order_by=STAGING_COLUMNS, id_col="id")


def stored_golden(spark, data_dir, job: str, source: DataFrame | None = None, col: str = "nome_fantasia",
                  keep: tuple[str, ...] = (), whole_word: bool = False) -> DataFrame:
    """Build the golden table for ``job``, replace its stored copy and read it back."""
    src = source if source is not None else staging(spark, data_dir)
    build = G.build_golden(src, col=col, keep=keep, whole_word=whole_word)
    return G.write_golden(build, table_path(spark, job, data_dir, "golden"))


def build_golden(spark, data_dir):
    """The golden table from staging, replacing the stored one; rejects and
    both row counts are stored beside it."""
    build = G.build_golden(staging(spark, data_dir))
    path = table_path(spark, "golden", data_dir, "golden")
    # Ids follow the layout of the input's partitions, so every build has a name of its own.
    origin = f"{source_version(spark, data_dir)}/{uuid.uuid4().hex}"
    golden = build_table(spark, path, origin, lambda: G.write_golden(build, path))
    rejects = reload_table(build.rejects, table_path(spark, "golden", data_dir, "rejects"))
    store_counts(spark, data_dir, "golden", accepted=golden, rejected=rejects)
    return golden


def golden_table(spark, data_dir) -> DataFrame:
    """The stored golden table of the present input, built first if there is none."""
    path = table_path(spark, "golden", data_dir, "golden")
    if origin_of(spark, path).startswith(source_version(spark, data_dir)):
        return spark.read.parquet(path)
    return build_golden(spark, data_dir)


def golden_build(spark, data_dir) -> str:
    """The name of the golden table's present build, which tables made from it note as their origin."""
    golden_table(spark, data_dir)
    return origin_of(spark, table_path(spark, "golden", data_dir, "golden"))


def report_table(spark, data_dir) -> DataFrame:
    """The stored duplicate report of the present golden table, built first if there is none."""
    path = table_path(spark, "duplicate_report", data_dir, "duplicate_report")
    if origin_of(spark, path) == golden_build(spark, data_dir):
        return spark.read.parquet(path)
    return duplicate_report(spark, data_dir)


def refresh_keeping_ids(spark, data_dir, delivery: DataFrame, path: str) -> DataFrame:
    """Replace the golden table at ``path`` by one of a new delivery, in which known rows keep id and load time.

    New rows get ids above all earlier ones.  Ids that no row keeps are stored
    as ``retired_ids``.  The table at ``path`` must hold ``cnpj_basico`` and ``cnpj_ordem``.
    """
    def stored(name: str, table: DataFrame) -> DataFrame:
        return reload_table(table, table_path(spark, "refresh_golden_keeping_ids", data_dir, name))

    earlier = spark.read.parquet(path)
    highest = G.max_id(spark, path)
    fresh = stored("delivery", G.build_golden(delivery, keep=("cnpj_basico", "cnpj_ordem")).golden)
    matched = stored("matched", G.take_over_ids(fresh, earlier))
    kept = matched.filter("kept")
    stored("retired_ids", earlier.select("id_golden").join(kept, "id_golden", "left_anti"))
    added = G.assign_surrogate_ids(matched.filter("NOT kept"), start=highest + 1, id_col="id_golden")
    columns = ["id_golden", "cnpj_basico", "cnpj_ordem", "nome_original", "nome_padronizado",
               "fonetica_primaria", "fonetica_secundaria", "data_processamento", "kept"]
    return reload_table(kept.unionByName(added).select(*columns), path)


def sample_golden_rows(spark, data_dir, n: int = 15, seed: int = DEFAULT_SEED):
    """A repeatable random sample of golden rows."""
    golden = golden_table(spark, data_dir)
    return sampling.sample_rows(golden, n, "id_golden", seed)


def phonetic_block_sizes(spark, data_dir):
    """Rows and distinct standard names per primary phonetic block."""
    return DUP.phonetic_block_sizes(golden_table(spark, data_dir))


def approx_block_heavy_hitters(spark, data_dir):
    """The 20 largest primary phonetic blocks."""
    return DUP.block_heavy_hitters(golden_table(spark, data_dir))


def phonetic_variant_groups(spark, data_dir):
    """Metaphone groups of distinct trade names with several spellings."""
    names = (
        staging(spark, data_dir)
        .select("nome_fantasia")
        .filter(F.col("nome_fantasia").isNotNull() & (F.col("nome_fantasia") != "")
                & F.col("nome_fantasia").rlike(r"\p{L}"))
        .distinct()
    )
    coded = names.withColumn("codigo_fonetico", metaphone_code("nome_fantasia", 6))
    grouped = coded.groupBy("codigo_fonetico").agg(
        F.count(F.lit(1)).alias("qtd_variacoes"),
        F.expr("listagg(nome_fantasia, '  -  ') WITHIN GROUP (ORDER BY nome_fantasia)").alias(
            "variacoes_agrupadas"
        ),
    )
    return grouped.filter(F.col("qtd_variacoes") > 1)


# -- duplicates -----------------------------------------------------------------

def neighbor_pairs(spark, data_dir):
    """Sorted-neighbourhood candidate pairs within primary phonetic blocks."""
    return DUP.neighbor_pairs(golden_table(spark, data_dir))


def _report(spark, data_dir, job: str, golden: DataFrame) -> DataFrame:
    return DUP.materialize_duplicates(golden, table_path(spark, job, data_dir, "duplicate_report"))


def duplicate_report(spark, data_dir):
    """The duplicate report of the stored golden table, stored as a snapshot that
    replaces the previous one; the report-based jobs read that snapshot."""
    path = table_path(spark, "duplicate_report", data_dir, "duplicate_report")
    return build_table(spark, path, golden_build(spark, data_dir),
                       lambda: DUP.materialize_duplicates(golden_table(spark, data_dir), path))


def top_duplicates(spark, data_dir):
    """The 20 highest-scoring duplicate pairs of the stored report."""
    return DUP.top_duplicates(report_table(spark, data_dir))


def audit_duplicate_pairs(spark, data_dir):
    """Near-identical pairs of the stored report with both original and both standard names."""
    return DUP.audit_duplicate_pairs(report_table(spark, data_dir), golden_table(spark, data_dir))


def audit_sample(spark, data_dir, n: int = 20, seed: int = DEFAULT_SEED):
    """A repeatable random sample of 20 audited pairs.

    Every audited pair can be drawn.  The names are joined to the drawn pairs
    only: both ids of a pair are golden rows, so the join loses none.
    """
    drawn = sampling.sample_rows(DUP.near_identical(report_table(spark, data_dir)), n, "id_a", seed)
    audited = DUP.audit_duplicate_pairs(drawn, golden_table(spark, data_dir), few=True)
    return sampling.sample_rows(audited, n, "id_a", seed)  # in the order of the draw


def duplicate_report_whole_word(spark, data_dir):
    """The duplicate report over whole-word standard names."""
    golden = stored_golden(spark, data_dir, "duplicate_report_whole_word", whole_word=True)
    return _report(spark, data_dir, "duplicate_report_whole_word", golden)


def duplicate_pairs_by_root(spark, data_dir):
    """Report pairs labelled by whether both rows share a company root."""
    golden = stored_golden(spark, data_dir, "duplicate_pairs_by_root", keep=("cnpj_basico", "cnpj_ordem"))
    report = _report(spark, data_dir, "duplicate_pairs_by_root", golden)
    return DUP.pairs_by_root(report, golden)


def duplicate_report_both_keys(spark, data_dir):
    """Duplicate pairs from primary and alternate phonetic blocks, with which found them."""
    golden = golden_table(spark, data_dir)
    path = table_path(spark, "duplicate_report_both_keys", data_dir, "duplicate_report")
    return DUP.materialize(DUP.duplicate_report_both_keys(golden), path)


def duplicate_clusters(spark, data_dir):
    """Connected groups of golden rows linked by the stored report's pairs."""
    return DUP.duplicate_clusters(report_table(spark, data_dir))


def company_members(spark, data_dir) -> DataFrame:
    """Which cluster and which company each golden row belongs to, stored and replaced when the input changes."""
    job = "company_members"
    path = table_path(spark, job, data_dir, "members")
    version = source_version(spark, data_dir)
    if origin_of(spark, path) == version:
        return spark.read.parquet(path)
    golden = stored_golden(spark, data_dir, job, keep=("cnpj_basico",))
    clusters = DUP.duplicate_clusters(_report(spark, data_dir, job, golden))
    return build_table(spark, path, version, lambda: reload_table(merging.cluster_members(golden, clusters), path))


def cluster_golden_records(spark, data_dir):
    """One representative row per duplicate cluster, stored and replacing the earlier table."""
    merged = merging.merge_clusters(company_members(spark, data_dir))
    return reload_table(merged, table_path(spark, "cluster_golden_records", data_dir, "merged"))


def duplicate_quality_by_company(spark, data_dir):
    """How well the duplicate clusters keep each company together and apart from others.

    Precision and recall over all pairs of golden rows are stored beside the result.
    """
    job = "duplicate_quality_by_company"
    counts = reload_table(merging.company_counts(company_members(spark, data_dir)), table_path(spark, job, data_dir, "rows"))
    reload_table(merging.pair_quality(counts), table_path(spark, job, data_dir, "pair_quality"))
    return merging.quality_by_company(counts)


def current_establishments(spark, data_dir):
    """Each establishment once, in its latest registered state."""
    return merging.current_establishments(staging(spark, data_dir))


def duplicate_report_collated(spark, data_dir):
    """Duplicate pairs by code-point order and by dictionary order, with which order found them."""
    golden = golden_table(spark, data_dir)
    path = table_path(spark, "duplicate_report_collated", data_dir, "duplicate_report")
    return DUP.materialize(DUP.duplicate_report_collated(golden), path)


def company_duplicate_report(spark, data_dir):
    """Likely duplicate companies by legal name, with both company roots."""
    comp = companies(spark, data_dir)
    golden = stored_golden(spark, data_dir, "company_duplicate_report", source=comp, col="razao_social",
                           keep=("cnpj_basico",))
    report = _report(spark, data_dir, "company_duplicate_report", golden)
    roots = golden.select("id_golden", "cnpj_basico")
    return (
        report.join(roots.select(F.col("id_golden").alias("id_a"), F.col("cnpj_basico").alias("root_a")), "id_a")
        .join(roots.select(F.col("id_golden").alias("id_b"), F.col("cnpj_basico").alias("root_b")), "id_b")
        .select("id_a", "root_a", "empresa_a", "id_b", "root_b", "empresa_b", "score")
    )


# -- search -----------------------------------------------------------------------

def edit_distance_search(spark, data_dir):
    """The 20 names closest to SERVICOS by edit distance, lengths 9 to 13."""
    return SR.edit_distance_search(staging(spark, data_dir))


def sound_alike_search(spark, data_dir):
    """20 names that sound like COMERCIO but are not spelled with it."""
    return SR.sound_alike_search(staging(spark, data_dir))


def trigram_search(spark, data_dir):
    """All names with trigram similarity to SERVICOS of at least 0.3."""
    return SR.trigram_search(staging(spark, data_dir))


def trigram_vs_edit_search(spark, data_dir):
    """Names similar to AUTO PECAS by trigrams, beside their edit distance."""
    return SR.trigram_vs_edit_search(staging(spark, data_dir))


def hybrid_search(spark, data_dir):
    """Names ranked against OFICINA MECANICA by the blended score."""
    return SR.hybrid_search(staging(spark, data_dir))


def hybrid_search_batch(spark, data_dir):
    """The hybrid ranked search for every hybrid term, 20 per term."""
    return SR.hybrid_search_batch(staging(spark, data_dir), terms(spark, data_dir))


def learn_hybrid_weights(spark, data_dir):
    """Weights for the parts of the blended score, learned from trade names whose company is known."""
    job = "learn_hybrid_weights"
    names = weights.usable_names(staging(spark, data_dir))
    examples = weights.scored_examples(names, weights.with_next_company(companies(spark, data_dir)))
    return weights.learn_weights(reload_table(examples, table_path(spark, job, data_dir, "examples")))


def edit_distance_search_batch(spark, data_dir):
    """Distinct names within edit distance 1 to 4 of each edit or general term."""
    return SR.edit_distance_search_batch(staging(spark, data_dir), terms(spark, data_dir))


def sound_alike_search_batch(spark, data_dir):
    """Distinct names with the same Soundex code as each sound or general term."""
    return SR.sound_alike_search_batch(staging(spark, data_dir), terms(spark, data_dir))


def trigram_search_batch(spark, data_dir):
    """Trigram search of the golden table for every term, threshold 0.3."""
    return SR.trigram_search_batch(golden_table(spark, data_dir), terms(spark, data_dir))


def _stored_postings(spark, data_dir) -> tuple[str, str]:
    """Where the postings of distinct names lie, and which golden rows have each name."""
    return tuple(table_path(spark, "postings", data_dir, name) for name in ("name_postings", "rows_by_name"))


def build_trigram_postings(spark, data_dir):
    """The trigram postings of the stored golden table, stored clustered by
    trigram and replacing the previous ones.

    Each distinct standard name is stored once, beside a table of the rows
    that have it; the result lists the postings of every row."""
    postings_path, rows_path = _stored_postings(spark, data_dir)
    golden, build = golden_table(spark, data_dir), golden_build(spark, data_dir)
    rows = build_table(spark, rows_path, build, lambda: reload_table(SR.rows_by_first(golden), rows_path))
    postings = SR.cluster_postings(SR.build_trigram_postings(SR.first_of_each_name(golden)))
    stored = build_table(spark, postings_path, build, lambda: reload_table(postings, postings_path, by=("part",)))
    return SR.repeat_for_equal_names(stored.drop("part"), rows)


def postings_search(spark, data_dir):
    """The batch trigram search answered from the stored postings (built first if the golden table has none)."""
    postings_path, rows_path = _stored_postings(spark, data_dir)
    build = golden_build(spark, data_dir)
    if origin_of(spark, postings_path) != build or origin_of(spark, rows_path) != build:
        build_trigram_postings(spark, data_dir)
    found = SR.postings_search(spark.read.parquet(postings_path), terms(spark, data_dir))
    return SR.repeat_for_equal_names(found, spark.read.parquet(rows_path))


def approx_trigram_search_batch(spark, data_dir):
    """Strong batch trigram matches (score at least 0.5) for every term."""
    return SR.approx_trigram_search_batch(golden_table(spark, data_dir), terms(spark, data_dir))


def phonetic_lookup(spark, data_dir):
    """Golden rows whose primary or alternate key equals a code term."""
    return SR.phonetic_lookup(golden_table(spark, data_dir), terms(spark, data_dir))


def phonetic_block_search(spark, data_dir):
    """The 10 golden rows of each general term's phonetic blocks most similar to it."""
    return SR.phonetic_block_search(golden_table(spark, data_dir), terms(spark, data_dir))


# -- sources and sinks ----------------------------------------------------------

def load_staging_csv(spark, data_dir):
    """Staging loaded from the establishment export files; malformed records quarantined.

    The staging table replaces the previous load; loaded and quarantined
    records are written in one pass over the lines.
    """
    lines = read_table(spark, data_dir, "export_lines")
    rows, bad = export_lines.load_establishment_files(lines, table_path(spark, "staging", data_dir, "load"))
    store_counts(spark, data_dir, "staging", loaded=rows, quarantined=bad)
    return rows


def admit_files(spark, data_dir, lines: DataFrame) -> DataFrame:
    """Check a delivery's files, load the accepted establishment files into staging, and store every file's status.

    Refused files stay out of staging.
    """
    job = "admit_export_files"
    files = reload_table(deliveries.check_deliveries(lines), table_path(spark, job, data_dir, "files"))
    accepted = lines.join(files.filter("status = 'accepted'").select("file_id"), "file_id", "left_semi")
    rows, bad = export_lines.load_establishment_files(accepted, table_path(spark, job, data_dir, "load"))
    store_counts(spark, data_dir, job, loaded=rows, quarantined=bad)
    return files


def match_noisy_names(spark, data_dir, noisy: DataFrame) -> DataFrame:
    """Match dirty company names (``kind``, ``noisy``) back to the clean file; the share found per kind is stored."""
    job = "match_noisy_companies"
    matched = reload_table(linking.match_in_blocks(noisy, companies(spark, data_dir)), table_path(spark, job, data_dir, "matched"))
    reload_table(matched.groupBy("kind").agg(F.count("*").alias("companies"), F.avg(F.col("found").cast("int")).alias("found")),
                 table_path(spark, job, data_dir, "found_by_kind"))
    return matched.select("cnpj_basico", "kind", "noisy", "matched_root", "score", "found")


def read_company_files(spark, data_dir):
    """Company export files read by their own headers into the company columns."""
    lines = read_table(spark, data_dir, "export_lines").filter(F.col("kind") == "company")
    missing = export_lines.files_without_header(lines)
    if missing:
        raise ValueError(f"company files without a header: {missing}")
    return export_lines.company_rows(lines)


def load_audit_by_file(spark, data_dir):
    """Per export file: lines, records, loaded, quarantined, Latin-1 lines, NULs, CR."""
    return export_lines.audit_by_file(read_table(spark, data_dir, "export_lines"))


def write_quoted_csv(spark, data_dir):
    """Staging exported as quoted CSV and read back."""
    path = table_path(spark, "write_quoted_csv", data_dir, "csv")
    csv_files.write_quoted_csv(staging(spark, data_dir), path)
    return csv_files.read_quoted_csv(spark, path)


def refresh_golden_from_files(spark, data_dir):
    """Reload staging from all establishment files, then rebuild the golden table."""
    lines = read_table(spark, data_dir, "export_lines")
    job = "refresh_golden_from_files"
    stg, bad = export_lines.load_establishment_files(lines, table_path(spark, job, data_dir, "load"))
    build = G.build_golden(stg)
    golden = G.write_golden(build, table_path(spark, job, data_dir, "golden"))
    rejects = reload_table(build.rejects, table_path(spark, job, data_dir, "rejects"))
    store_counts(spark, data_dir, job, loaded=stg, quarantined=bad, accepted=golden, rejected=rejects)
    return golden


# -- noise ---------------------------------------------------------------------

def corrupt_company_file(spark, data_dir, seed: int = DEFAULT_SEED):
    """Dirty company file: corrupted legal names and reformatted share capital, as CSV."""
    dirty = N.corrupt_table(companies(spark, data_dir), key="cnpj_basico", seed=seed)
    path = table_path(spark, "corrupt_company_file", data_dir, "csv")
    csv_files.write_quoted_csv(dirty, path)
    out = csv_files.read_quoted_csv(spark, path, COMPANY)
    store_counts(spark, data_dir, "corrupt_company_file", written=out)
    return out


def corrupt_establishments(spark, data_dir, seed: int = DEFAULT_SEED):
    """Dirty establishments: corrupted trade names, as quoted CSV."""
    stg = staging(spark, data_dir)
    dirty = N.corrupt_table(stg, key=N.row_key(stg.columns), seed=seed)
    path = table_path(spark, "corrupt_establishments", data_dir, "csv")
    csv_files.write_quoted_csv(dirty, path)
    return csv_files.read_quoted_csv(spark, path)


def inject_trailing_ids(spark, data_dir, seed: int = DEFAULT_SEED):
    """A fake personal id appended to 20% of legal names."""
    return N.inject_trailing_ids(companies(spark, data_dir), seed=seed)


def inject_typos(spark, data_dir, seed: int = DEFAULT_SEED):
    """One typing error in 8% of legal names."""
    return N.inject_typos(companies(spark, data_dir), seed=seed)


def inject_lowercase(spark, data_dir, seed: int = DEFAULT_SEED):
    """8% of legal names lower-cased."""
    return N.inject_lowercase(companies(spark, data_dir), seed=seed)


def inject_leading_ids(spark, data_dir, seed: int = DEFAULT_SEED):
    """4% of legal names prefixed with a company id."""
    return N.inject_leading_ids(companies(spark, data_dir), seed=seed)


def vary_money_formats(spark, data_dir, seed: int = DEFAULT_SEED):
    """Share capital rewritten in one of two Brazilian formats."""
    return N.vary_money_formats(companies(spark, data_dir), seed=seed)


def capped_noise_run(spark, data_dir, seed: int = DEFAULT_SEED, limit: int = 1000):
    """The quick run: the 1000 companies with the smallest root, corrupted."""
    capped = N.first_rows(companies(spark, data_dir), "cnpj_basico", limit)
    return N.corrupt_table(capped, key="cnpj_basico", seed=seed)


def noise_to_duplicates_end_to_end(spark, data_dir, seed: int = DEFAULT_SEED):
    """Corrupt staging, write and reload the CSV, build golden, report duplicates."""
    job = "noise_to_duplicates_end_to_end"
    stg = staging(spark, data_dir)
    dirty = N.corrupt_table(stg, key=N.row_key(stg.columns), seed=seed)
    path = table_path(spark, job, data_dir, "csv")
    csv_files.write_quoted_csv(dirty, path)
    reloaded = csv_files.read_quoted_csv(spark, path)
    golden = stored_golden(spark, data_dir, job, source=reloaded)
    return _report(spark, data_dir, job, golden)
