"""Fuzzy search over a table of names.

Single-target searches are one filtered scan with built-in expressions and a
top-k (``TakeOrderedAndProject``), so each partition sends only its best rows
to the final merge.

Batch searches take a table of terms.  None of them pairs every name with
every term: candidates come from equi-joins on a key that any match must
share (a length, a Soundex code or a trigram); Spark broadcasts the term side
while its bytes are within ``spark.sql.autoBroadcastJoinThreshold``.  Names are reduced to
distinct values with their occurrence counts before any per-name work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.functions import similarity as S
from matchbook.operators.layout import compute_once, score_sets, spread
from matchbook.sources.tables import ensure_checkpoint_dir

def distinct_names(df: DataFrame, col: str = "nome_fantasia") -> DataFrame:
    """Distinct non-NULL names with ``occurrences`` (partial aggregation first)."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# -- single-target searches -------------------------------------------------

def edit_distance_search(df: DataFrame, col: str = "nome_fantasia", target: str = "SERVICOS",
                         dist: tuple[int, int] = (1, 4), length: tuple[int, int] | None = (9, 13),
                         k: int | None = 20) -> DataFrame:
    """Near misses by case-sensitive edit distance within a length band, closest first.

    ``length=None`` uses the lossless band, target length plus or minus the
    largest distance.  Levenshtein is given the largest distance as its bound,
    so far-away names cost O(len * bound) and come back as -1.
    """
    lo, hi = dist
    if length is None:
        length = (max(0, len(target) - hi), len(target) + hi)
    d = S.edit_distance(col, F.lit(target), hi)
    out = (
        df.filter(F.col(col).isNotNull() & F.length(col).between(*length))
        .select(F.col(col).alias("nome_fantasia"), F.lit(target).alias("alvo"), d.alias("distancia_edicao"))
        .filter(F.col("distancia_edicao").between(lo, hi))
        .orderBy("distancia_edicao", "nome_fantasia")
    )
    return out.limit(k) if k else out


def sound_alike_search(df: DataFrame, col: str = "nome_fantasia", target: str = "COMERCIO",
                       min_grade: int = 3, k: int | None = 20) -> DataFrame:
    """Names whose Soundex agrees with the target's in ``min_grade`` places and
    that do not contain the target in any case."""
    code = S.soundex_code(col)
    target_code = S.soundex_code(F.lit(target))
    out = (
        df.filter(F.col(col).isNotNull())
        .select(
            F.col(col).alias("nome_fantasia"),
            F.lit(target).alias("termo_alvo"),
            code.alias("soundex_code"),
            S.soundex_grade(code, target_code).alias("nota_0_a_4"),
        )
        .filter(
            (F.col("nota_0_a_4") >= min_grade)
            & ~F.lower("nome_fantasia").contains(F.lit(target.lower()))
        )
        .orderBy(F.desc("nota_0_a_4"), "nome_fantasia")
    )
    return out.limit(k) if k else out


def _scored(df: DataFrame, col: str, target: str) -> DataFrame:
    """``(nome_fantasia, score)``: similarity of every non-NULL name to a fixed text."""
    names = df.filter(F.col(col).isNotNull()).select(F.col(col).alias("nome_fantasia"))
    return compute_once(names, grams=S.trigrams("nome_fantasia")).select(
        "nome_fantasia", S.trigram_similarity_arrays(F.col("grams"), S.trigrams(F.lit(target))).alias("score"))


def trigram_search(df: DataFrame, col: str = "nome_fantasia", target: str = "SERVICOS",
                   threshold: float = 0.3) -> DataFrame:
    """Every row at or above the trigram threshold, best first, no limit."""
    return (
        _scored(df, col, target)
        .filter(S.passes(F.col("score"), threshold, strict=False))
        .orderBy(F.desc("score"), "nome_fantasia")
    )


def trigram_vs_edit_search(df: DataFrame, col: str = "nome_fantasia", target: str = "AUTO PECAS",
                           threshold: float = 0.3, k: int | None = 15) -> DataFrame:
    """Trigram matches (strictly above the threshold) beside their edit distance."""
    out = (
        _scored(df, col, target)
        .filter(S.passes(F.col("score"), threshold, strict=True))
        .select(
            "nome_fantasia",
            F.lit(target).alias("alvo"),
            S.edit_distance("nome_fantasia", F.lit(target)).alias("distancia_levenshtein"),
            S.round_float_score(F.col("score"), 2).alias("score_trigram"),
        )
        .orderBy(F.desc("score_trigram"), F.desc("distancia_levenshtein"), "nome_fantasia")
    )
    return out.limit(k) if k else out


def spelling_and_sound(name: Column, target: Column) -> tuple[Column, Column]:
    """How alike two texts are by edit distance and by Soundex, each from 0 to 1, unrounded."""
    return spelling(name, target), sound(S.soundex_code(name), S.soundex_code(target))


def spelling(name: Column, target: Column) -> Column:
    """How alike two texts are by edit distance, from 0 to 1."""
    longest = F.greatest(F.length(name), F.length(target)).cast("double")
    return F.greatest(F.lit(0.0), F.lit(1.0) - S.edit_distance(name, target).cast("double") / longest)


def sound(code: Column, target_code: Column) -> Column:
    """How alike two Soundex codes are, from 0 to 1."""
    return S.soundex_grade(code, target_code).cast("double") / F.lit(4.0)


def hybrid_parts(name: Column, target: Column, trgm: Column,
                 weights: tuple[float, float, float] = (0.5, 0.3, 0.2)) -> dict[str, Column]:
    """The three displayed parts and the 0-100 blend, from unrounded parts."""
    lev, sound = spelling_and_sound(name, target)
    w_t, w_l, w_s = weights
    blend = trgm.cast("double") * w_t + lev * w_l + sound * w_s
    return {
        "trgm": S.round_float_score(trgm, 2),
        "lev": S.round_double(lev, 2),
        "sound": S.round_double(sound, 2),
        "super_score": F.round(blend.cast("decimal(20,15)") * F.lit(100), 1).cast("double"),
    }


def hybrid_search(df: DataFrame, col: str = "nome_fantasia", target: str = "OFICINA MECANICA",
                  weights: tuple[float, float, float] = (0.5, 0.3, 0.2), prefilter: float = 0.15,
                  k: int | None = 20) -> DataFrame:
    """Rank names with similarity above ``prefilter`` by a blend of trigram,
    edit-distance and Soundex scores (0-100, one decimal)."""
    scored = _scored(df, col, target).filter(S.passes(F.col("score"), prefilter, strict=True))
    parts = hybrid_parts(F.col("nome_fantasia"), F.lit(target), F.col("score"), weights)
    out = scored.select("nome_fantasia", *[v.alias(n) for n, v in parts.items()]).orderBy(
        F.desc("super_score"), "nome_fantasia"
    )
    return out.limit(k) if k else out


# -- batch searches -----------------------------------------------------------

def _terms(terms: DataFrame, purposes: list[str] | None, exclude: list[str] | None = None) -> DataFrame:
    t = terms
    if purposes is not None:
        t = t.filter(F.col("purpose").isin(purposes))
    if exclude:
        t = t.filter(~F.col("purpose").isin(exclude))
    return t.select("term_id", "term")


def edit_distance_search_batch(df: DataFrame, terms: DataFrame, col: str = "nome_fantasia",
                               purposes: list[str] | None = ("edit", "any"),
                               dist: tuple[int, int] = (1, 4)) -> DataFrame:
    """Every (term, distinct name) pair within the edit-distance range.

    A name within distance d of a term differs from it in length by at most
    d, so each term is expanded to its allowed lengths and joined to names on
    length: an equi-join instead of a cross product, and exact.
    """
    lo, hi = dist
    names = distinct_names(df, col).withColumn("_len", F.length(col))
    t = _terms(terms, list(purposes) if purposes else None)
    t = t.withColumn(
        "_len",
        F.explode(F.sequence(F.greatest(F.length("term") - hi, F.lit(0)), F.length("term") + hi)),
    )
    d = S.edit_distance(col, "term", hi)
    return (
        names.join(t, "_len")
        .select("term_id", "term", F.col(col).alias("nome_fantasia"), d.alias("distance"), "occurrences")
        .filter(F.col("distance").between(lo, hi))
    )


def sound_alike_search_batch(df: DataFrame, terms: DataFrame, col: str = "nome_fantasia",
                             purposes: list[str] | None = ("sound", "any")) -> DataFrame:
    """Distinct names with the same Soundex code as a term (grade 4) that do
    not contain the term in any case.  An equi-join on the code."""
    names = distinct_names(df, col).withColumn("soundex_code", S.soundex_code(col))
    t = (
        _terms(terms, list(purposes) if purposes else None)
        .withColumn("soundex_code", S.soundex_code("term"))
        .filter(F.col("soundex_code") != "")
    )
    return (
        names.join(t, "soundex_code")
        .filter(~F.lower(col).contains(F.lower("term")))
        .select("term_id", F.col(col).alias("nome_fantasia"), "soundex_code", "occurrences")
    )


def _size_bounds_ok(n_name: Column, n_term: Column, threshold: float) -> Column:
    """Set sizes that can reach the threshold: t*n <= m <= n/t (with slack)."""
    slack = 1e-6
    return (n_name.cast("double") * (1 + slack) >= n_term.cast("double") * threshold) & (
        n_name.cast("double") <= n_term.cast("double") / threshold * (1 + slack)
    )


def size_range(term_grams: DataFrame, threshold: float) -> tuple[float, float] | None:
    """Trigram-set sizes a name can have and still reach ``threshold`` with some term.

    From the smallest and largest term sets (one small aggregate over the
    terms); ``None`` when no term has trigrams.
    """
    row = term_grams.agg(F.min("n_term").alias("lo"), F.max("n_term").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    slack = 1e-6
    return row["lo"] * threshold * (1 - slack), row["hi"] / threshold * (1 + slack)


def term_trigrams(terms: DataFrame) -> DataFrame:
    """``(term_id, trigram, n_term)`` for terms that have trigrams."""
    return (
        terms.select("term_id", S.trigrams("term").alias("_t"))
        .select("term_id", F.size("_t").alias("n_term"), F.explode("_t").alias("trigram"))
    )


#: Names whose shared trigrams with all terms one task counts, so that the counts fit in its memory.
NAMES_PER_TASK = 10_000


def trigram_matches_by_counting(keys: DataFrame, key_cols: list[str], name_col: str,
                                terms: DataFrame, threshold: float) -> DataFrame:
    """Exact ``(term_id, *key_cols, score)`` with score >= threshold.

    Both sides are exploded into trigrams and equi-joined on the trigram; the
    number of join rows per pair is the shared count, so the score needs no
    second pass.  The names are dealt over tasks small enough to count in
    memory.  Requires ``threshold > 0``: pairs sharing nothing score 0.
    """
    if threshold <= 0:
        raise ValueError("threshold must be above 0")
    tg = term_trigrams(terms)
    bounds = size_range(tg, threshold)
    with_sets = compute_once(spread(keys, name_col, NAMES_PER_TASK), _t=S.trigrams(name_col)).select(*key_cols, "_t")
    if bounds is not None:
        with_sets = with_sets.filter(F.size("_t").between(*bounds))
    name_grams = with_sets.select(*key_cols, F.size("_t").alias("n_name"), F.explode("_t").alias("trigram"))
    joined = name_grams.join(
        tg, (name_grams["trigram"] == tg["trigram"]) & _size_bounds_ok(name_grams["n_name"], tg["n_term"], threshold)
    )
    shared = joined.groupBy("term_id", *key_cols, "n_name", "n_term").agg(F.count(F.lit(1)).alias("_shared"))
    return (
        shared.select(
            "term_id", *key_cols,
            S.trigram_score_from_counts(F.col("_shared"), F.col("n_name"), F.col("n_term")).alias("score"),
        ).filter(S.passes(F.col("score"), threshold, strict=False))
    )


def trigram_search_batch(golden: DataFrame, terms: DataFrame, threshold: float = 0.3,
                         exclude: list[str] = ("phonetic_code",)) -> DataFrame:
    """All (term, golden row) pairs at or above the threshold on standard names.

    Scores are computed once per distinct standard name and joined back to
    the golden ids.
    """
    t = _terms(terms, None, list(exclude))
    names = golden.select("nome_padronizado").filter(F.col("nome_padronizado").isNotNull()).distinct()
    hits = trigram_matches_by_counting(names, ["nome_padronizado"], "nome_padronizado", t, threshold)
    return hits.join(golden.select("id_golden", "nome_padronizado"), "nome_padronizado").select(
        "term_id", "id_golden", "score"
    )


def build_trigram_postings(golden: DataFrame, id_col: str = "id_golden",
                           col: str = "nome_padronizado") -> DataFrame:
    """``(trigram, id_golden, n_trigrams)``: one row per row and distinct trigram.

    Store the result through ``cluster_postings``, which range-partitions and
    sorts it by ``(trigram, id)``: files are then clustered by trigram, so
    row-group statistics skip most of the data for a lookup, and a very
    common trigram is split over several files.
    """
    rows = golden.select(F.col(id_col).alias("id_golden"), F.col(col).alias("_name"))
    grams = compute_once(rows, _t=S.trigrams("_name")).filter(F.size("_t") > 0)
    return grams.select(
        F.explode("_t").alias("trigram"), "id_golden", F.size("_t").cast("int").alias("n_trigrams")
    )


def first_of_each_name(golden: DataFrame, col: str = "nome_padronizado") -> DataFrame:
    """Each standard name once, with the lowest ``id_golden`` that has it."""
    return golden.filter(F.col(col).isNotNull()).groupBy(col).agg(F.min("id_golden").alias("id_golden"))


def rows_by_first(golden: DataFrame, col: str = "nome_padronizado") -> DataFrame:
    """``(first_id, id_golden)``: every row with a standard name, by the lowest id that has the same name."""
    first = first_of_each_name(golden, col).withColumnRenamed("id_golden", "first_id")
    return golden.select("id_golden", col).join(first, col).select("first_id", "id_golden")


def repeat_for_equal_names(found: DataFrame, rows: DataFrame) -> DataFrame:
    """What was found for the first row of each name, for all ``rows`` with that name."""
    firsts = found.withColumnRenamed("id_golden", "first_id")
    return firsts.join(rows, "first_id").select(found.columns)


#: Folders that stored postings are dealt over by a hash of the trigram.
PARTS = 64


def _part(trigram: str) -> Column:
    return F.pmod(F.hash(trigram), F.lit(PARTS)).alias("part")


def cluster_postings(postings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Postings with their ``part``, range-partitioned and sorted on (part, trigram, id), for storage by part."""
    keys = ("part", "trigram", "id_golden")
    dealt = postings.select("*", _part("trigram"))
    ranged = dealt.repartitionByRange(partitions, *keys) if partitions else dealt.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


#: Postings whose rows are compared with all terms in one task.
POSTINGS_PER_TASK = 250_000


def postings_search(postings: DataFrame, terms: DataFrame, threshold: float = 0.3,
                    exclude: list[str] = ("phonetic_code",)) -> DataFrame:
    """Answer all terms from stored postings: the indexed form of the batch scan.

    ``postings`` come from ``cluster_postings``.  Stored by part, only the
    folders that hold a term's trigrams are read: the join on ``part`` prunes
    the others when the query runs.  Each posting found is sent once to the
    task that has its row, and meets the terms there.
    """
    if threshold <= 0:
        raise ValueError("threshold must be above 0")
    t = _terms(terms, None, list(exclude))
    tg = term_trigrams(t)
    p = postings.select("part", "trigram", "id_golden", F.col("n_trigrams").alias("n_name"))
    bounds = size_range(tg, threshold)
    if bounds is not None:
        p = p.filter(F.col("n_name").between(*bounds))
    tg = tg.select("*", _part("trigram"))
    found = spread(p.join(tg, ["part", "trigram"], "left_semi").drop("part"), "id_golden", POSTINGS_PER_TASK)
    joined = found.join(tg, (found["trigram"] == tg["trigram"]) & _size_bounds_ok(found["n_name"], tg["n_term"], threshold))
    # Both sizes are fixed per term and per row, so they ride along as aggregates.
    shared = joined.groupBy("term_id", "id_golden").agg(
        F.count(F.lit(1)).alias("_shared"), F.max("n_name").alias("n_name"), F.max("n_term").alias("n_term")
    )
    return shared.select(
        "term_id", "id_golden",
        S.trigram_score_from_counts(F.col("_shared"), F.col("n_name"), F.col("n_term")).alias("score"),
    ).filter(S.passes(F.col("score"), threshold, strict=False))


def trigram_matches_by_prefix(keys: DataFrame, key_col: str, terms: DataFrame, threshold: float,
                              strict: bool = False, sample_fraction: float = 0.02) -> DataFrame:
    """Exact ``(term_id, key_col, score)`` for pairs passing the threshold,
    using prefix filtering.

    If two sets reach Jaccard t, they share at least ceil(t * n_term) of the
    term's n_term trigrams, so they share one of any n_term - ceil(t * n_term)
    + 1 of them.  Each term keeps only that many of its *rarest* trigrams
    (rarity estimated from a sample of names; any order is correct, rarer is
    faster), the join on those gives candidates, and candidates are scored on
    their full sets.  Common trigrams such as word starts never drive the join.
    """
    if threshold <= 0:
        raise ValueError("threshold must be above 0")
    grams = compute_once(keys, _t=S.trigrams(key_col)).select(key_col, "_t")
    freq = (
        grams.sample(fraction=sample_fraction, seed=17)
        .select(F.explode("_t").alias("trigram"))
        .groupBy("trigram")
        .agg(F.count(F.lit(1)).alias("_freq"))
    )
    tt = terms.select("term_id", "term", S.trigrams("term").alias("_tt")).filter(F.size("_tt") > 0)
    t_exploded = tt.select("term_id", "_tt", F.explode("_tt").alias("trigram"))
    ranked = t_exploded.join(freq, "trigram", "left").withColumn(
        "_rank",
        F.row_number().over(
            Window.partitionBy("term_id").orderBy(F.coalesce("_freq", F.lit(0)), "trigram")
        ),
    )
    keep = F.size("_tt") - F.ceil(F.size("_tt") * F.lit(threshold * (1 - 1e-6))) + 1
    # At most the terms' own trigrams; checkpointed so that their true size
    # decides how they are joined.
    prefix = ranked.filter(F.col("_rank") <= keep).select("term_id", "_tt", "trigram")
    ensure_checkpoint_dir(keys.sparkSession)
    pf = prefix.checkpoint(eager=True)
    name_grams = grams.select(key_col, "_t", F.explode("_t").alias("trigram"))
    cand = (
        name_grams.join(pf, "trigram")
        .filter(_size_bounds_ok(F.size("_t"), F.size("_tt"), threshold))
        .select("term_id", key_col, "_t", "_tt")
        .dropDuplicates(["term_id", key_col])
    )
    scored = score_sets(cand, "_t", "_tt").select("term_id", key_col, "score")
    return scored.filter(S.passes(F.col("score"), threshold, strict=strict))


def approx_trigram_search_batch(golden: DataFrame, terms: DataFrame, threshold: float = 0.5,
                                exclude: list[str] = ("phonetic_code",), method: str = "count") -> DataFrame:
    """Strong batch matches (score >= ``threshold``) for every term.

    A high threshold lets the size filter drop most name-term pairs before
    the join, which is where the speed comes from.  Both candidate methods
    are exact, so recall is complete: ``"count"`` counts shared trigrams in
    the equi-join (fastest for term tables of ordinary size), ``"prefix"``
    joins only each term's rarest trigrams and verifies candidates (for very
    large term tables, where common trigrams dominate the join).
    """
    t = _terms(terms, None, list(exclude))
    names = golden.select("nome_padronizado").filter(F.col("nome_padronizado").isNotNull()).distinct()
    if method == "prefix":
        hits = trigram_matches_by_prefix(names, "nome_padronizado", t, threshold, strict=False)
    else:
        hits = trigram_matches_by_counting(names, ["nome_padronizado"], "nome_padronizado", t, threshold)
    return hits.join(golden.select("id_golden", "nome_padronizado"), "nome_padronizado").select(
        "term_id", "id_golden", "score"
    )


def hybrid_search_batch(df: DataFrame, terms: DataFrame, col: str = "nome_fantasia",
                        purposes: list[str] | None = ("hybrid",), prefilter: float = 0.15,
                        weights: tuple[float, float, float] = (0.5, 0.3, 0.2), k: int = 20) -> DataFrame:
    """``hybrid_search`` for every term at once, ``k`` best rows per term.

    Candidates come from trigram equi-joins on distinct names, whose join
    rows count the shared trigrams (at a low threshold such as 0.15 this
    beats prefix filtering, which must carry and re-intersect whole sets).  A
    name repeated in many rows fills at most ``k`` ranks, so each candidate is
    repeated min(occurrences, k) times before the per-term top-k, which Spark
    evaluates as a partial limit before the shuffle.
    """
    t = _terms(terms, list(purposes) if purposes else None)
    names = distinct_names(df, col)
    hits = trigram_matches_by_counting(names, [col, "occurrences"], col, t, prefilter).filter(
        S.passes(F.col("score"), prefilter, strict=True)
    )
    with_terms = hits.join(t, "term_id")
    parts = hybrid_parts(F.col(col), F.col("term"), F.col("score"), weights)
    scored = with_terms.select(
        "term_id", F.col(col).alias("nome_fantasia"),
        *[v.alias(n) for n, v in parts.items()],
        F.explode(F.array_repeat(F.lit(1), F.least(F.col("occurrences"), F.lit(k)).cast("int"))).alias("_copy"),
    )
    w = Window.partitionBy("term_id").orderBy(F.desc("super_score"), "nome_fantasia")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("term_id", "rank", "nome_fantasia", "trgm", "lev", "sound", "super_score")
    )


def phonetic_lookup(golden: DataFrame, terms: DataFrame, purposes: list[str] = ("phonetic_code",)) -> DataFrame:
    """Golden rows whose primary or alternate key equals a code term exactly.

    Two broadcast equi-joins; a row whose two keys both match appears twice.
    """
    t = _terms(terms, list(purposes))
    g = golden.select("id_golden", "nome_original", "fonetica_primaria", "fonetica_secundaria")
    prim = g.join(t, g["fonetica_primaria"] == t["term"]).select(
        "term_id", "id_golden", "nome_original", F.lit("primary").alias("matched_on")
    )
    alt = g.join(t, g["fonetica_secundaria"] == t["term"]).select(
        "term_id", "id_golden", "nome_original", F.lit("alternate").alias("matched_on")
    )
    return prim.unionByName(alt)



def phonetic_block_search(golden: DataFrame, terms: DataFrame, purposes: list[str] | None = ("any",),
                          k: int = 10) -> DataFrame:
    """For each term, the ``k`` golden rows of its phonetic blocks most similar to it.

    The term is standardized like golden names and keyed with Double
    Metaphone; rows whose primary key equals either key of the term are the
    candidates (two broadcast equi-joins), ranked by trigram similarity of
    standard names, then id.  This is the lookup the blocking keys serve:
    only rows of the terms' blocks are compared.  Each row's and each term's
    trigram set is made once, before they meet.
    """
    from matchbook.functions.phonetics import double_metaphone_keys
    from matchbook.functions.text import standardize

    t = _terms(terms, list(purposes) if purposes else None).select(
        "term_id", "term", standardize("term").alias("_std"), double_metaphone_keys("term").alias("_k")
    )
    keys = t.select("term_id", "_std", F.col("_k.primary").alias("block")).unionByName(
        t.select("term_id", "_std", F.col("_k.alternate").alias("block"))
    ).filter(F.col("block").isNotNull()).distinct()
    g = golden.select("id_golden", "nome_padronizado", F.col("fonetica_primaria").alias("block"))
    rows = compute_once(g.join(keys, "block", "left_semi"), _name=S.trigrams("nome_padronizado"))
    sets = rows.join(compute_once(keys, _term=S.trigrams("_std")), "block")
    cand = score_sets(sets, "_name", "_term").select(
        "term_id", "id_golden", "nome_padronizado", "block", "score"
    )
    w = Window.partitionBy("term_id").orderBy(F.desc("score"), "id_golden")
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("term_id", "rank", "id_golden", "nome_padronizado", "block", "score")
    )
