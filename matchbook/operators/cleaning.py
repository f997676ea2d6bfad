"""Cleaning and quality operators over staging-shaped DataFrames.

Each operator is a DataFrame-to-DataFrame function, so it composes with
``df.transform``.  All work is row-local built-in expressions: no shuffle,
filters and projections reach the Parquet scan.  Operators that fix one
defect take ``only_affected`` to show only the rows that have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions import text as T


def strip_trailing_digits(df: DataFrame, col: str = "nome_fantasia", only_affected: bool = True,
                          out: str = "nome_limpo") -> DataFrame:
    """Remove a digit run at the very end of the name (a pasted id), then trim."""
    if only_affected:
        df = df.filter(T.has_trailing_digits(col))
    return df.withColumn(out, T.strip_trailing_digits(col))


def strip_punctuation(df: DataFrame, col: str = "nome_fantasia", chars: str = T.NAME_PUNCTUATION,
                      only_affected: bool = True, out: str = "nome_limpo") -> DataFrame:
    """Delete dots, hyphens and slashes, without trimming.

    The filter selects names holding '.' or '/' only; a name whose only
    punctuation is a hyphen is not selected, although cleaning would change it.
    """
    if only_affected:
        df = df.filter(F.col(col).rlike(T.PUNCTUATION_FILTER))
    return df.withColumn(out, T.delete_chars(col, chars))


def unmask_postal_codes(df: DataFrame, col: str = "cep", out: str = "cep_numerico") -> DataFrame:
    """Delete dots, hyphens and spaces from the postal code; no validation or padding."""
    return df.withColumn(out, T.delete_chars(col, T.POSTAL_MASK))


def compare_cleaning_rules(df: DataFrame, col: str = "nome_fantasia", chars: str = T.NAME_PUNCTUATION,
                           label: str = T.SAME_RESULT_LABEL, out: str = "validacao") -> DataFrame:
    """Label rows where deleting all characters at once equals deleting them one by one."""
    same = T.delete_chars(col, chars) == T.delete_chars_one_by_one(col, chars)
    return df.withColumn(out, F.when(same, F.lit(label)))


def cut_at_legal_suffix(df: DataFrame, col: str = "nome_fantasia", only_affected: bool = True,
                        out: str = "nome_normalizado") -> DataFrame:
    """Cut the name at its first legal-form word, dropping it and everything after."""
    if only_affected:
        df = df.filter(T.has_legal_suffix(col))
    return df.withColumn(out, T.cut_at_legal_suffix(col))


def strip_final_legal_suffix(df: DataFrame, col: str = "nome_fantasia",
                             out: str = "nome_normalizado") -> DataFrame:
    """Remove one legal-form suffix only where it ends the name."""
    return df.withColumn(out, T.strip_final_legal_suffix(col))


def standardize_names(df: DataFrame, col: str = "nome_fantasia", whole_word: bool = False,
                      out: str = "nome_padronizado") -> DataFrame:
    """Add the standard name used for matching (see ``functions.text.standardize``)."""
    return df.withColumn(out, T.standardize(col, whole_word))


def quality_gate(df: DataFrame, col: str = "nome_fantasia", min_len: int = 3) -> DataFrame:
    """Keep rows whose name is present, not blank, holds an ASCII letter and is long enough."""
    return df.filter(T.passes_gate(col, min_len))


def quality_rejects(df: DataFrame, col: str = "nome_fantasia", min_len: int = 3,
                    reason: str = T.GATE_REASON) -> DataFrame:
    """The exact complement of ``quality_gate``, NULL names included, with a reason."""
    return df.filter(~T.passes_gate(col, min_len)).select(
        F.col(col), F.lit(reason).alias("motivo")
    )


def reject_counts_by_state(df: DataFrame, col: str = "nome_fantasia", state: str = "uf",
                           min_len: int = 3) -> DataFrame:
    """Accepted and rejected row counts per normalized state (one aggregation)."""
    ok = T.passes_gate(col, min_len).cast("long")
    return (
        df.select(T.normalized_state(state).alias("uf"), ok.alias("_ok"))
        .groupBy("uf")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_ok").alias("accepted"))
        .withColumn("rejected", F.col("rows") - F.col("accepted"))
        .withColumn("reject_rate", F.col("rejected").cast("double") / F.col("rows").cast("double"))
        .select("uf", "rows", "accepted", "rejected", "reject_rate")
    )


def cleaning_rule_impact(df: DataFrame, col: str = "nome_fantasia", postal: str = "cep") -> DataFrame:
    """How many rows each cleaning rule changes or selects, in one scan.

    Rules with a filter count the rows their filter selects; the others count
    rows whose output differs from the input (NULL never differs).
    """
    name = F.col(col)

    def changed(expr):
        return F.coalesce(expr != name, F.lit(False))

    flags = {
        "strip_trailing_digits": T.has_trailing_digits(col),
        "strip_punctuation": name.rlike(T.PUNCTUATION_FILTER),
        "unmask_postal_codes": F.coalesce(T.delete_chars(postal, T.POSTAL_MASK) != F.col(postal), F.lit(False)),
        "cut_at_legal_suffix": T.has_legal_suffix(col),
        "strip_final_legal_suffix": changed(T.strip_final_legal_suffix(col)),
        "standardize_names": changed(T.standardize(col)),
        "standardize_names_whole_word": changed(T.standardize(col, whole_word=True)),
    }
    sums = [F.sum(F.coalesce(v, F.lit(False)).cast("long")).alias(k) for k, v in flags.items()]
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *sums)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("rule"), F.col(k).alias("affected")) for k in flags])
    )
    return (
        totals.select(stacked.alias("r"), F.col("_rows").alias("rows"))
        .select(F.col("r.rule").alias("rule"), F.col("r.affected").alias("affected"), "rows")
        .withColumn(
            "share",
            F.when(F.col("rows") > 0, F.col("affected").cast("double") / F.col("rows").cast("double")),
        )
    )


def approx_distinct_names_by_state(df: DataFrame, col: str = "nome_fantasia", state: str = "uf",
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per normalized state.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well
    inside a 5% error while each partial sketch stays a few kilobytes.
    """
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(T.normalized_state(state).alias("uf"))
        .agg(F.approx_count_distinct(col, rsd).alias("est_distinct_names"))
    )
