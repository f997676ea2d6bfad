"""Control over how often Spark evaluates an expression, and over how many rows a task gets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.functions import similarity as S


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with new columns that are evaluated once per row.

    The optimizer copies a projected expression into every filter and
    projection above that reads it.  It does not copy generated columns, so an
    expensive one, such as a trigram set, is made once however often it is used.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def score_sets(df: DataFrame, a: str, b: str) -> DataFrame:
    """``df`` with ``score``, the similarity of its trigram sets ``a`` and ``b``, which are compared once per row."""
    compared = compute_once(df, _shared=S.shared_trigrams(F.col(a), F.col(b)))
    score = S.trigram_score_from_counts(F.col("_shared"), F.size(a), F.size(b))
    return compared.withColumn("score", score).drop("_shared")


def spread(df: DataFrame, key: str | list[str], rows: int) -> DataFrame:
    """``df`` partitioned by ``key`` into tasks of about ``rows`` rows.

    For rows that multiply in a later join: Spark plans tasks by the bytes it
    has, so they would hold far too many results.  ``df`` is counted first.
    """
    return df.repartition(max(1, math.ceil(df.count() / rows)), key)
