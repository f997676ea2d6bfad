"""Fixed-size samples and previews.

A sample is the first ``n`` rows by a seeded hash of the row key, so every
row has the same chance, the same seed gives the same rows on any
partitioning, and Spark evaluates it as a per-partition top-n followed by a
small merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions.draws import sort_key


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """``n`` distinct rows (all if fewer), repeatable for a seed; ``key`` must be unique."""
    return df.orderBy(sort_key(seed, key), F.col(key)).limit(n)


def head_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """A preview of ``n`` rows; 0 means no cap.  With ``order_by`` it repeats."""
    if not n:
        return df
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def count_rows(df: DataFrame, out: str = "row_count") -> DataFrame:
    """One row with the number of rows, repeats and all-empty rows included."""
    return df.agg(F.count(F.lit(1)).alias(out))
