"""Gapless numbers for rows, without bringing a key's rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchbook.sources.tables import ensure_checkpoint_dir


def number_within(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``, which counts the rows of each ``key`` from 0 in the given order.

    Rows are dealt out by ranges of key and order, so a large key spreads over
    many tasks; only counts for each key and partition are brought together.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order).withColumn(
        "place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)).checkpoint()
    runs = placed.groupBy(key, "part").agg(F.min("place").alias("from_place"), F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    return placed.join(runs, [key, "part"]).withColumn(
        name, F.col("place") - F.col("from_place") + F.col("before")).drop("place", "part", "from_place", "before")
