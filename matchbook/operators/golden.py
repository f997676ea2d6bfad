"""The golden table: accepted staging rows, standardized and keyed.

``build_golden`` gates the raw trade name, standardizes it, adds the two
Double Metaphone blocking keys of the *raw* name, numbers the rows densely
and stamps one load time.  It does not deduplicate: every accepted staging
row gives one golden row.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchbook.sources.tables import ensure_checkpoint_dir
from matchbook.functions import text as T
from matchbook.functions.phonetics import double_metaphone_keys

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33
_ROW_MASK = (1 << _PART_SHIFT) - 1


def add_phonetic_keys(df: DataFrame, col: str = "nome_fantasia",
                      primary: str = "fonetica_primaria", alternate: str = "fonetica_secundaria") -> DataFrame:
    """Add primary and alternate Double Metaphone keys of ``col`` (NULL stays NULL)."""
    keys = double_metaphone_keys(col)
    return df.withColumn("_dm", keys).withColumn(primary, F.col("_dm.primary")).withColumn(
        alternate, F.col("_dm.alternate")
    ).drop("_dm")


def assign_surrogate_ids(df: DataFrame, order_by: list[str] | None = None, start: int = 1,
                         id_col: str = "id") -> DataFrame:
    """Number rows with unique consecutive ids ``start .. start + N - 1``.

    Without a single-task global window: rows are tagged with
    ``monotonically_increasing_id`` (partition index and position), one small
    job counts rows per partition, and each row's id is its partition's
    offset plus its position, joined from a table with one row per partition.

    With ``order_by`` the ids follow that order (which must be total, or ties
    are numbered in any order).  The range partitioning of a sort samples its
    bounds, so the sorted rows are checkpointed before counting; the session
    needs a checkpoint directory.  Without ``order_by`` the input plan must be
    deterministic per partition (a scan with filters and projections is), and
    ids are assigned in the input's own order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = df
    if order_by:
        tagged = tagged.orderBy(*order_by)
    tagged = tagged.withColumn("_mid", F.monotonically_increasing_id())
    if order_by:
        tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PART_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets = []
    running = start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_n"]
    off_schema = StructType([StructField("_part", LongType()), StructField("_offset", LongType())])
    # One row per partition of the input, so it is broadcast.
    off = F.broadcast(spark.createDataFrame(offsets, off_schema))
    out = tagged.withColumn("_part", part).join(off, "_part").withColumn(
        id_col, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))
    )
    cols = [id_col] + [c for c in df.columns if c != id_col]
    return out.select(*cols)


def load_timestamp(processed_at: _dt.datetime | None = None):
    """One local load time for a whole run, as a literal column."""
    ts = processed_at or _dt.datetime.now()
    return F.lit(ts.replace(tzinfo=None)).cast("timestamp_ntz")


@dataclass
class GoldenBuild:
    """The accepted rows as golden rows, and the rows the gate rejected."""

    golden: DataFrame
    rejects: DataFrame


def golden_rows(staging: DataFrame, col: str = "nome_fantasia", keep: tuple[str, ...] = (),
                whole_word: bool = False, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Golden columns without ids and keys, for the rows that pass the gate."""
    return staging.filter(T.passes_gate(col)).select(
        F.col(col).alias("nome_original"),
        T.standardize(col, whole_word).alias("nome_padronizado"),
        load_timestamp(processed_at).alias("data_processamento"),
        *keep,
    )


def build_golden(staging: DataFrame, col: str = "nome_fantasia", keep: tuple[str, ...] = (),
                 whole_word: bool = False, processed_at: _dt.datetime | None = None,
                 start: int = 1) -> GoldenBuild:
    """The staging-to-golden job: gate, standardize, number, key and stamp.

    ``keep`` carries source columns (such as the establishment key) through.
    ``whole_word`` selects the standard name that drops suffixes only as
    whole words.  Ids are 1..N (or from ``start``) in the input's order; they
    are assigned before the phonetic keys, so the counting pass of the ids
    never runs the encoder.  The keys come from the raw name.
    """
    rows = golden_rows(staging, col, keep, whole_word, processed_at)
    numbered = assign_surrogate_ids(rows, start=start, id_col="id_golden")
    keys = double_metaphone_keys("nome_original")
    golden = numbered.withColumn("_dm", keys).select(
        "id_golden",
        "nome_original",
        "nome_padronizado",
        F.col("_dm.primary").alias("fonetica_primaria"),
        F.col("_dm.alternate").alias("fonetica_secundaria"),
        "data_processamento",
        *keep,
    )
    rejects = staging.filter(~T.passes_gate(col)).select(
        F.col(col).alias("nome_fantasia"), F.lit(T.GATE_REASON).alias("motivo")
    )
    return GoldenBuild(golden=golden, rejects=rejects)


def gate_counts(staging: DataFrame, col: str = "nome_fantasia") -> dict[str, int]:
    """Accepted and rejected row counts in one aggregation over the name column."""
    ok = T.passes_gate(col).cast("long")
    row = staging.agg(F.count(F.lit(1)).alias("rows"), F.sum(ok).alias("accepted")).first()
    rows = int(row["rows"])
    accepted = int(row["accepted"] or 0)
    return {"rows": rows, "accepted": accepted, "rejected": rows - accepted}


def write_golden(build: GoldenBuild, path: str) -> DataFrame:
    """Replace the golden table at ``path`` and return it read back."""
    build.golden.write.mode("overwrite").parquet(path)
    return build.golden.sparkSession.read.parquet(path)


def max_id(spark: SparkSession, path: str, id_col: str = "id_golden") -> int:
    row = spark.read.parquet(path).agg(F.max(id_col).alias("m")).first()
    return int(row["m"] or 0)


def append_golden(staging_batch: DataFrame, path: str, col: str = "nome_fantasia",
                  processed_at: _dt.datetime | None = None) -> DataFrame:
    """Append the accepted rows of a batch to the golden table at ``path``.

    Existing files are not rewritten.  New ids continue from the current
    maximum, and the batch gets its own load time.  Not idempotent: running
    it again appends the batch again with further ids.
    """
    spark = staging_batch.sparkSession
    start = max_id(spark, path) + 1
    build = build_golden(staging_batch, col, processed_at=processed_at, start=start)
    build.golden.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# -- refresh that keeps ids ---------------------------------------------------

#: What makes a golden row the same row in a later delivery.
SAME_ROW = ("cnpj_basico", "cnpj_ordem", "nome_original")


def number_copies(golden: DataFrame, keys: tuple[str, ...] = SAME_ROW, out: str = "copy", block: int = 500_000) -> DataFrame:
    """Number the rows with equal ``keys`` from 1, NULL equal to NULL.

    Copies are numbered within blocks of ids, and each block continues where
    the blocks before it end.  So no task holds more than ``block`` copies of
    one row, however often it occurs.
    """
    blocks = golden.withColumn("_block", F.floor(F.col("id_golden") / block))
    counts = blocks.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Only rows with copies in several blocks have anything to continue.
    starts = counts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_block").alias("_in"),
                           F.sum("_rows").over(earlier).alias("_before")).filter("_before IS NOT NULL")
    here = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy("id_golden"))
    same = F.col("_block") == F.col("_in")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return blocks.withColumn("_here", here).join(starts, same, "left").select(
        *golden.columns, (F.col("_here") + F.coalesce("_before", F.lit(0))).alias(out))


def take_over_ids(fresh: DataFrame, earlier: DataFrame, keys: tuple[str, ...] = SAME_ROW) -> DataFrame:
    """``fresh`` golden rows with id and load time of an equal ``earlier`` row where there is one, and ``kept``.

    Of m earlier and n fresh copies of a row, the smaller number are matched,
    each earlier id once.  Other rows keep their provisional id.
    """
    known = number_copies(earlier.select("id_golden", "data_processamento", *keys), keys)
    known = known.select(F.col("id_golden").alias("_id"), F.col("data_processamento").alias("_time"),
                         *[F.col(k).alias(f"_{k}") for k in (*keys, "copy")])
    same = F.lit(True)
    for k in (*keys, "copy"):
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    joined = number_copies(fresh, keys).join(known, same, "left")
    return joined.select(
        F.coalesce("_id", "id_golden").alias("id_golden"), *[c for c in fresh.columns if c not in ("id_golden", "data_processamento")],
        F.coalesce("_time", "data_processamento").alias("data_processamento"), F.col("_id").isNotNull().alias("kept"))
