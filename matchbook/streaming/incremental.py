"""Incremental jobs on Structured Streaming.

Each job reads a folder as a file stream and writes every micro-batch with
``foreachBatch`` into a table partitioned by batch (or bucket), replacing
only that partition.  A batch that is replayed after a failure rewrites the
same partition with the same rows, and the checkpoint makes a restart
resume after the last committed batch, so nothing is lost or doubled.

* ``stream_staging_load``: export files (one landed file per export file)
  parsed into staging rows as they arrive; malformed records quarantined.
* ``stream_reject_counts``: a running count per export file of loaded,
  accepted and rejected trade names, kept in the streaming state.
* ``stream_golden_append``: golden rows from arriving staging rows, with ids
  that continue from the rows of all earlier batches (a small counter table
  with one row per batch), so ids stay dense and unique across restarts.
* ``stream_duplicate_report``: the duplicate report kept current; each batch
  recomputes only the block buckets that received rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from matchbook.functions import text as T
from matchbook.operators import duplicates as DUP
from matchbook.operators import golden as G
from matchbook.schemas import STAGING, STAGING_COLUMNS
from matchbook.sources import export_lines

EXPORT_LINES = StructType(
    [
        StructField("file_id", StringType()),
        StructField("line_no", LongType()),
        StructField("raw", BinaryType()),
        StructField("kind", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

STAGING_ROWS = StructType(
    list(STAGING.fields)
    + [StructField("source_file", StringType()), StructField("source_line", LongType())]
)

# Landed files that one batch takes at most.  A batch has a fixed cost, so files
# that are waiting are loaded together.
FILES_PER_BATCH = 1000

# Buckets of primary blocks that the incremental duplicate report rewrites.
REPORT_BUCKETS = 256


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _replace_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Write ``df`` as partition ``column=value`` of ``path``, replacing only it."""
    (
        df.withColumn(column, F.lit(value).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def _stored_rows(spark: SparkSession, path: str, column: str, value: int) -> int:
    """Rows in partition ``column=value`` of ``path``; a partition without rows has no folder."""
    folder = f"{path}/{column}={value}"
    return spark.read.parquet(folder).count() if path_exists(spark, folder) else 0


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_staging_load(spark: SparkSession, landing: str, staging_path: str, quarantine_path: str,
                        checkpoint: str, files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Load export files landed in ``landing`` into staging, one batch at a time.

    A landed file holds whole export files, so a record never spans two
    batches.  Runs until every landed file is processed, then stops.
    """
    stream = (
        spark.readStream.schema(EXPORT_LINES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
        .filter(F.col("kind") == "establishment")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()  # finding records of several lines reads them more than once
        parsed = export_lines.parse_establishments(lines).persist()
        rows, bad = export_lines.by_status(parsed)
        _replace_partition(rows, staging_path, "batch_id", batch_id)
        _replace_partition(bad, quarantine_path, "batch_id", batch_id)
        parsed.unpersist()
        lines.unpersist()

    _run(stream.writeStream.foreachBatch(load), checkpoint)


def stream_reject_counts(spark: SparkSession, staging_path: str, counts_path: str, checkpoint: str) -> None:
    """Running loaded / accepted / rejected counts per export file.

    The per-file sums live in the streaming state; each batch rewrites the
    small counts table with the complete current result.
    """
    schema = StructType(list(STAGING_ROWS.fields) + [StructField("batch_id", LongType())])
    rows = spark.readStream.schema(schema).parquet(staging_path)
    counts = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.sum(T.passes_gate("nome_fantasia").cast("long")).alias("accepted"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("rejected", F.col("loaded") - F.col("accepted")).write.mode("overwrite").parquet(
            counts_path
        )

    _run(counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint)


def stream_golden_append(spark: SparkSession, landing: str, golden_path: str, counter_path: str,
                         checkpoint: str, files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Append golden rows for staging rows landed in ``landing``.

    Batch ``n`` numbers its accepted rows from 1 + (rows of all batches
    before ``n``), read from the counter table, so a replayed batch gets
    the same ids and later batches continue without gaps.
    """
    stream = spark.readStream.schema(STAGING).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)

    def append(batch: DataFrame, batch_id: int) -> None:
        start = 1
        if path_exists(spark, counter_path):
            done = spark.read.parquet(counter_path).filter(F.col("batch_id") < batch_id)
            start += int(done.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
        build = G.build_golden(batch.select(*STAGING_COLUMNS), processed_at=dt.datetime.now(), start=start)
        _replace_partition(build.golden, golden_path, "batch_id", batch_id)
        written = _stored_rows(spark, golden_path, "batch_id", batch_id)
        counter = spark.createDataFrame([(written,)], "rows long")
        _replace_partition(counter, counter_path, "batch_id", batch_id)

    _run(stream.writeStream.foreachBatch(append), checkpoint)


def _bucket(block: str = "fonetica_primaria", buckets: int = REPORT_BUCKETS):
    return F.pmod(F.xxhash64(F.col(block)), F.lit(buckets))


def stream_duplicate_report(spark: SparkSession, golden_path: str, report_path: str, checkpoint: str,
                            buckets: int = REPORT_BUCKETS) -> None:
    """Keep the duplicate report of the golden table at ``golden_path`` current.

    Blocks are hashed into ``buckets``; a batch of new golden rows marks the
    buckets of its blocks, and only those buckets are recomputed from the
    whole golden table and replaced in the report.  Pairs that stopped
    being neighbours disappear with their bucket's old partition.
    """
    from matchbook.schemas import GOLDEN

    schema = StructType(list(GOLDEN.fields) + [StructField("batch_id", LongType())])
    stream = spark.readStream.schema(schema).parquet(golden_path).filter(F.col("fonetica_primaria").isNotNull())

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(_bucket(buckets=buckets).alias("bucket")).distinct()
        golden = spark.read.parquet(golden_path).drop("batch_id").withColumn("bucket", _bucket(buckets=buckets))
        # touched holds at most `buckets` rows, so it is broadcast.
        affected = golden.join(F.broadcast(touched), "bucket", "left_semi")
        pairs = DUP.score_pairs(DUP.neighbor_pairs(affected))
        with_bucket = pairs.join(affected.select(F.col("id_golden").alias("id_a"), "bucket"), "id_a")
        # One marker row per touched bucket, so a bucket left without pairs
        # is still replaced; readers drop rows without id_a.
        markers = touched.select(
            F.lit(None).cast("long").alias("id_a"), F.lit(None).cast("string").alias("empresa_a"),
            F.lit(None).cast("long").alias("id_b"), F.lit(None).cast("string").alias("empresa_b"),
            F.lit(None).cast("float").alias("score"), "bucket",
        )
        (
            with_bucket.select("id_a", "empresa_a", "id_b", "empresa_b", "score", "bucket")
            .unionByName(markers)
            .hint("rebalance", "bucket")  # else every task writes a file into every bucket
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(report_path)
        )

    _run(stream.writeStream.foreachBatch(refresh), checkpoint)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The current incremental report, without bucket markers."""
    return (
        spark.read.parquet(report_path)
        .filter(F.col("id_a").isNotNull())
        .select("id_a", "empresa_a", "id_b", "empresa_b", "score")
    )


def read_without(spark: SparkSession, path: str, column: str) -> DataFrame:
    """A batch-partitioned table without its partition column."""
    return spark.read.parquet(path).drop(column)
