"""Stored tables: replace, append and locate them."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs store their tables and checkpoints below it, never on a machine's
    local disk.  On a cluster it must be set.  A session with a local master
    (one machine, as in tests) that has none gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
        if d:
            sc.setCheckpointDir(d)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchbook-"))
    return sc.getCheckpointDir() or d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder (see ``shared_dir``)."""
    return shared_dir(spark)


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A short hash of this package's sources, so stored tables of other code are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _dirs, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()[:10]


def source_version(spark: SparkSession, source: str) -> str:
    """Tells inputs apart: a short hash of this code and of the names, sizes and times of all files below ``source``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count("*"), F.bit_xor("file")).first()
    return code_fingerprint() + hashlib.sha1(repr(tuple(seen)).encode()).hexdigest()[:12]


def table_path(spark: SparkSession, job: str, source: str, table: str) -> str:
    """The one location of ``table`` of ``job`` run over ``source``; each build replaces the one before.

    Other sessions with the same ``spark.checkpoint.dir`` find the table.
    """
    name = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(name.encode()).hexdigest()[:12]
    folder = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{folder.rstrip('/')}/matchbook/{tag}/{job}/{table}"


def _origin_file(spark: SparkSession, path: str):
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "-origin")
    return note, note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def set_origin(spark: SparkSession, path: str, origin: str) -> None:
    """Note beside the table at ``path`` what it was made from."""
    note, files = _origin_file(spark, path)
    out = files.create(note, True)
    try:
        out.write(bytearray(origin.encode()))
    finally:
        out.close()


def origin_of(spark: SparkSession, path: str) -> str:
    """What the table at ``path`` was made from; '' if there is none or its build did not end."""
    note, files = _origin_file(spark, path)
    if not files.exists(note):
        return ""
    read = files.open(note)
    try:
        return bytes(read.readAllBytes()).decode()
    finally:
        read.close()


def build_table(spark: SparkSession, path: str, origin: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Let ``build`` replace the table at ``path`` and note its origin once it is whole."""
    set_origin(spark, path, "")
    built = build()
    set_origin(spark, path, origin)
    return built


def reload_table(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a table's contents, in one folder for each value of ``by``, and return it read back."""
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.parquet(path)
