"""Check delivered export files before they are loaded.

Files are kept as one row per line.  Whether a file was sent before is decided
by digests, not by comparing files: each file's running digest after every line
tells what it holds up to there, so a file that repeats the beginning of an
earlier one has its own digest among the earlier file's, and an equi-join finds
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchbook.sources.export_lines import BLOCK_LINES, decode_lines
from matchbook.sources.tables import ensure_checkpoint_dir


def running_digests(lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, lines, one, two)``: how many lines follow the first up to each, and two digests of them.

    A digest is the exclusive or of the hashes of all (line number, content).
    It is summed within blocks of lines and carried between them, so no task
    holds a whole file.
    """
    hashed = lines.filter("line_no > 1").select(
        "file_id", "line_no", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), F.lit(1).cast("long").alias("lines"),
        F.xxhash64("line_no", "raw").alias("one"), F.xxhash64("raw", "line_no", F.lit(7)).alias("two"))
    within = Window.partitionBy("file_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    so_far = hashed.select("file_id", "line_no", "block", F.sum("lines").over(within).alias("lines"),
                           *[F.expr(f"bit_xor({c})").over(within).alias(c) for c in ("one", "two")]).checkpoint()
    blocks = so_far.groupBy("file_id", "block").agg(F.max(F.struct("line_no", "lines", "one", "two")).alias("all"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("file_id", "block", F.coalesce(F.sum("all.lines").over(before), F.lit(0)).alias("lines_0"), *[
        F.coalesce(F.expr(f"bit_xor(all.{c})").over(before), F.lit(0)).alias(f"{c}_0") for c in ("one", "two")])
    return so_far.join(carried, ["file_id", "block"]).select(
        "file_id", "line_no", (F.col("lines") + F.col("lines_0")).alias("lines"),
        *[F.col(c).bitwiseXOR(F.col(f"{c}_0")).alias(c) for c in ("one", "two")])


def find_resent(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_id, resent_of)`` for files whose lines after the first all stand in one earlier file of their kind.

    ``files`` has ``file_id``, ``kind`` and ``arrived_at``.  Digests find the
    candidates, whose lines are then compared.  Of several earlier files the
    first to arrive is named.
    """
    digests = running_digests(lines).checkpoint()
    whole = digests.groupBy("file_id").agg(F.max(F.struct("line_no", "lines", "one", "two")).alias("all")).select("file_id", "all.*")
    later = whole.join(files, "file_id")
    earlier = digests.join(files, "file_id").toDF(*[f"{c}_0" for c in [*digests.columns, *files.columns[1:]]])
    same = [F.col(c) == F.col(f"{c}_0") for c in ("kind", "line_no", "lines", "one", "two")]
    pairs = later.join(earlier, [*same, F.col("arrived_at_0") < F.col("arrived_at")]).select(
        "file_id", "lines", F.col("file_id_0").alias("resent_of"), F.col("arrived_at_0").alias("first")).checkpoint()
    own, other = lines.select("file_id", "line_no", "raw"), lines.select(F.col("file_id").alias("resent_of"), "line_no", "raw")
    equal = pairs.join(own.filter("line_no > 1"), "file_id").join(other, ["resent_of", "line_no", "raw"]).groupBy(
        "file_id", "resent_of", "first", "lines").agg(F.count("*").alias("equal")).filter("equal = lines")
    return equal.groupBy("file_id").agg(F.min(F.struct("first", "resent_of"))["resent_of"].alias("resent_of"))


def check_deliveries(lines: DataFrame) -> DataFrame:
    """``(file_id, kind, status, resent_of)`` of every file: 'empty', 'no_header', 'resent' or 'accepted'.

    A file is empty without any byte besides line ends.  Its header must have
    a field that begins with ``cnpj`` once only letters and digits are left.
    Repeated line rows count once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    lines = lines.dropDuplicates(["file_id", "line_no"])
    fields = F.split(F.lower("text"), ";")
    named = F.exists(fields, lambda f: F.regexp_replace(f, r"[^\p{L}\p{N}]", "").startswith("cnpj"))
    is_first = F.col("line_no") == 1
    files = decode_lines(lines).groupBy("file_id").agg(
        F.min(F.struct("line_no", "kind", "arrived_at")).alias("first"),
        F.max(F.regexp_replace("text", "[\r\n]", "") != "").alias("filled"),
        F.coalesce(F.max(F.when(is_first, named)), F.lit(False)).alias("headed")).select(
        "file_id", "first.kind", "first.arrived_at", "filled", "headed").checkpoint()
    resent = find_resent(lines, files.select("file_id", "kind", "arrived_at"))
    status = (F.when(~F.col("filled"), "empty").when(~F.col("headed"), "no_header")
              .when(F.col("resent_of").isNotNull(), "resent").otherwise("accepted"))
    return files.join(resent, "file_id", "left").select("file_id", "kind", status.alias("status"), "resent_of").withColumn(
        "resent_of", F.when(F.col("status") == "resent", F.col("resent_of")))
