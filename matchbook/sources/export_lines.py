"""Parse raw CSV exports kept as one row per physical line.

An export file is the ``raw`` bytes of its lines joined by LF in ``line_no``
order.  Parsing is distributed over lines, never over whole files:

1. Decode each line on its own: UTF-8 when it is valid, else Latin-1.  A CR
   right before the LF belongs to the line end and is dropped.
2. Find the records that span several lines.  A line with an odd number of
   quote characters opens a quoted field that it does not close, or closes one
   from an earlier line, in turns.  Only these few lines are numbered, per
   block of lines, so no window ever holds more than one block.
3. Lines of such records are grouped (by file and first line) and joined with
   LF.  All other lines are whole records, and are never shuffled.
4. Split records on ';' outside quotes; a quoted field loses its quotes and
   '""' becomes '"', a bare empty field is NULL, each NUL becomes a space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.operators.layout import compute_once
from matchbook.schemas import COMPANY_COLUMNS, STAGING_COLUMNS
from matchbook.sources.tables import ensure_checkpoint_dir

# Lines per block in which lines with an open quote are numbered.
BLOCK_LINES = 1 << 16

# A separator outside quotes: the rest of the record holds an even number of
# quote characters.  Possessive quantifiers keep the scan linear per separator.
_SEPARATOR = r';(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (decoded, line-end CR dropped), ``latin1``, ``cr`` and ``nuls``."""
    as_utf8 = F.col("raw").cast("string")
    valid = F.is_valid_utf8(as_utf8)
    text = F.when(valid, as_utf8).otherwise(F.decode("raw", "ISO-8859-1"))
    decoded = compute_once(lines.withColumn("latin1", ~valid), _text=text)
    return (
        compute_once(decoded, text=F.regexp_replace("_text", "\r\\z", ""))
        .withColumn("cr", F.col("_text").endswith("\r"))
        .withColumn("nuls", F.length("text") - F.length(F.replace("text", F.lit("\u0000"), F.lit(""))))
        .drop("_text")
    )


def _count_before(marked: DataFrame) -> DataFrame:
    """Add ``before``: how many of the ``marked`` lines come earlier in the file.

    Each block gets a carry from the blocks before it (a window over one row
    per block), and each line its number inside its block.
    """
    blocked = marked.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocked.groupBy("file_id", "block").agg(F.count("*").alias("lines")).select(
        "file_id", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("carry"))
    number = F.row_number().over(Window.partitionBy("file_id", "block").orderBy("line_no"))
    return blocked.withColumn("number", number).join(carry, ["file_id", "block"]).select(
        "file_id", "line_no", (F.col("carry") + F.col("number") - 1).alias("before"))


def _lines_of_long_records(lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, source_line)`` for every line of a record that spans several lines.

    A record whose quote is never closed reaches to the end of its file.
    """
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    odd = lines.filter(quotes % 2 == 1).select("file_id", "line_no").checkpoint()
    spans = _count_before(odd).groupBy("file_id", F.floor(F.col("before") / 2).alias("record")).agg(
        F.min("line_no").alias("source_line"), F.when(F.count("*") == 2, F.max("line_no")).alias("last")).checkpoint()
    if not spans.filter("last is null").isEmpty():
        ends = lines.groupBy("file_id").agg(F.max("line_no").alias("end"))
        spans = spans.join(ends, "file_id").withColumn("last", F.coalesce("last", "end"))
    return spans.select("file_id", "source_line", F.explode(F.sequence("source_line", "last")).alias("line_no")).checkpoint()


def records(lines: DataFrame) -> DataFrame:
    """Records ``(file_id, kind, source_line, text, arrived_at)`` from decoded lines.

    ``source_line`` is the physical line where the record starts.  Records of
    several lines are put together and stored first; what is returned reads
    the lines once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    long_ones = _lines_of_long_records(lines)
    joined = (
        lines.join(long_ones, ["file_id", "line_no"])
        .groupBy("file_id", "kind", "source_line", "arrived_at")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        .select("file_id", "kind", "source_line",
                F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"), "arrived_at")
        .checkpoint()
    )
    single = lines.join(long_ones, ["file_id", "line_no"], "left_anti").select(
        "file_id", "kind", F.col("line_no").alias("source_line"), "text", "arrived_at")
    return single.unionByName(joined)


def field_value(raw: Column, bare_empty_as_null: bool) -> Column:
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    bare = F.when(raw == "", F.lit(None).cast("string")) if bare_empty_as_null else F.lit("")
    value = F.when(quoted, inner).when(raw == "", bare).otherwise(raw)
    return F.replace(value, F.lit("\u0000"), F.lit(" "))


def split_fields(recs: DataFrame) -> DataFrame:
    """Add ``fields`` (raw field texts) and ``n_fields``."""
    return compute_once(recs, fields=F.split("text", _SEPARATOR, -1)).withColumn("n_fields", F.size("fields"))


def parse_establishments(lines: DataFrame) -> DataFrame:
    """All data records of establishment lines with their ``status``, 'loaded' or 'quarantined'.

    Loaded records have exactly 21 fields, mapped by position to the staging
    columns; of the others those stay NULL and the ``text`` is kept.
    """
    est = decode_lines(lines.filter(F.col("kind") == "establishment"))
    recs = split_fields(records(est)).filter(F.col("source_line") != 1)
    ok = F.col("n_fields") == len(STAGING_COLUMNS)
    return recs.select(
        *[F.when(ok, field_value(F.try_element_at("fields", F.lit(i + 1)), True)).alias(c)
          for i, c in enumerate(STAGING_COLUMNS)],
        F.col("file_id").alias("source_file"),
        F.col("source_line").cast("long").alias("source_line"),
        "n_fields",
        F.when(~ok, F.col("text")).alias("text"),
        F.when(ok, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
    )


def by_status(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(staging rows, quarantined records)`` of parsed establishment records.

    Staging rows carry ``source_file`` and ``source_line``; quarantined
    records carry the file, the line, the field count and the text.
    """
    rows = parsed.filter(F.col("status") == "loaded").select(*STAGING_COLUMNS, "source_file", "source_line")
    bad = parsed.filter(F.col("status") == "quarantined").select("source_file", "source_line", "n_fields", "text")
    return rows, bad


def staging_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Establishment lines to ``(staging rows, quarantined records)``."""
    return by_status(parse_establishments(lines))


def load_establishment_files(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse establishment lines once and store loaded and quarantined records.

    Both go to one table at ``path``, partitioned by ``status`` and replacing
    any earlier load, so every line is decoded and parsed a single time.
    Returns ``(staging rows, quarantined records)`` read back.
    """
    parse_establishments(lines).write.mode("overwrite").partitionBy("status").parquet(path)
    return by_status(lines.sparkSession.read.parquet(path))


_NAME_CANDIDATES = ["razaosocial", "nomefantasia", "nomerazao", "nome", "razao"]
_MONEY_CANDIDATES = ["capital", "capitalsocial", "capitalsocialdaempresa", "valor", "capitalizacao"]


def _pick(headers: Column, candidates: list[str]) -> Column:
    """The last header whose normalized form equals the first present candidate."""
    def named(cand: str):
        return lambda h: h["norm"] == F.lit(cand)

    picks = [F.try_element_at(F.filter(headers, named(c)), F.lit(-1))["name"] for c in candidates]
    return F.coalesce(*picks)


def company_rows(lines: DataFrame) -> DataFrame:
    """Company lines to the seven company columns, by position.

    Short records are padded with '', extra fields dropped; empty and
    missing values are ''.  ``name_column`` and ``money_column`` are the
    header names a corruption job would pick in that file.
    """
    comp = decode_lines(lines.filter(F.col("kind") == "company"))
    recs = split_fields(records(comp))
    header = recs.filter(F.col("source_line") == 1).select(
        "file_id",
        F.transform(
            "fields",
            lambda f: F.struct(
                field_value(f, False).alias("name"),
                F.regexp_replace(F.lower(field_value(f, False)), r"[^\p{L}\p{N}]", "").alias("norm"),
            ),
        ).alias("_headers"),
    )
    header = header.select(
        "file_id",
        F.coalesce(
            _pick(F.col("_headers"), _NAME_CANDIDATES),
            F.try_element_at("_headers", F.lit(2))["name"],
            F.try_element_at("_headers", F.lit(1))["name"],
        ).alias("name_column"),
        _pick(F.col("_headers"), _MONEY_CANDIDATES).alias("money_column"),
    )
    data = recs.filter(F.col("source_line") != 1)
    cols = [
        F.coalesce(field_value(F.try_element_at("fields", F.lit(i + 1)), False), F.lit("")).alias(c)
        for i, c in enumerate(COMPANY_COLUMNS)
    ]
    # One header row per file; the optimizer picks the join from its size
    # estimate, so counting it (a second parse of every line) is avoided.
    return data.join(header, "file_id", "left").select(
        *cols,
        F.col("file_id").alias("source_file"),
        F.col("source_line").cast("long").alias("source_line"),
        "name_column",
        "money_column",
    )


def files_without_header(lines: DataFrame) -> list[str]:
    """Files whose first line is missing or blank (one row per file is collected)."""
    d = decode_lines(lines)
    per_file = d.groupBy("file_id").agg(
        F.max(F.when((F.col("line_no") == 1) & (F.trim("text") != ""), 1).otherwise(0)).alias("ok")
    )
    return [r["file_id"] for r in per_file.filter(F.col("ok") == 0).collect()]


def audit_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, records, loaded, quarantined, Latin-1 lines, NULs, CR endings."""
    d = decode_lines(lines)
    line_stats = d.groupBy("file_id", "kind").agg(
        F.count(F.lit(1)).alias("physical_lines"),
        F.sum(F.col("latin1").cast("long")).alias("latin1_lines"),
        F.sum("nuls").cast("long").alias("nul_bytes"),
        F.max(F.col("cr").cast("int")).cast("boolean").alias("crlf"),
    )
    recs = split_fields(records(d)).filter(F.col("source_line") != 1)
    loaded_flag = F.when(F.col("kind") == "company", F.lit(1)).otherwise(
        (F.col("n_fields") == len(STAGING_COLUMNS)).cast("int")
    )
    rec_stats = recs.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_records"), F.sum(loaded_flag).cast("long").alias("loaded")
    )
    return (
        line_stats.join(rec_stats, "file_id", "left")
        .fillna(0, subset=["data_records", "loaded"])
        .withColumn("quarantined", F.col("data_records") - F.col("loaded"))
        .select("file_id", "kind", "physical_lines", "data_records", "loaded", "quarantined",
                "latin1_lines", "nul_bytes", "crlf")
    )
