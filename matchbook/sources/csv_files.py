"""Delimited text files in and out.

Spark's CSV defaults lose data for these exports, so every option that
matters is set explicitly:

* ``charToEscapeQuoteEscaping='"'``: otherwise NUL bytes inside quoted
  fields are silently deleted by the parser.
* ``nullValue`` is a sentinel that never occurs (U+FFFF), so a quoted empty
  field reads as '' and a bare empty field as NULL.
* ``mode="FAILFAST"`` on staging: a record with a wrong field count fails
  the load instead of being padded or cut.
* On write, leading and trailing white space is kept and every field is
  quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.schemas import STAGING

_NULL_SENTINEL = "￿"

_READ_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_staging(spark: SparkSession, path: str, multi_line: bool = False, strict: bool = True) -> DataFrame:
    """Read ';'-separated quoted CSV files with header into the 21 staging columns.

    Types are never inferred.  ``multi_line`` allows newlines inside quoted
    fields, at the price of one task per file.
    """
    reader = spark.read.schema(STAGING).options(**_READ_OPTIONS).option("nullValue", _NULL_SENTINEL)
    reader = reader.option("emptyValue", "").option("multiLine", str(multi_line).lower())
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    return reader.csv(path)


def scrub_nul_bytes(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace each NUL character with one space in string columns."""
    targets = set(cols or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"])
    return df.select(
        *[
            F.replace(F.col(c), F.lit("\u0000"), F.lit(" ")).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read any delimited file by its own header, every column as text.

    Short records are padded with '' and extra fields dropped.  An empty file
    or one without a header is an error.
    """
    df = (
        spark.read.options(**{**_READ_OPTIONS, "sep": sep})
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "false")
        .csv(path)
    )
    if not df.columns:
        raise ValueError(f"no header in {path}")
    return df.fillna("")


def write_quoted_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write UTF-8 CSV with header, every field quoted, NULL as an empty quoted field.

    Values keep their white space; a rerun replaces the folder.
    """
    filled = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])
    (
        filled.write.mode("overwrite")
        .option("sep", sep)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_quoted_csv(spark: SparkSession, path: str, schema=STAGING) -> DataFrame:
    """Read files written by ``write_quoted_csv`` back with a fixed schema."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .option("nullValue", _NULL_SENTINEL)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_mixed_encoding(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read ``sep``-separated files with a header whose lines mix UTF-8 and Latin-1.

    Spark's text source keeps each line's bytes as they are, so every line is
    decoded on its own: as UTF-8 when valid, else as Latin-1, and never read
    twice.  A file's header is the first line of its split that starts at
    byte 0.  Records must fit on one line.  Columns are named by the header
    of the first file; short records are padded with '' and extra fields
    dropped, as ``read_delimited`` does.
    """
    from matchbook.sources.export_lines import field_value
    from matchbook.sources.tables import ensure_checkpoint_dir

    separator = f'{sep}(?=(?:[^"]*+"[^"]*+")*+[^"]*+\\z)'
    raw = F.col("value").cast("binary")
    text = F.when(F.is_valid_utf8("value"), F.col("value")).otherwise(F.decode(raw, "ISO-8859-1"))
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("start"),
        F.monotonically_increasing_id().alias("pos"),
        text.alias("text"),
    )
    # One row per file, computed once and checkpointed for its two uses.
    ensure_checkpoint_dir(spark)
    firsts = lines.filter(F.col("start") == 0).groupBy("file").agg(F.min("pos").alias("pos")).checkpoint(eager=True)
    headers = lines.join(firsts, ["file", "pos"], "left_semi")
    first_header = headers.orderBy("file").select("text").first()
    if first_header is None:
        raise ValueError(f"no header in {path}")
    names = [_unquote(x) for x in _split_plain(first_header[0], sep)]
    fields = F.split("text", separator, -1)
    body = lines.join(firsts, ["file", "pos"], "left_anti").filter(F.col("text") != "")
    cols = [
        F.coalesce(field_value(F.try_element_at(fields, F.lit(i + 1)), False), F.lit("")).alias(n)
        for i, n in enumerate(names)
    ]
    return body.select(*cols)


def _split_plain(line: str, sep: str) -> list[str]:
    """Split one header line on separators outside quotes."""
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == sep and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def _unquote(field: str) -> str:
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        return field[1:-1].replace('""', '"')
    return field
