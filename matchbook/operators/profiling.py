"""What a staging load holds: column profiles, broken constraints, and words that act as legal suffixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.functions import text as T
from matchbook.schemas import STAGING_COLUMNS

# Weights of the digits before a company number's second check digit; the
# first check digit uses them without the leading 6.
CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def value_format(value: Column) -> Column:
    """A value's shape: each ASCII digit becomes 9, each letter A, and all else stays."""
    return F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), r"\p{L}", "A")


def profile_columns(df: DataFrame, columns: list[str] = STAGING_COLUMNS) -> DataFrame:
    """One row per column: missing, blank and distinct values, and the most frequent value and format.

    Equal values are counted before they are moved, so a value that fills a
    column costs no more than a rare one.  Formats are made once per distinct
    value.  Ties go to the first in binary order.  A column without any value
    has NULL as its top value and format; an empty table has a row for every
    column too.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("cell")).select("cell.*")
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    blank = F.trim("value") == ""
    kind = F.when(F.col("value").isNull(), "null").when(blank, "blank").otherwise("value")
    formats = (
        values.select("*", kind.alias("kind"), F.when(~blank, value_format(F.col("value"))).alias("format"))
        .groupBy("column_name", "kind", "format")
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct"),
             F.min(F.struct((-F.col("rows")).alias("order"), "value")).alias("top"))
    )

    def of(kind: str, value) -> Column:
        return F.when(F.col("kind") == kind, value)

    profile = formats.groupBy("column_name").agg(
        F.sum(of("null", F.col("rows"))).alias("nulls"),
        F.sum(of("blank", F.col("rows"))).alias("blanks"),
        F.sum(of("value", F.col("distinct"))).alias("distinct_values"),
        F.min(of("value", F.col("top"))).alias("value"),
        F.count(of("value", F.lit(1))).alias("formats"),
        F.min(of("value", F.struct((-F.col("rows")).alias("order"), "format"))).alias("format"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")

    def number(value: Column | str) -> Column:
        return F.coalesce(value, F.lit(0).cast("long"))

    return names.join(profile, "column_name", "left").select(
        "column_name", number("nulls").alias("nulls"), number("blanks").alias("blanks"),
        number("distinct_values").alias("distinct_values"),
        F.col("value.value").alias("top_value"), number(-F.col("value.order")).alias("top_rows"),
        number("formats").alias("formats"),
        F.col("format.format").alias("top_format"), number(-F.col("format.order")).alias("top_format_rows"))


# -- constraints --------------------------------------------------------------

def valid_check_digits(root: str = "cnpj_basico", number: str = "cnpj_ordem", digits: str = "cnpj_dv") -> Column:
    """Whether 8, 4 and 2 ASCII digits make a company number whose last two digits follow from the others; never NULL."""
    whole = F.concat(root, number, digits)

    def digit(place: int) -> Column:
        return F.ascii(F.substring(whole, place, 1)) - 48

    def expected(weights: tuple[int, ...]) -> Column:
        rest = sum(digit(place) * weight for place, weight in enumerate(weights, 1)) % 11
        return F.when(rest < 2, 0).otherwise(11 - rest)

    shaped = [F.col(c).rlike(rf"\A[0-9]{{{n}}}\z") for c, n in ((root, 8), (number, 4), (digits, 2))]
    right = (digit(13) == expected(CHECK_WEIGHTS[1:])) & (digit(14) == expected(CHECK_WEIGHTS))
    return F.coalesce(shaped[0] & shaped[1] & shaped[2] & right, F.lit(False))


def repeated_keys(staging: DataFrame) -> DataFrame:
    """``(cnpj_basico, cnpj_ordem)`` of establishments with several rows; NULL equals nothing."""
    keys = staging.filter(F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull())
    return keys.groupBy("cnpj_basico", "cnpj_ordem").count().filter("count > 1").drop("count")


def unknown_roots(staging: DataFrame, companies: DataFrame) -> DataFrame:
    """``cnpj_basico`` values of establishments that the company file lacks, each once."""
    return staging.select("cnpj_basico").distinct().join(companies, "cnpj_basico", "left_anti")


def usual_states(staging: DataFrame) -> DataFrame:
    """``(municipio, usual)``: the state that most rows of a municipality name, ties to the first in binary order."""
    counts = staging.filter(F.col("uf").isNotNull() & (F.col("municipio") != "")).groupBy("municipio", "uf").count()
    usual = F.min(F.struct((-F.col("count")).alias("order"), "uf")).alias("usual")
    return counts.groupBy("municipio").agg(usual).select("municipio", F.col("usual.uf").alias("usual"))


def broken_constraints(staging: DataFrame, repeated: DataFrame, unknown: DataFrame, usual: DataFrame) -> DataFrame:
    """The rows that break a constraint, with ``broken``, the list of what they break.

    The other tables come from ``repeated_keys``, ``unknown_roots`` and
    ``usual_states``.  Store them first: each holds a key once, so Spark can
    broadcast a small one and split a frequent key's rows over tasks.
    """
    joined = (
        staging.join(repeated.withColumn("repeated", F.lit(True)), ["cnpj_basico", "cnpj_ordem"], "left")
        .join(unknown.withColumn("unknown", F.lit(True)), "cnpj_basico", "left")
        .join(usual, "municipio", "left")
    )
    rules = {
        "check_digits": ~valid_check_digits(),
        "repeated_key": F.col("repeated"),
        "unknown_company": F.col("unknown") | F.col("cnpj_basico").isNull(),
        "wrong_state": (F.col("municipio") != "") & F.coalesce(F.col("uf") != F.col("usual"), F.lit(True)),
    }
    broken = F.array_compact(F.array(*[F.when(rule, name) for name, rule in rules.items()]))
    return joined.select("cnpj_basico", "cnpj_ordem", "cnpj_dv", "uf", "municipio", broken.alias("broken")).filter(F.size("broken") > 0)


# -- suffix words -------------------------------------------------------------

def company_names(staging: DataFrame, col: str = "nome_fantasia") -> DataFrame:
    """``(cnpj_basico, name)``, each once: upper-case names without a pasted id."""
    name = T.strip_trailing_digits(F.trim(F.upper(col)))
    return staging.select("cnpj_basico", name.alias("name")).filter("cnpj_basico IS NOT NULL AND name != ''").distinct()


def suffix_words(names: DataFrame) -> DataFrame:
    """Last words that some company's name carries in one row and lacks in another.

    ``names`` come from ``company_names``; store them first, since they are
    read twice.  ``companies_both`` counts the companies that do so,
    ``companies`` all that have a name ending in the word, and ``listed``
    tells whether the legal-form cut already removes it.
    """
    word = F.substring_index("name", " ", -1)
    stem = F.rtrim(F.expr("left(name, length(name) - length(substring_index(name, ' ', -1)))"))
    ending = names.filter(F.col("name").contains(" ")).select("cnpj_basico", stem.alias("name"), word.alias("word"))
    bare = ending.join(names.withColumn("bare", F.lit(1)), ["cnpj_basico", "name"], "left")
    by_company = bare.groupBy("word", "cnpj_basico").agg(F.max("bare").alias("bare"))
    counted = by_company.groupBy("word").agg(F.count("bare").alias("companies_both"), F.count(F.lit(1)).alias("companies"))
    cut = T.cut_at_legal_suffix(F.concat(F.lit("A "), "word"))
    return counted.filter("companies_both > 0").select("*", (cut == "A").alias("listed"))
