"""Several rows made one: merged duplicate clusters and their quality, and each establishment's state on a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.schemas import STAGING_COLUMNS


def cluster_members(golden: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(id_golden, cnpj_basico, nome_padronizado, cluster_id)`` of every golden row.

    A row in no duplicate pair is a cluster of its own.
    """
    return golden.join(clusters.select("id_golden", "cluster_id"), "id_golden", "left").select(
        "id_golden", "cnpj_basico", "nome_padronizado", F.coalesce("cluster_id", "id_golden").alias("cluster_id"))


def merge_clusters(members: DataFrame) -> DataFrame:
    """One row per cluster: its size, its most frequent standard name and all its company roots.

    Names are counted before they meet in their cluster, so a cluster with
    millions of rows brings together only its different names.  Of equally
    frequent names the first in binary order is taken.
    """
    names = members.groupBy("cluster_id", "nome_padronizado").agg(F.count(F.lit(1)).alias("rows"))
    usual = names.groupBy("cluster_id").agg(
        F.sum("rows").alias("cluster_size"),
        F.min(F.struct((-F.col("rows")).alias("order"), "nome_padronizado")).alias("usual"))
    roots = members.select("cluster_id", "cnpj_basico").distinct().groupBy("cluster_id").agg(
        F.array_sort(F.collect_list("cnpj_basico")).alias("company_roots"))
    return usual.join(roots, "cluster_id").select(
        "cluster_id", "cluster_size", F.col("usual.nome_padronizado").alias("nome_padronizado"), "company_roots")


def company_counts(members: DataFrame) -> DataFrame:
    """``(cnpj_basico, cluster_id, rows)``: how many golden rows of a company lie in a cluster."""
    return members.groupBy("cnpj_basico", "cluster_id").agg(F.count(F.lit(1)).alias("rows"))


def quality_by_company(counts: DataFrame) -> DataFrame:
    """For every company with two golden rows or more: how its rows are spread, and how many strangers are with them."""
    sizes = counts.groupBy("cluster_id").agg(F.sum("rows").alias("size"))
    return (
        counts.join(sizes, "cluster_id")
        .groupBy("cnpj_basico")
        .agg(F.sum("rows").alias("golden_rows"), F.count(F.lit(1)).alias("clusters"), F.max("rows").alias("largest"),
             F.sum(F.col("size") - F.col("rows")).alias("strangers"))
        .filter(F.col("golden_rows") >= 2)
    )


def pair_quality(counts: DataFrame) -> DataFrame:
    """``(precision, recall)`` over pairs of golden rows, from counts alone; NULL where there is no pair.

    Two rows of one company belong together; two rows of one cluster were
    brought together.
    """
    def pairs(rows: str):
        n = F.col(rows).cast("double")
        return F.sum(n * (n - 1) / 2)

    def of(key: str) -> DataFrame:
        return counts.groupBy(key).agg(F.sum("rows").alias("n")).agg(pairs("n").alias(key))

    both = counts.agg(pairs("rows").alias("right")).join(of("cluster_id")).join(of("cnpj_basico"))
    return both.select(F.try_divide("right", "cluster_id").alias("precision"), F.try_divide("right", "cnpj_basico").alias("recall"))


def registered_day(col: str):
    """A status date as ``yyyymmdd`` text, from that form or dd/mm/yyyy; NULL if the calendar has no such day."""
    text = F.col(col)
    plain = F.when(text.rlike(r"\A[0-9]{8}\z"), text).when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.concat(F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)))
    year, month, day = (F.substring(plain, a, n).cast("int") for a, n in ((1, 4), (5, 2), (7, 2)))
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    return F.when((year >= 1) & month.between(1, 12) & (day >= 1) & (day <= days), plain)


def _numbered() -> Column:
    """Whether a row names its establishment; never NULL."""
    return F.coalesce((F.col("cnpj_basico") != "") & (F.col("cnpj_ordem") != ""), F.lit(False))


def _by_establishment(staging: DataFrame):
    return staging.filter(_numbered()).groupBy(F.col("cnpj_basico").alias("root"), F.col("cnpj_ordem").alias("number"))


def _latest_row(columns: list[str], until: str | None = None) -> Column:
    """The row with the latest status date, no later than ``until`` (``yyyymmdd``) if given; NULL if there is none."""
    day = registered_day("data_situacao_cadastral")
    dated = F.struct(day.alias("day"), F.struct(*columns).alias("row"))
    return F.max(dated if until is None else F.when(day.isNull() | (day <= until), dated)).getField("row")


def current_establishments(staging: DataFrame, columns: list[str] = STAGING_COLUMNS) -> DataFrame:
    """Each establishment once, as the whole row with the latest status date.

    An establishment is known by ``cnpj_basico`` and ``cnpj_ordem``.  Missing
    and impossible dates are older than all others; of rows with equal dates
    the greatest in column order stays, NULL lowest.  Rows without either
    number cannot be told apart and all stay.
    """
    kept = _by_establishment(staging).agg(_latest_row(columns).alias("row"))
    return kept.select("row.*").unionByName(staging.filter(~_numbered()).select(*columns))


def registry_changes(staging: DataFrame, since: str, until: str, columns: list[str] = STAGING_COLUMNS) -> DataFrame:
    """What changed between the ends of two days (``yyyymmdd``): new establishments, and old and new values of known ones.

    Both states are those that ``current_establishments`` would give on that
    day, found in one pass over the rows.  Rows without a valid date count for
    every day; rows without an establishment number are left out.
    """
    states = _by_establishment(staging).agg(
        _latest_row(columns, since).alias("before"), _latest_row(columns, until).alias("after")).filter("after IS NOT NULL")
    values = F.array(*[
        F.struct(F.lit(c).alias("name"), F.col("before")[c].alias("old"), F.col("after")[c].alias("new")) for c in columns])
    known = F.col("before").isNotNull()
    differing = F.filter(values, lambda v: known & ~v["old"].eqNullSafe(v["new"]))
    return (
        states.select("root", "number", known.alias("known"), differing.alias("changed"))
        .filter(~F.col("known") | (F.size("changed") > 0))
        .select(F.col("root").alias("cnpj_basico"), F.col("number").alias("cnpj_ordem"),
                F.when(F.col("known"), "changed").otherwise("new").alias("change"),
                F.col("changed.name").alias("changed_columns"), F.col("changed.old").alias("old_values"),
                F.col("changed.new").alias("new_values"))
    )
