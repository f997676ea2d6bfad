"""How much each part of the blended name score should count, learned from companies that are known."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions import similarity as S
from matchbook.functions import text as T
from matchbook.operators.golden import assign_surrogate_ids
from matchbook.operators.layout import compute_once, score_sets, spread
from matchbook.operators.search import sound, spelling

PARTS = ["trgm", "lev", "sound"]

#: Names that one task scores: far fewer than their bytes suggest, as scoring is slow.
NAMES_PER_TASK = 20_000


def with_next_company(companies: DataFrame) -> DataFrame:
    """``(cnpj_basico, own, other)``: each legal name and the next one in sorted order, the first after the last."""
    placed = assign_surrogate_ids(companies.select("cnpj_basico", "razao_social"), order_by=["razao_social", "cnpj_basico"], id_col="place")
    last = placed.agg(F.max("place")).first()[0]
    before = F.when(F.col("place") == 1, F.lit(last)).otherwise(F.col("place") - 1)
    others = placed.select(before.alias("place"), F.col("razao_social").alias("other"))
    return placed.join(others, "place").select("cnpj_basico", F.col("razao_social").alias("own"), "other")


def usable_names(staging: DataFrame, col: str = "nome_fantasia") -> DataFrame:
    """``(cnpj_basico, name, rows)`` of trade names that pass the quality gate."""
    return staging.filter(T.passes_gate(col)).groupBy("cnpj_basico", F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("rows"))


def scored_examples(names: DataFrame, companies: DataFrame) -> DataFrame:
    """``(trgm, lev, sound, label, rows)``: names against their own company (1) and against the next one (0).

    ``names`` come from ``usable_names`` and ``companies`` from
    ``with_next_company``.  Examples with equal scores are added up.
    """
    pair = F.inline(F.array(F.struct(F.col("own").alias("target"), F.lit(1.0).alias("label")),
                            F.struct(F.col("other").alias("target"), F.lit(0.0).alias("label"))))
    known = spread(names.join(companies, "cnpj_basico"), ["cnpj_basico", "name"], NAMES_PER_TASK)
    coded = compute_once(known, _n=S.trigrams("name"), _code=S.soundex_code("name"))
    pairs = coded.select("name", "rows", "_n", "_code", pair)
    sets = compute_once(pairs, _t=S.trigrams("target"), _target_code=S.soundex_code("target"))
    scored = score_sets(sets, "_n", "_t").select(
        F.col("score").cast("double").alias("trgm"), spelling(F.col("name"), F.col("target")).alias("lev"),
        sound(F.col("_code"), F.col("_target_code")).alias("sound"), "label", "rows")
    return scored.groupBy(*PARTS, "label").agg(F.sum("rows").alias("rows"))


def learn_weights(examples: DataFrame, penalty: float = 0.001) -> DataFrame:
    """``(term, weight)`` of the logistic regression that tells right matches from wrong ones.

    It minimises the mean log loss plus ``penalty`` times the sum of the
    squared weights, the intercept excepted.  Without examples there are no rows.
    """
    spark = examples.sparkSession
    if examples.isEmpty():
        return spark.createDataFrame([], "term string, weight double")
    features = VectorAssembler(inputCols=PARTS, outputCol="features").transform(examples)
    # Spark's penalty is half of regParam times the squares.
    model = LogisticRegression(weightCol="rows", regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=500).fit(features)
    learned = zip(["intercept", *PARTS], [model.intercept, *model.coefficients])
    return spark.createDataFrame([(term, float(weight)) for term, weight in learned], "term string, weight double")
