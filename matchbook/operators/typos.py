"""Correct typing errors in names by the words that the same table uses often.

A word with one error and the right word become equal when a letter is taken
out of each, or of one of them.  So words are indexed under every form with one
letter left out, and an equi-join on these forms finds all neighbours within
one edit, swapped letters included, without comparing all words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.sources.tables import ensure_checkpoint_dir

#: Letters a word needs to be corrected or to correct, and how much more frequent the right word is.
LEAST_LETTERS, RATIO = 4, 20
_WORDS = r"\p{L}+"
_PARTS = r"\p{L}+|[^\p{L}]+"


def word_frequencies(names: DataFrame) -> DataFrame:
    """``(word, rows)``: upper-case words of distinct names, with the number of rows whose name holds them."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("name", F.lit(_WORDS), 0), F.upper))
    return names.select(F.explode(words).alias("word"), "rows").groupBy("word").agg(F.sum("rows").alias("rows"))


def shortened_forms(words: DataFrame) -> DataFrame:
    """Each word under itself (``place`` 0) and under its forms without the letter at ``place``."""
    places = F.explode(F.sequence(F.lit(0), F.length("word")))
    placed = words.select("word", "rows", places.alias("place"))
    before, after = F.substr("word", F.lit(1), F.col("place") - 1), F.substr("word", F.col("place") + 1)
    whole = F.col("place") == 0
    return placed.select(
        "word", "rows", "place", F.when(whole, F.col("word")).otherwise(F.concat(before, after)).alias("form"),
        F.when(~whole, F.substr("word", F.col("place"), F.lit(1))).alias("letter"))


def find_corrections(frequencies: DataFrame, ratio: int = RATIO, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``(word, correction, word_rows, correction_rows)`` for every word that is taken for an error.

    The correction is the most frequent word one edit away (a letter inserted,
    deleted or replaced, or two neighbours swapped) that is at least ``ratio``
    times as frequent; of equally frequent ones the first in binary order.
    """
    long_enough = frequencies.filter(F.length("word") >= least_letters)
    right = long_enough.filter(F.col("rows") >= ratio)
    # Words longer than any that could correct them have no neighbours, so pasted text is never cut into forms.
    longest, most = right.agg(F.max(F.length("word")), F.max("rows")).first()
    wrong = long_enough.filter((F.length("word") <= (longest or 0) + 1) & (F.col("rows") * ratio <= (most or 0)))
    w = shortened_forms(wrong).toDF("word", "word_rows", "place_w", "form", "letter_w")
    v = shortened_forms(right).toDF("correction", "correction_rows", "place_v", "form", "letter_v")
    place_w, place_v = F.col("place_w"), F.col("place_v")
    inserted_or_deleted = (place_w == 0) != (place_v == 0)
    replaced = (place_w == place_v) & (place_w > 0)
    swapped = (place_w > 0) & (place_v > 0) & (F.abs(place_w - place_v) == 1) & (F.col("letter_w") == F.col("letter_v"))
    near = w.join(v, "form").filter(
        (F.col("word") != F.col("correction")) & (F.col("correction_rows") >= F.col("word_rows") * ratio)
        & (inserted_or_deleted | replaced | swapped))
    best = F.min(F.struct((-F.col("correction_rows")).alias("order"), "correction")).alias("best")
    return near.groupBy("word", "word_rows").agg(best).select(
        "word", F.col("best.correction").alias("correction"), "word_rows", (-F.col("best.order")).alias("correction_rows"))


def correct_names(df: DataFrame, corrections: DataFrame, col: str = "nome_fantasia", out: str = "nome_corrigido") -> DataFrame:
    """``df`` with ``out``: the name with every wrong word replaced and all else unchanged; NULL stays NULL.

    Only distinct names that hold a wrong word are rebuilt, each once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = df.select(F.col(col).alias("name")).filter(F.col("name").isNotNull()).distinct()
    held = names.select("name", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("name", F.lit(_WORDS), 0), F.upper))).alias("word"))
    wrong = held.join(corrections.select("word", "correction"), "word").groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "correction"))).alias("right"))
    parts = F.transform(F.regexp_extract_all("name", F.lit(_PARTS), 0), lambda p: F.coalesce(
        F.try_element_at("right", F.upper(p)), p))
    rebuilt = wrong.select("name", F.array_join(parts, "").alias("rebuilt")).checkpoint()
    return df.join(rebuilt, F.col(col) == F.col("name"), "left").select(
        *df.columns, F.coalesce("rebuilt", F.col(col)).alias(out))
