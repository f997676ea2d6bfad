"""Column expressions that score how alike two names are.

* Trigram similarity: lower-case the text, split it into runs of Unicode
  letters and digits, pad each run with two spaces before and one after, and
  take the *set* of 3-character windows.  The score is
  ``shared / (size_a + size_b - shared)`` as a 32-bit float, 0 when either set
  is empty and NULL when either input is NULL.  Thresholds compare the float
  widened to double, so 3/10 passes ``> 0.3``.
* Edit distance: Levenshtein with unit costs over characters, case-sensitive.
* Soundex with the conventions of the relational world: leading characters
  that are not ASCII letters are skipped, H and W act like vowels, and text
  without an ASCII letter codes as ''.  The grade of two codes is the number
  of the four positions where they agree; an empty code grades 0.

All of these are built-in expressions, evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchbook.functions.text import col_of

# A window starting at each position: any character, a word character and any
# character, or two spaces and a word character (the start of a word).  The
# more frequent form is tried first.
_TRIGRAM_WINDOW = "(?=(.[^ ].|  [^ ]))"
_NON_WORD_RUN = r"[^\p{L}\p{Nd}]+"
_WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def trigrams(c: str | Column) -> Column:
    """The distinct trigrams of a text as ``array<string>``; NULL for NULL."""
    padded = F.concat(
        F.lit("  "), F.regexp_replace(F.lower(col_of(c)), _NON_WORD_RUN, "  "), F.lit(" ")
    )
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(_TRIGRAM_WINDOW), 1))


def has_trigrams(c: str | Column) -> Column:
    """True when a text holds a letter or digit, so that its trigram set is not empty."""
    return F.lower(col_of(c)).rlike(_WORD_CHARACTER)


def trigram_score_from_counts(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Similarity as a 32-bit float from the shared count and both set sizes."""
    union = size_a + size_b - shared
    return (
        F.when((size_a == 0) | (size_b == 0), F.lit(0.0))
        .otherwise(shared.cast("double") / union.cast("double"))
        .cast("float")
    )


def shared_trigrams(ta: Column, tb: Column) -> Column:
    """How many trigrams two sets have in common."""
    return F.size(F.array_intersect(ta, tb))


def trigram_similarity_arrays(ta: Column, tb: Column) -> Column:
    return trigram_score_from_counts(shared_trigrams(ta, tb), F.size(ta), F.size(tb))


def trigram_similarity(a: str | Column, b: str | Column) -> Column:
    return trigram_similarity_arrays(trigrams(a), trigrams(b))


def edit_distance(a: str | Column, b: str | Column, max_distance: int | None = None) -> Column:
    """Levenshtein distance; with ``max_distance``, -1 when it is exceeded."""
    if max_distance is None:
        return F.levenshtein(col_of(a), col_of(b))
    return F.levenshtein(col_of(a), col_of(b), max_distance)


def soundex_code(c: str | Column) -> Column:
    """Soundex with leading non-letters skipped and H, W treated as vowels."""
    letters_first = F.regexp_replace(col_of(c), "^[^A-Za-z]+", "")
    hw_as_vowel = F.regexp_replace(letters_first, "(?<!^)[HWhw]", "A")
    return F.soundex(hw_as_vowel)


def soundex_grade(code_a: Column, code_b: Column) -> Column:
    """Positions (0 to 4) where two Soundex codes agree; '' grades 0."""
    agree = sum(
        (F.substring(code_a, i, 1) == F.substring(code_b, i, 1)).cast("int") for i in range(1, 5)
    )
    return F.when((code_a == "") | (code_b == ""), F.lit(0)).otherwise(agree)


def passes(score: Column, threshold: float, strict: bool) -> Column:
    """Compare a float score with a threshold after widening it to double."""
    widened = score.cast("float").cast("double")
    return widened > F.lit(threshold) if strict else widened >= F.lit(threshold)


def round_float_score(score: Column, places: int = 2) -> Column:
    """Round a 32-bit score as its 6-digit decimal form, half away from zero."""
    return F.round(score.cast("float").cast("decimal(7,6)"), places).cast("double")


def round_double(value: Column, places: int) -> Column:
    """Round a double through its 15-digit decimal form, half away from zero."""
    return F.round(value.cast("decimal(20,15)"), places).cast("double")
