"""Column expressions for cleaning company names and postal codes.

Every function here takes and returns a ``Column`` built from Spark built-ins,
so it runs inside whole-stage code generation and composes with ``select``,
``filter`` and ``withColumn``.  The regular expressions are written in Java
syntax; ``\\z`` is used instead of ``$`` so that a final line break is never
mistaken for the end of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A digit run at the very end of the text (a pasted personal or company id).
TRAILING_DIGITS = r"[0-9]+\z"

# White space as used by the legal-form rules: space, tab, LF, CR, FF, VT.
# A no-break space is deliberately not included.
_WS = r"[ \t\n\r\f\x0B]"

# Legal-form words that start the cut in ``cut_at_legal_suffix``: EIRELI, EPP,
# LIMITADA, LTDA, ME, MEI, SA / S.A (optional final dot), SC / S.C, S/A, S/S,
# and SOCIEDADE ANONIMA.  The word must end: the next character is not a
# Unicode letter, digit or underscore.
LEGAL_SUFFIX_CUT = (
    r"(?is)" + _WS + r"+(?:EIRELI|EPP|LIMITADA|LTDA|MEI?|S\.?[AC]\.?|S/[AS]|SOCIEDADE"
    + _WS + r"+ANONIMA)(?<=[\p{L}\p{Nd}_])(?![\p{L}\p{Nd}_]).*\z"
)

# One legal-form suffix that ends the name, with its leading white space and
# an optional final dot: EIRELI, EPP, LIMITADA, LTDA, ME, S.A., S/A.
LEGAL_SUFFIX_FINAL = r"(?i)" + _WS + r"+(?:EIRELI|EPP|LIMITADA|LTDA|ME|S\.A\.|S/A)\.?\z"

# Standard-name deletions, applied to the upper-cased name: a space followed
# by LTDA, S.A, S/A, EPP, ME or "- ME" (also inside a longer word), and every
# dot, comma, hyphen and ASCII digit.
STANDARD_DELETIONS = r"[ ](?:LTDA|S[./]A|EPP|(?:- )?ME)|[-.,0-9]"

# The same deletions, but a suffix is removed only as a whole word.
STANDARD_DELETIONS_WHOLE_WORD = r"[ ](?:LTDA|S[./]A|EPP|(?:- )?ME)(?![\p{L}\p{Nd}_])|[-.,0-9]"

# Characters removed from names and from postal codes.
NAME_PUNCTUATION = ".-/"
POSTAL_MASK = ".- "

# The quick filter of the punctuation review: a character from '.' to '/'
# (so '.' or '/'); a name whose only punctuation is '-' is not selected.
PUNCTUATION_FILTER = r"[.-/]"

GATE_REASON = "Rejeitado por qualidade"
SAME_RESULT_LABEL = "Mesmo Resultado (Mas código mais limpo)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_trailing_digits(c: str | Column) -> Column:
    return col_of(c).rlike(TRAILING_DIGITS)


def strip_trailing_digits(c: str | Column) -> Column:
    """Remove the final run of ASCII digits, then trim spaces on both sides."""
    return F.trim(F.regexp_replace(col_of(c), TRAILING_DIGITS, ""))


def delete_chars(c: str | Column, chars: str) -> Column:
    return F.translate(col_of(c), chars, "")


def delete_chars_one_by_one(c: str | Column, chars: str) -> Column:
    out = col_of(c)
    for ch in chars:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def has_legal_suffix(c: str | Column) -> Column:
    return col_of(c).rlike(LEGAL_SUFFIX_CUT)


def cut_at_legal_suffix(c: str | Column) -> Column:
    """The name before its first legal-form word, spaces trimmed."""
    return F.trim(F.regexp_replace(col_of(c), LEGAL_SUFFIX_CUT, ""))


def strip_final_legal_suffix(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), LEGAL_SUFFIX_FINAL, "")


def standardize(c: str | Column, whole_word: bool = False) -> Column:
    """The standard name used for matching.

    Upper case by Unicode rules, legal suffixes, punctuation and digits
    deleted, outer spaces trimmed.  Accents and inner double spaces stay.
    """
    pattern = STANDARD_DELETIONS_WHOLE_WORD if whole_word else STANDARD_DELETIONS
    return F.trim(F.regexp_replace(F.upper(col_of(c)), pattern, ""))


def passes_gate(c: str | Column, min_len: int = 3) -> Column:
    """True when the name is usable; never NULL, so the complement is exact.

    Present, not blank after trimming spaces, holding an ASCII letter and at
    least ``min_len`` characters long after trimming spaces.
    """
    name = col_of(c)
    trimmed = F.trim(name)
    ok = (
        name.isNotNull()
        & (trimmed != F.lit(""))
        & name.rlike("[a-zA-Z]")
        & (F.length(trimmed) >= F.lit(min_len))
    )
    return F.coalesce(ok, F.lit(False))


def normalized_state(c: str | Column) -> Column:
    """State code trimmed of spaces and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col_of(c)))


# Python's notion of white space, which the corruption rules strip from both
# ends of a name: ASCII controls 9-13 and 28-31, space, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_ANY_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_outer_whitespace(c: str | Column) -> Column:
    """Remove outer white space of any kind (tabs, no-break spaces, ...)."""
    return F.regexp_replace(col_of(c), "^" + _ANY_WS + "+|" + _ANY_WS + r"+\z", "")
