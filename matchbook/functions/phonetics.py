"""Phonetic codes for blocking and grouping names.

Two published encoders, written from their descriptions:

* Double Metaphone (Philips 2000): a primary and an alternate code, each cut
  to 4 characters.  The alternate equals the primary when the name has only
  one reading.
* Metaphone (Philips 1990): one code, cut to a requested length.

Both encode the whole text as one string and ignore case.  Only the ASCII
letters A-Z carry sound: the text is viewed byte by byte in UTF-8, so an
accented letter or a cedilla is one or two silent characters, exactly as a
byte-oriented encoder in a UTF-8 database sees it.  Text with nothing to
encode gives ''.

The per-row encoders are plain Python; ``double_metaphone_keys`` and
``metaphone_code`` wrap them in Arrow-batched pandas UDFs.  Callers should
encode distinct names where they can, so each spelling is encoded once.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchbook.shipping import ship_package

_VOWELS = frozenset("AEIOUY")
_PAD = "     "


def _byte_view(text: str) -> str:
    """UTF-8 bytes as characters, with only ASCII letters upper-cased."""
    return text.encode("utf-8", "surrogatepass").upper().decode("latin-1")


class _Keys:
    """Accumulates the primary and alternate codes."""

    __slots__ = ("primary", "alternate")

    def __init__(self) -> None:
        self.primary = ""
        self.alternate = ""

    def add(self, main: str, alt: str | None = None) -> None:
        self.primary += main
        self.alternate += main if alt is None else alt

    def full(self) -> bool:
        return len(self.primary) >= 4 and len(self.alternate) >= 4


class _Word:
    """The padded upper-case text with the look-up helpers the rules use."""

    __slots__ = ("s", "length", "last", "slavo_germanic")

    def __init__(self, text: str) -> None:
        self.length = len(text)
        self.last = self.length - 1
        self.s = text + _PAD
        self.slavo_germanic = (
            "W" in text or "K" in text or "CZ" in text or "WITZ" in text
        )

    def at(self, pos: int) -> str:
        if 0 <= pos < len(self.s):
            return self.s[pos]
        return ""

    def has(self, pos: int, *subs: str) -> bool:
        """True when one of ``subs`` starts at ``pos``."""
        return pos >= 0 and self.s.startswith(subs, pos)

    def vowel(self, pos: int) -> bool:
        return self.at(pos) in _VOWELS


def _c(w: _Word, i: int, k: _Keys) -> int:
    # Germanic "ACH" as in BACHER, MACHER.
    if (
        i > 1
        and not w.vowel(i - 2)
        and w.has(i - 1, "ACH")
        and w.at(i + 2) != "I"
        and (w.at(i + 2) != "E" or w.has(i - 2, "BACHER", "MACHER"))
    ):
        k.add("K")
        return i + 2
    if i == 0 and w.has(i, "CAESAR"):
        k.add("S")
        return i + 2
    if w.has(i, "CHIA"):
        k.add("K")
        return i + 2
    if w.has(i, "CH"):
        if i > 0 and w.has(i, "CHAE"):
            k.add("K", "X")
            return i + 2
        if (
            i == 0
            and (w.has(i + 1, "HARAC", "HARIS") or w.has(i + 1, "HOR", "HYM", "HIA", "HEM"))
            and not w.has(0, "CHORE")
        ):
            k.add("K")
            return i + 2
        if (
            w.has(0, "VAN ", "VON ", "SCH")
            or w.has(i - 2, "ORCHES", "ARCHIT", "ORCHID")
            or w.has(i + 2, "T", "S")
            or (
                (w.has(i - 1, "A", "O", "U", "E") or i == 0)
                and w.has(i + 2, "L", "R", "N", "M", "B", "H", "F", "V", "W", " ")
            )
        ):
            k.add("K")
        elif i > 0:
            if w.has(0, "MC"):
                k.add("K")
            else:
                k.add("X", "K")
        else:
            k.add("X")
        return i + 2
    if w.has(i, "CZ") and not w.has(i - 2, "WICZ"):
        k.add("S", "X")
        return i + 2
    if w.has(i + 1, "CIA"):
        k.add("X")
        return i + 3
    if w.has(i, "CC") and not (i == 1 and w.at(0) == "M"):
        if w.has(i + 2, "I", "E", "H") and not w.has(i + 2, "HU"):
            if (i == 1 and w.at(i - 1) == "A") or w.has(i - 1, "UCCEE", "UCCES"):
                k.add("KS")
            else:
                k.add("X")
            return i + 3
        k.add("K")
        return i + 2
    if w.has(i, "CK", "CG", "CQ"):
        k.add("K")
        return i + 2
    if w.has(i, "CI", "CE", "CY"):
        if w.has(i, "CIO", "CIE", "CIA"):
            k.add("S", "X")
        else:
            k.add("S")
        return i + 2
    k.add("K")
    if w.has(i + 1, " C", " Q", " G"):
        return i + 3
    if w.has(i + 1, "C", "K", "Q") and not w.has(i + 1, "CE", "CI"):
        return i + 2
    return i + 1


def _d(w: _Word, i: int, k: _Keys) -> int:
    if w.has(i, "DG"):
        if w.has(i + 2, "I", "E", "Y"):
            k.add("J")
            return i + 3
        k.add("TK")
        return i + 2
    k.add("T")
    if w.has(i, "DT", "DD"):
        return i + 2
    return i + 1


def _g(w: _Word, i: int, k: _Keys) -> int:
    if w.at(i + 1) == "H":
        if i > 0 and not w.vowel(i - 1):
            k.add("K")
            return i + 2
        if i == 0:
            k.add("J" if w.at(i + 2) == "I" else "K")
            return i + 2
        if (
            (i > 1 and w.has(i - 2, "B", "H", "D"))
            or (i > 2 and w.has(i - 3, "B", "H", "D"))
            or (i > 3 and w.has(i - 4, "B", "H"))
        ):
            return i + 2
        if i > 2 and w.at(i - 1) == "U" and w.has(i - 3, "C", "G", "L", "R", "T"):
            k.add("F")
        elif i > 0 and w.at(i - 1) != "I":
            k.add("K")
        return i + 2
    if w.at(i + 1) == "N":
        if i == 1 and w.vowel(0) and not w.slavo_germanic:
            k.add("KN", "N")
        elif not w.has(i + 2, "EY") and w.at(i + 1) != "Y" and not w.slavo_germanic:
            k.add("N", "KN")
        else:
            k.add("KN")
        return i + 2
    if w.has(i + 1, "LI") and not w.slavo_germanic:
        k.add("KL", "L")
        return i + 2
    if i == 0 and (
        w.at(i + 1) == "Y"
        or w.has(i + 1, "ES", "EP", "EB", "EL", "EY", "IB", "IL", "IN", "IE", "EI", "ER")
    ):
        k.add("K", "J")
        return i + 2
    if (
        (w.has(i + 1, "ER") or w.at(i + 1) == "Y")
        and not w.has(0, "DANGER", "RANGER", "MANGER")
        and not w.has(i - 1, "E", "I")
        and not w.has(i - 1, "RGY", "OGY")
    ):
        k.add("K", "J")
        return i + 2
    if w.has(i + 1, "E", "I", "Y") or w.has(i - 1, "AGGI", "OGGI"):
        if w.has(0, "VAN ", "VON ", "SCH") or w.has(i + 1, "ET"):
            k.add("K")
        elif w.has(i + 1, "IER "):
            k.add("J")
        else:
            k.add("J", "K")
        return i + 2
    k.add("K")
    return i + 2 if w.at(i + 1) == "G" else i + 1


def _h(w: _Word, i: int, k: _Keys) -> int:
    if (i == 0 or w.vowel(i - 1)) and w.vowel(i + 1):
        k.add("H")
        return i + 2
    return i + 1


def _j(w: _Word, i: int, k: _Keys) -> int:
    if w.has(i, "JOSE") or w.has(0, "SAN "):
        if (i == 0 and w.at(i + 4) == " ") or w.has(0, "SAN "):
            k.add("H")
        else:
            k.add("J", "H")
        return i + 1
    if i == 0 and not w.has(i, "JOSE"):
        k.add("J", "A")
    elif w.vowel(i - 1) and not w.slavo_germanic and w.at(i + 1) in ("A", "O"):
        k.add("J", "H")
    elif i == w.last:
        k.add("J", "")
    elif not w.has(i + 1, "L", "T", "K", "S", "N", "M", "B", "Z") and not w.has(
        i - 1, "S", "K", "L"
    ):
        k.add("J")
    return i + 2 if w.at(i + 1) == "J" else i + 1


def _l(w: _Word, i: int, k: _Keys) -> int:
    if w.at(i + 1) == "L":
        if (i == w.length - 3 and w.has(i - 1, "ILLO", "ILLA", "ALLE")) or (
            (w.has(w.last - 1, "AS", "OS") or w.has(w.last, "A", "O")) and w.has(i - 1, "ALLE")
        ):
            k.add("L", "")
            return i + 2
        k.add("L")
        return i + 2
    k.add("L")
    return i + 1


def _m(w: _Word, i: int, k: _Keys) -> int:
    k.add("M")
    if (w.has(i - 1, "UMB") and (i + 1 == w.last or w.has(i + 2, "ER"))) or w.at(i + 1) == "M":
        return i + 2
    return i + 1


def _p(w: _Word, i: int, k: _Keys) -> int:
    if w.at(i + 1) == "H":
        k.add("F")
        return i + 2
    k.add("P")
    return i + 2 if w.has(i + 1, "P", "B") else i + 1


def _r(w: _Word, i: int, k: _Keys) -> int:
    if (
        i == w.last
        and not w.slavo_germanic
        and w.has(i - 2, "IE")
        and not w.has(i - 4, "ME", "MA")
    ):
        k.add("", "R")
    else:
        k.add("R")
    return i + 2 if w.at(i + 1) == "R" else i + 1


def _s(w: _Word, i: int, k: _Keys) -> int:
    if w.has(i - 1, "ISL", "YSL"):
        return i + 1
    if i == 0 and w.has(i, "SUGAR"):
        k.add("X", "S")
        return i + 1
    if w.has(i, "SH"):
        if w.has(i + 1, "HEIM", "HOEK", "HOLM", "HOLZ"):
            k.add("S")
        else:
            k.add("X")
        return i + 2
    if w.has(i, "SIO", "SIA") or w.has(i, "SIAN"):
        if w.slavo_germanic:
            k.add("S")
        else:
            k.add("S", "X")
        return i + 3
    if (i == 0 and w.has(i + 1, "M", "N", "L", "W")) or w.has(i + 1, "Z"):
        k.add("S", "X")
        return i + 2 if w.has(i + 1, "Z") else i + 1
    if w.has(i, "SC"):
        if w.at(i + 2) == "H":
            if w.has(i + 3, "OO", "ER", "EN", "UY", "ED", "EM"):
                if w.has(i + 3, "ER", "EN"):
                    k.add("X", "SK")
                else:
                    k.add("SK")
                return i + 3
            if i == 0 and not w.vowel(3) and w.at(3) != "W":
                k.add("X", "S")
            else:
                k.add("X")
            return i + 3
        if w.has(i + 2, "I", "E", "Y"):
            k.add("S")
            return i + 3
        k.add("SK")
        return i + 3
    if i == w.last and w.has(i - 2, "AI", "OI"):
        k.add("", "S")
    else:
        k.add("S")
    return i + 2 if w.has(i + 1, "S", "Z") else i + 1


def _t(w: _Word, i: int, k: _Keys) -> int:
    if w.has(i, "TION"):
        k.add("X")
        return i + 3
    if w.has(i, "TIA", "TCH"):
        k.add("X")
        return i + 3
    if w.has(i, "TH") or w.has(i, "TTH"):
        if w.has(i + 2, "OM", "AM") or w.has(0, "VAN ", "VON ", "SCH"):
            k.add("T")
        else:
            k.add("0", "T")
        return i + 2
    k.add("T")
    return i + 2 if w.has(i + 1, "T", "D") else i + 1


def _w(w: _Word, i: int, k: _Keys) -> int:
    if w.has(i, "WR"):
        k.add("R")
        return i + 2
    if i == 0 and (w.vowel(i + 1) or w.has(i, "WH")):
        if w.vowel(i + 1):
            k.add("A", "F")
        else:
            k.add("A")
    if (
        (i == w.last and w.vowel(i - 1))
        or w.has(i - 1, "EWSKI", "EWSKY", "OWSKI", "OWSKY")
        or w.has(0, "SCH")
    ):
        k.add("", "F")
        return i + 1
    if w.has(i, "WICZ", "WITZ"):
        k.add("TS", "FX")
        return i + 4
    return i + 1


def _x(w: _Word, i: int, k: _Keys) -> int:
    if not (i == w.last and (w.has(i - 3, "IAU", "EAU") or w.has(i - 2, "AU", "OU"))):
        k.add("KS")
    return i + 2 if w.has(i + 1, "C", "X") else i + 1


def _z(w: _Word, i: int, k: _Keys) -> int:
    if w.at(i + 1) == "H":
        k.add("J")
        return i + 2
    if w.has(i + 1, "ZO", "ZI", "ZA") or (w.slavo_germanic and i > 0 and w.at(i - 1) != "T"):
        k.add("S", "TS")
    else:
        k.add("S")
    return i + 2 if w.at(i + 1) == "Z" else i + 1


def _simple(code: str):
    def rule(w: _Word, i: int, k: _Keys) -> int:
        k.add(code)
        return i + 2 if w.at(i + 1) == w.at(i) else i + 1

    return rule


def _vowel(w: _Word, i: int, k: _Keys) -> int:
    if i == 0:
        k.add("A")
    return i + 1


_RULES = {
    "A": _vowel, "E": _vowel, "I": _vowel, "O": _vowel, "U": _vowel, "Y": _vowel,
    "B": _simple("P"), "C": _c, "D": _d, "F": _simple("F"), "G": _g, "H": _h,
    "J": _j, "K": _simple("K"), "L": _l, "M": _m, "N": _simple("N"), "P": _p,
    "Q": _simple("K"), "R": _r, "S": _s, "T": _t, "V": _simple("F"), "W": _w,
    "X": _x, "Z": _z,
}


@lru_cache(maxsize=65536)
def double_metaphone(text: str) -> tuple[str, str]:
    """Primary and alternate Double Metaphone codes, each at most 4 long."""
    w = _Word(_byte_view(text))
    k = _Keys()
    i = 0
    if w.has(0, "GN", "KN", "PN", "WR", "PS"):
        i = 1
    if w.at(0) == "X":
        k.add("S")
        i = 1
    while i < w.length and not k.full():
        rule = _RULES.get(w.s[i])
        i = rule(w, i, k) if rule else i + 1
    return k.primary[:4], k.alternate[:4]


# Metaphone (Philips 1990).
def _is_vowel(ch: str) -> bool:
    return ch != "" and ch in "AEIOU"


def _is_alpha(ch: str) -> bool:
    return ch != "" and "A" <= ch <= "Z"


@lru_cache(maxsize=65536)
def metaphone(text: str, max_len: int = 6) -> str:
    """The Metaphone code of the whole text, at most ``max_len`` long."""
    s = _byte_view(text)
    n = len(s)

    def at(j: int) -> str:
        return s[j] if 0 <= j < n else ""

    out: list[str] = []
    i = 0
    while i < n and not _is_alpha(s[i]):
        i += 1
    if i >= n:
        return ""
    first, nxt = at(i), at(i + 1)
    if first == "A" and nxt == "E":
        out.append("E")
        i += 2
    elif first in "GKP" and nxt == "N":
        out.append("N")
        i += 2
    elif first == "W" and nxt == "R":
        out.append("R")
        i += 2
    elif first == "W" and nxt == "H":
        out.append("W")
        i += 2
    elif first == "X":
        out.append("S")
        i += 1
    elif _is_vowel(first):
        out.append(first)
        i += 1

    while i < n and len(out) < max_len:
        ch = s[i]
        if not _is_alpha(ch):
            i += 1
            continue
        prev, nxt, after = at(i - 1), at(i + 1), at(i + 2)
        if ch == prev and ch != "C":
            i += 1
            continue
        step = 1
        if ch in "AEIOU":
            pass
        elif ch == "B":
            if not (prev == "M" and not _is_alpha(nxt)):
                out.append("B")
        elif ch == "C":
            if nxt == "I" and after == "A":
                out.append("X")
            elif nxt == "H":
                out.append("K" if prev == "S" else "X")
                step = 2
            elif nxt in ("I", "E", "Y"):
                if prev != "S":
                    out.append("S")
            else:
                out.append("K")
        elif ch == "D":
            if nxt == "G" and after in ("E", "I", "Y"):
                out.append("J")
                step = 2
            else:
                out.append("T")
        elif ch == "G":
            if nxt == "H" and _is_alpha(after) and not _is_vowel(after):
                pass
            elif nxt == "N" and (not _is_alpha(after) or (after == "E" and at(i + 3) == "D" and not _is_alpha(at(i + 4)))):
                pass
            elif nxt in ("I", "E", "Y") and prev != "G":
                out.append("J")
            else:
                out.append("K")
        elif ch == "H":
            if _is_vowel(nxt) and prev not in ("C", "G", "P", "S", "T"):
                out.append("H")
        elif ch == "K":
            if prev != "C":
                out.append("K")
        elif ch == "P":
            if nxt == "H":
                out.append("F")
                step = 2
            else:
                out.append("P")
        elif ch == "Q":
            out.append("K")
        elif ch == "S":
            if nxt == "H":
                out.append("X")
                step = 2
            elif nxt == "I" and after in ("O", "A"):
                out.append("X")
            else:
                out.append("S")
        elif ch == "T":
            if nxt == "I" and after in ("O", "A"):
                out.append("X")
            elif nxt == "H":
                out.append("0")
                step = 2
            elif not (nxt == "C" and after == "H"):
                out.append("T")
        elif ch == "V":
            out.append("F")
        elif ch == "W":
            if _is_vowel(nxt):
                out.append("W")
        elif ch == "X":
            out.append("K")
            out.append("S")
        elif ch == "Y":
            if _is_vowel(nxt):
                out.append("Y")
        elif ch == "Z":
            out.append("S")
        else:
            out.append(ch)
        i += step
    return "".join(out)[:max_len]


_KEYS_TYPE = StructType(
    [StructField("primary", StringType()), StructField("alternate", StringType())]
)


@F.pandas_udf(_KEYS_TYPE)
def _dm_udf(names: pd.Series) -> pd.DataFrame:
    prim: list[str | None] = []
    alt: list[str | None] = []
    for name in names:
        if name is None:
            prim.append(None)
            alt.append(None)
        else:
            p, a = double_metaphone(name)
            prim.append(p)
            alt.append(a)
    return pd.DataFrame({"primary": prim, "alternate": alt})


def double_metaphone_keys(c: str | Column) -> Column:
    """Struct ``<primary, alternate>`` of Double Metaphone codes; NULL stays NULL."""
    ship_package()
    return _dm_udf(F.col(c) if isinstance(c, str) else c)


def metaphone_code(c: str | Column, max_len: int = 6) -> Column:
    """Metaphone code of a column, at most ``max_len`` characters."""
    ship_package()

    @F.pandas_udf(StringType())
    def _mp(names: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else metaphone(v, max_len) for v in names], dtype=object)

    return _mp(F.col(c) if isinstance(c, str) else c)
