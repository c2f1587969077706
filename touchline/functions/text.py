"""Text folding for name matching, kept inside the JVM.

Accents are removed the way Unicode canonical decomposition does it: a
precomposed letter becomes its base letter, and stray combining marks are
dropped. Korean syllables become their letters. The character table is generated from Python's Unicode database at
import time (a rule, not a hand-written list) and applied with ``translate``,
so folding runs as built-in expressions rather than a Python UDF.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings mapping each precomposed BMP character to its base character."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def korean_letters(c: Column) -> Column:
    """Korean syllables as their two or three letters; syllables are numbered by first letter, vowel and last letter."""
    first, vowel, last = ("".join(map(chr, range(start, start + n))) for start, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))

    def letters(ch: Column) -> Column:
        number = F.ascii(ch) - 0xAC00
        at = lambda table, place: F.substring(F.lit(table), place.cast("int"), F.lit(1))
        final = F.when(number % 28 > 0, at(last, number % 28)).otherwise("")
        return F.when(number.between(0, 11171), F.concat(at(first, F.floor(number / 588) + 1), at(vowel, F.floor(number % 588 / 28) + 1), final)).otherwise(ch)

    return F.when(c.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(c, ""), letters), "")).otherwise(c)


def strip_accents(c: Column) -> Column:
    src, dst = accent_table()
    return F.regexp_replace(korean_letters(F.translate(c, src, dst)), r"\p{M}", "")


def fold_name(c: Column) -> Column:
    """Lower case, accents removed, runs of white space collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(strip_accents(F.lower(c)), r"(?U)\s+", " "))


def fold_name_py(s: str) -> str:
    """The same folding in plain Python (the definition the column expression follows)."""
    d = unicodedata.normalize("NFD", s.lower())
    d = "".join(c for c in d if not unicodedata.combining(c))
    return " ".join(d.split())
