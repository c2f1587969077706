"""Column-expression builders.

Every builder returns a ``Column`` made only of Spark built-ins, so the
expressions stay inside whole-stage code generation and never cross into
Python workers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats accepted in raw results, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Text that counts as an integer score or minute: optional sign, outer spaces.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Outcome codes from one side's point of view.
WIN, DRAW, LOSS = "W", "D", "L"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Leading and trailing ASCII spaces removed (other white space is kept)."""
    return F.trim(col(c))


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First format that parses to a real calendar date wins; otherwise NULL."""
    return F.coalesce(*[F.try_to_date(col(c), fmt) for fmt in formats])


def lenient_int(c: str | Column) -> Column:
    """Integer text (optional sign, outer spaces) as INT; anything else NULL."""
    return col(c).try_cast("int")


def strict_int(c: str | Column, what: str) -> Column:
    """Cast to a 32-bit INT, failing the job when a value does not fit (whatever the ANSI setting)."""
    v = col(c)
    fits = v.isNull() | v.between(-(2**31), 2**31 - 1)
    return F.when(fits, v.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit a 32-bit integer: "), v.cast("string")))
    ).cast("int")


def is_integer_text(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(INTEGER_TEXT) & lenient_int(c).isNotNull(), F.lit(False))


def parse_boolean(c: str | Column) -> Column:
    """TRUE or FALSE in any case after trimming; anything else (yes, 0, NULL) is NULL."""
    v = F.upper(trimmed(c))
    return F.when(v == "TRUE", F.lit(True)).when(v == "FALSE", F.lit(False))


def is_upper_spelling(c: str | Column) -> Column:
    """A spelling equal to its upper case that holds two adjacent capitals A-Z."""
    return (col(c) == F.upper(col(c))) & col(c).rlike("[A-Z]{2,}")


def title_words(c: str | Column) -> Column:
    """First letter of each space-separated word upper-cased, the rest lower-cased."""
    return F.initcap(col(c))


def surrogate_key(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the '|'-joined parts; NULL parts are skipped."""
    return F.sha2(F.concat_ws("|", *parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """128 bits that stand for these values when rows are compared or counted, so that the rows needn't be shuffled.

    Two chains of 64-bit hashes. A hash passes over NULLs, so a text that says which values are NULL is hashed too.
    """
    values = [col(c) for c in columns]
    missing = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return F.struct(F.xxhash64(missing, *values).alias("a"), F.xxhash64(F.lit(1), missing, *values).alias("b"))


def outcome(goals_for: str | Column, goals_against: str | Column) -> Column:
    """W, D or L from one side's point of view; NULL when either score is NULL."""
    gf, ga = col(goals_for), col(goals_against)
    return F.when(gf > ga, WIN).when(gf == ga, DRAW).when(gf < ga, LOSS)


def decade_of(year: str | Column) -> Column:
    return (F.floor(col(year) / 10) * 10).cast("int")


def on_or_after(c: str | Column, year: int) -> Column:
    """Direct date comparison, so the bound reaches the Parquet reader as a pushed filter."""
    return col(c) >= F.lit(_dt.date(year, 1, 1))


def round_half_up(x: Column, places: int = 4) -> Column:
    return F.round(x, places)


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_where(cond: Column) -> Column:
    """Rows where cond is true (NULL counts as not true); 0 on empty input."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_where(cond: Column, value: Column) -> Column:
    return F.sum(F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.lit(0)))
