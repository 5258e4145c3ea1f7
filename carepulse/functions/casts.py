"""Column expressions that type and normalise raw feed text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Malformed values become NULL instead of failing the job,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG

# Identifier text: optional outer white space, optional sign, digits and an
# optional fraction that is dropped.
ID_PATTERN = r"^\s*([+-]?\d+)(?:\.\d+)?\s*$"
# Amount text: decimal or exponent notation, or NaN, with outer white space.
AMOUNT_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN)\s*$"
# Date text: exactly four-digit year, two-digit month and day.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_cast(c: Column | str) -> Column:
    """Text to long; anything but an optionally signed integer gives NULL."""
    c = _col(c)
    # Nearly every identifier is a number in its usual form, which needs no pattern.
    plain = c.try_cast("long")
    # Without a match the extract is empty, which is no number.
    return F.when(plain.cast("string") == c, plain).otherwise(F.regexp_extract(c, ID_PATTERN, 1).try_cast("long"))


def amount_cast(c: Column | str) -> Column:
    """Text to double; separators, suffixes and other text give NULL."""
    c = _col(c)
    # Digits with at most one point need no pattern.
    plain = F.btrim(c, F.lit("0123456789")).isin("", ".")
    return F.when(plain, c).otherwise(F.regexp_extract(c, AMOUNT_PATTERN, 1)).try_cast("double")


def date_cast(c: Column | str) -> Column:
    """Text in exactly yyyy-MM-dd form that names a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def truthy_flag(c: Column | str, values: Iterable[str] = DEFAULT_CONFIG.truthy_values) -> Column:
    """1 when the text is exactly one of the truthy spellings, else 0."""
    c = _col(c)
    return F.when(c.isin(*values), F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_flag(c: Column | str, threshold: float) -> Column:
    """1 when the value reaches the threshold or is NaN, else 0 (NULL gives 0)."""
    c = _col(c)
    return F.when((c >= F.lit(threshold)) | F.isnan(c), F.lit(1)).otherwise(F.lit(0)).cast("int")


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case the first letter of each space-separated word."""
    return F.initcap(_col(c))


def strip_spaces(c: Column | str) -> Column:
    """Remove outer space characters."""
    return F.trim(_col(c))


def strip_white(c: Column | str) -> Column:
    """Remove any outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def group_text(c: Column | str) -> Column:
    """Grouping form of a free-text category: title-cased, outer white space removed."""
    return strip_white(title_case(c))


def keyword_flag_contains(c: Column | str, words: Iterable[str] = DEFAULT_CONFIG.merchant_watch_words) -> Column:
    """1 when the text contains any of the words, ignoring case; NULL gives 0."""
    pattern = "|".join(words)
    return F.when(F.lower(_col(c)).rlike(pattern), F.lit(1)).otherwise(F.lit(0)).cast("int")


def keyword_flag_exact(c: Column | str, words: Iterable[str] = DEFAULT_CONFIG.merchant_watch_words) -> Column:
    """1 when the lower-cased text equals one of the words; NULL gives 0."""
    return F.when(F.lower(_col(c)).isin(*words), F.lit(1)).otherwise(F.lit(0)).cast("int")


def standardize_gender(c: Column | str, codes: dict[str, str] | None = None,
                       unknown: str = DEFAULT_CONFIG.gender_unknown) -> Column:
    """NULL becomes the unknown code, then title case, then known spellings to one letter."""
    codes = DEFAULT_CONFIG.gender_codes if codes is None else codes
    titled = title_case(F.coalesce(_col(c), F.lit(unknown)))
    mapped = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    return F.coalesce(F.element_at(mapped, titled), titled)


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(_col(c), F.lit(value))


def bill_gap(billed: Column | str, paid: Column | str) -> Column:
    """Billed minus paid; NULL when either is NULL, may be negative."""
    return _col(billed) - _col(paid)


def timestamp_literal(ts) -> Column:
    """A run time given as text or datetime, as a session-zone timestamp."""
    return F.lit(str(ts)).cast("timestamp")


def as_timestamp(ts) -> Column:
    """A run time given as a Column, text or datetime, as a timestamp column."""
    return ts if isinstance(ts, Column) else timestamp_literal(ts)


def end_of_day(ts: Column | str) -> Column:
    """23:59:59.999999 on the calendar day of a timestamp."""
    day = F.to_date(_col(ts))
    return F.timestamp_micros(F.unix_micros(F.date_add(day, 1).cast("timestamp")) - F.lit(1))
