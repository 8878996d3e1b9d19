"""Locale-aware number parsing and key arithmetic as column expressions.

Anything but a plain number gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, trim_ws


#: Digits with at most a sign, one point and an exponent; a cast alone would also take "12d" or "Infinity".
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _to_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_decimal_comma(c) -> Column:
    """Text with a decimal comma (``1234,5``) to double; only ``,`` becomes ``.``."""
    text = F.replace(trim_ws(c), F.lit(","), F.lit("."))
    return _to_double(text)


def parse_thousands_dot(c) -> Column:
    """Spanish-format number (``1.234,5``) to double: drop ``.``, then ``,`` becomes ``.``.

    ``12.5`` therefore reads as 125, as in the exports where ``.`` only ever
    groups thousands.  ``-``, empty or unparsable text gives NULL.
    """
    text = F.replace(F.replace(trim_ws(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return _to_double(text)


def parse_plain_double(c) -> Column:
    """Text with a decimal point to double; ``-``, ``''`` or junk give NULL."""
    return _to_double(trim_ws(c))


def parse_int_code(c) -> Column:
    """Trimmed text to integer (``'011'`` and ``' 11'`` give 11); unparsable is NULL."""
    text = trim_ws(col_of(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def period_key(year, month) -> Column:
    """``year * 100 + month`` as an integer month key."""
    return (col_of(year) * 100 + col_of(month)).cast("int")


def zero_pad(c, width: int) -> Column:
    """Integer or digit text left-padded with zeros; never truncates; NULL stays NULL."""
    return F.when(col_of(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string(f"%0{width}d", col_of(c).cast("long")))
