"""Number parsing for messy text columns, as JVM-side column expressions.

A text parses as a number when, after removing surrounding ASCII blanks
(spaces and tabs), it is

- a decimal number: optional sign, digits, optional fraction, optional
  exponent, optional trailing ``d``/``f`` type suffix (``12``, ``-3.50``,
  ``1e3``, ``7d``), or
- a special value: ``NaN``, ``Inf`` or ``Infinity`` in any case, optionally
  signed.

Everything else (NULL, empty, currency signs, thousands separators, words) does
not parse. Special values are kept on purpose: a NaN or infinite input makes
the statistics built on it NaN or infinite instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends before parsing: space and tab, no line breaks.
BLANKS = " \t"

# Decimal numbers: sign, digits, optional fraction, optional exponent, optional d/f suffix.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?[dDfF]?\z"

# Special values, compared case-insensitively: nan, inf, infinity, with optional sign.
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove spaces and tabs from both ends."""
    return F.btrim(_col(c), F.lit(BLANKS))


def parse_number(c: Column | str) -> Column:
    """The value of a numeric text as double, or NULL when it does not parse."""
    s = strip_blanks(c)
    ok = s.rlike(DECIMAL_PATTERN) | s.rlike(SPECIAL_PATTERN)
    return F.when(ok, s.try_cast("double"))


def parse_outcome(c: Column | str) -> Column:
    """Classify a numeric text: 'null', 'blank', 'parsed' (finite),
    'non_finite' (NaN or infinite) or 'junk'."""
    raw = _col(c)
    s = strip_blanks(raw)
    value = parse_number(raw)
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(s == "", F.lit("blank"))
        .when(value.isNull(), F.lit("junk"))
        .when(finite, F.lit("parsed"))
        .otherwise(F.lit("non_finite"))
    )


def is_finite(c: Column | str) -> Column:
    """True for a finite double, false for NaN or an infinity, NULL for NULL."""
    v = _col(c)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def finite_number(c: str) -> Column:
    """The number that a text reads as, NULL if it is none or not finite."""
    return F.when(is_finite(parse_number(c)), parse_number(c))
