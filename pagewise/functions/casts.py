"""Lenient text-to-type casts for landed values.

Landed values are text with surrounding white space, blanks, 'NA', '*', thousands separators and
similar noise. These casts turn anything that is not a clean number or flag into NULL instead of
failing, whatever the session's ANSI setting, and never depend on Java parser quirks such as a
trailing 'f' or hexadecimal floats being accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a value before it is read.
WHITE_SPACE = " \t\n\r\f\u000b"

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
FLOAT_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
INTEGER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)$"

# Accepted spellings of a flag, compared after trimming and lower-casing.
TRUE_WORDS = ("1", "t", "true", "y", "yes")
FALSE_WORDS = ("0", "f", "false", "n", "no")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def lenient_float(c: Column | str) -> Column:
    """Text to 32-bit float: a decimal number with optional exponent, or NaN/Infinity; else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast("float"))


def lenient_decimal(c: Column | str) -> Column:
    """Text to double: a plain decimal number with optional exponent; anything else is NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Text to 32-bit integer, truncating a fraction toward zero.

    Accepted are an optional sign, then digits with or without a point and further digits, or a point
    with or without digits after it ('.5' and '.' are 0). Exponent forms, values outside the 32-bit
    range and any other text give NULL.
    """
    t = strip_ws(c)
    whole = F.substring_index(t, ".", 1)
    return F.when(t.rlike(INTEGER_PATTERN), F.when(whole.isin("", "+", "-"), 0).otherwise(whole.try_cast("int")))


def lenient_bool(c: Column | str) -> Column:
    """Text to boolean: 1/t/true/y/yes and 0/f/false/n/no in any case; anything else is NULL."""
    t = F.lower(strip_ws(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def typed(c: Column | str, kind: str) -> Column:
    """Apply the cast named by a spec type: float, int, flag or text."""
    if kind == "float":
        return lenient_float(c)
    if kind == "int":
        return lenient_int(c)
    if kind == "flag":
        return lenient_bool(c)
    if kind == "text":
        return _col(c)
    raise ValueError(f"unknown type {kind!r}")
