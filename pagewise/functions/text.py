"""Text expressions: single-space tokenizing and name folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str) -> Column:
    """Split at every single space; repeated, leading or trailing spaces give empty tokens.

    Returns an array; NULL text gives NULL (and so no tokens once exploded).
    """
    return F.split(_col(c), " ", -1)


def fold_name(c: Column | str) -> Column:
    """Fold a name for matching: trim, collapse white space, drop trailing '.', ',' and fold case.

    Upper-casing first joins spellings that only their capitals share, such as 'ß' and 'SS'.
    """
    t = F.regexp_replace(_col(c), r"\s+", " ")
    t = F.regexp_replace(t, r"^ | $", "")
    t = F.regexp_replace(t, r"[., ]+$", "")
    return F.lower(F.upper(t))
