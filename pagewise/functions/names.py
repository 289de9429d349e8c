"""Parsing of landed page file names: spending_data_{start}_{end}_{YYYY-MM-DD}.json."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def name_field(path: Column | str, index: int) -> Column:
    """The index-th (0-based) '_'-separated field of the base name, NULL when absent."""
    return F.get(F.split(base_name(path), "_", -1), index)


def _before_dot(c: Column) -> Column:
    return F.substring_index(c, ".", 1)


def integer_text(text: Column) -> Column:
    """Base-10 integer text with optional minus sign as bigint; NULL otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def offset_field(path: Column | str, index: int, cut_at_dot: bool = True) -> Column:
    """Field ``index`` of the base name (cut at its first '.') as a bigint; NULL if not an integer."""
    text = name_field(path, index)
    return integer_text(_before_dot(text) if cut_at_dot else text)


def start_offset(path: Column | str) -> Column:
    """Third field of the base name, as written, as a bigint."""
    return offset_field(path, 2, cut_at_dot=False)


def end_offset(path: Column | str) -> Column:
    """Fourth field of the base name, cut at its first '.', as a bigint."""
    return offset_field(path, 3)


def landing_date(path: Column | str) -> Column:
    """Fifth field of the base name up to its '.', as a YYYY-MM-DD date; NULL if absent or invalid."""
    text = _before_dot(name_field(path, 4))
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def normalize_scheme(path: Column | str) -> Column:
    """Spell the object-store scheme one way: a leading s3:// or s3n:// reads as s3a://."""
    return F.regexp_replace(_col(path), r"^s3n?://", "s3a://")


def page_name(prefix: str, start: Column, end: Column, run_date: Column) -> Column:
    """Name of a landed page: {prefix}{start}_{end}_{YYYY-MM-DD}.json."""
    return F.format_string(
        f"{prefix}%d_%d_%s.json", start, end, F.date_format(run_date, "yyyy-MM-dd")
    )
