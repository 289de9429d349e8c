"""Strict parsing of raw JSON records into the fixed all-text field list.

Spark's JSON functions re-render unquoted numbers (``1.10`` becomes ``1.1``, ``1e3`` becomes
``1000.0``) and accept trailing text after an object, so they cannot tell what a record really
said. This vectorized (Arrow-batched) pandas function parses each record strictly and keeps the
literal text of numbers; it also reports which fields were unexpected, missing or not JSON
strings.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Number(str):
    """Literal text of a JSON number, marked so it can be told apart from a JSON string."""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not valid JSON")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def _render(value) -> str:
    """Compact JSON text of a parsed value, numbers as they were written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_render(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_render(v) for v in value) + "]"
    return json.dumps(value)


def _text(value) -> str | None:
    """Field value as text: a string's content, a number's literal, other values as compact JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return _encodable(str(value))
    return _render(value)


def _encodable(text: str) -> str:
    """``text`` with each half of a broken surrogate pair replaced by U+FFFD, as UTF-8 has none."""
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def parsed_schema(fields: list[str]) -> T.StructType:
    """Result type of the strict parser for the given field list."""
    return T.StructType(
        [T.StructField("valid", T.BooleanType())]
        + [T.StructField(f, T.StringType()) for f in fields]
        + [
            T.StructField("unexpected", T.ArrayType(T.StringType())),
            T.StructField("missing", T.ArrayType(T.StringType())),
            T.StructField("not_text", T.ArrayType(T.StringType())),
        ]
    )


def parse_record(fields: list[str]):
    """Build a Column function: raw record text -> struct(valid, fields..., unexpected, missing, not_text)."""
    expected = set(fields)

    @F.pandas_udf(parsed_schema(fields))
    def parse(texts: pd.Series) -> pd.DataFrame:
        decoder = _decoder()
        rows = []
        for text in texts:
            obj = None
            if text is not None:
                try:
                    obj = decoder.decode(text)
                except ValueError:
                    obj = None
            if not isinstance(obj, dict):
                rows.append([False] + [None] * len(fields) + [[], [], []])
                continue
            values = [_text(obj.get(f)) for f in fields]
            unexpected = sorted(_encodable(k) for k in obj if k not in expected)
            missing = [f for f in fields if f not in obj]
            not_text = [f for f in fields if f in obj and not (isinstance(obj[f], str) and not isinstance(obj[f], _Number))]
            rows.append([True] + values + [unexpected, missing, not_text])
        return pd.DataFrame(rows, columns=["valid", *fields, "unexpected", "missing", "not_text"])

    def apply(c: Column | str) -> Column:
        return parse(F.col(c) if isinstance(c, str) else c)

    return apply
