"""Word count over a text column: single-space tokens, counted with a partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.text import tokenize


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """One row per distinct token with its number of occurrences (case and accents matter).

    Tokens come from splitting at every single space, so doubled spaces give empty tokens and
    NULL text gives none. The count is a hash aggregate with map-side partial counts, so a
    frequent token is combined before the shuffle.
    """
    return (
        df.select(F.explode(tokenize(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
