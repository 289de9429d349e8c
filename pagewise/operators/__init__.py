"""DataFrame operators: reshaping, keep-best, word count, intervals, graph and sketches."""

from pagewise.operators.keep_best import keep_best, keep_best_order
from pagewise.operators.reshape import (
    apply_types,
    normalize,
    period_slice,
    rename_columns,
    union_all,
    unpivot_periods,
)
from pagewise.operators.wordcount import word_count

__all__ = [
    "apply_types",
    "keep_best",
    "keep_best_order",
    "normalize",
    "rename_columns",
    "union_all",
    "unpivot_periods",
]
