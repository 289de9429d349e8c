"""Column expressions used across the package; all run inside the JVM (no Python UDFs)."""

from pagewise.functions.casts import (
    lenient_bool,
    lenient_decimal,
    lenient_float,
    lenient_int,
    strip_ws,
    typed,
)
from pagewise.functions.names import (
    base_name,
    landing_date,
    name_field,
    normalize_scheme,
    offset_field,
    page_name,
)
from pagewise.functions.text import fold_name, tokenize

__all__ = [
    "base_name",
    "fold_name",
    "landing_date",
    "lenient_bool",
    "lenient_decimal",
    "lenient_float",
    "lenient_int",
    "name_field",
    "normalize_scheme",
    "offset_field",
    "page_name",
    "strip_ws",
    "tokenize",
    "typed",
]
