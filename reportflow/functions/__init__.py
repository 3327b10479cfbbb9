"""Column expressions used across the importers: casts, text checks and cell splitting.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from reportflow.functions.casts import cast_column, float_from_text, int_from_text
from reportflow.functions.text import (
    first_control_char,
    has_zone_designator,
    split_cells,
    strip_white_space,
    zoned_timestamp,
)

__all__ = [
    "cast_column",
    "float_from_text",
    "int_from_text",
    "first_control_char",
    "has_zone_designator",
    "split_cells",
    "strip_white_space",
    "zoned_timestamp",
]
