"""Column expressions built only from Spark's built-in functions, so every one of
them runs inside whole-stage code generation on the executors."""

from gridstage.functions.text import (
    clean_decimal, clean_optional_int, clean_scaled_digits, is_blank, not_blank,
    strip_space,
)
from gridstage.functions.temporal import clock_millis, parse_event_date
from gridstage.functions.draws import uniform_draw

__all__ = [
    "clean_decimal", "clean_optional_int", "clean_scaled_digits", "is_blank", "not_blank",
    "strip_space", "clock_millis", "parse_event_date", "uniform_draw",
]
