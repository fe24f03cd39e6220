"""Column expressions shared by batch and streaming jobs."""

from shelfline.functions.text import (
    JAVA_TRIM_CHARS,
    ascii_digits,
    decimal_numeral,
    java_split,
    java_trim,
    only_char,
    part_from_end,
)
from shelfline.functions.records import comma_terminated, json_record

__all__ = [
    "JAVA_TRIM_CHARS",
    "ascii_digits",
    "decimal_numeral",
    "java_split",
    "java_trim",
    "only_char",
    "part_from_end",
    "comma_terminated",
    "json_record",
]
