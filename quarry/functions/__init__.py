"""Column expressions shared by the jobs; all run inside the JVM."""

from quarry.functions.fields import (ASCII_WHITESPACE, int_text, is_int_text, whitespace_fields,
                                     word_tokens)
from quarry.functions.dates import parse_day_month_yy

__all__ = ["ASCII_WHITESPACE", "int_text", "is_int_text", "whitespace_fields", "word_tokens",
           "parse_day_month_yy"]
