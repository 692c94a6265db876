"""Column expressions built from Spark's built-in functions (JVM side, code-generated)."""

from launchbay.functions.dates import date_text_parts, is_valid_date_text, parse_date_text
from launchbay.functions.text import (
    bool_label,
    fill_missing,
    label_to_bool,
    restore_null,
    strip_unicode,
    trim_trailing_spaces,
)
from launchbay.functions.periods import period_key

__all__ = [
    "bool_label", "date_text_parts", "fill_missing",
    "is_valid_date_text", "label_to_bool", "parse_date_text",
    "restore_null", "strip_unicode", "trim_trailing_spaces",
]
