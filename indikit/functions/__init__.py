"""Column -> Column helpers: text, numbers and dates."""

from indikit.functions.dates import month_label, parse_dmy, reference_date_text
from indikit.functions.numbers import (
    abs_percent,
    decimal_comma_text,
    fraction_text,
    integer_text,
    one_decimal_comma,
    safe_ratio,
    to_double,
    to_int_or_zero,
)
from indikit.functions.text import (
    clean_region_name,
    level_tag,
    slugify,
    strip_level_tag,
    upper_code,
)

__all__ = [
    "abs_percent",
    "clean_region_name",
    "decimal_comma_text",
    "fraction_text",
    "integer_text",
    "level_tag",
    "month_label",
    "one_decimal_comma",
    "parse_dmy",
    "reference_date_text",
    "safe_ratio",
    "slugify",
    "strip_level_tag",
    "to_double",
    "to_int_or_zero",
    "upper_code",
]
