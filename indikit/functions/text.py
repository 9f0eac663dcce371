"""Text helpers for region names, codes and dimension labels (Column -> Column)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_code(c: Column | str) -> Column:
    """Upper-case a code without trimming (``bu01 `` stays padded)."""
    return F.upper(_col(c))


def clean_region_name(c: Column | str) -> Column:
    """Lower-case, turn each hyphen into a space and strip leading/trailing spaces."""
    return F.trim(F.translate(F.lower(_col(c)), "-", " "))


def level_tag(cleaned: Column | str) -> Column:
    """Text inside a final ``(...)`` of a cleaned name, e.g. ``cr``; null otherwise."""
    cleaned = _col(cleaned)
    tag = F.regexp_extract(cleaned, r"\(([^(]*)\)$", 1)
    return F.when(cleaned.endswith(")") & cleaned.rlike(r"\([^(]*\)$"), tag)


def strip_level_tag(cleaned: Column | str, level: Column | str) -> Column:
    """Remove every ``(level)`` occurrence from a cleaned name and trim it again."""
    cleaned, level = _col(cleaned), _col(level)
    return F.when(
        level.isNull(), cleaned
    ).otherwise(F.trim(F.replace(cleaned, F.concat(F.lit("("), level, F.lit(")")), F.lit(""))))


def slugify(c: Column | str) -> Column:
    """Dimension slug: lower-case, spaces to underscores, commas removed."""
    return F.translate(F.lower(_col(c)), " ,", "_")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
