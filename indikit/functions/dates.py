"""Date helpers for form exports (Column -> Column)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year joined by '-', day and month with or without a leading zero and a
# four-digit year. Anything else (ISO order, padding spaces, blanks) is not a date.
DMY_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def reference_date_text(override: Column | str, entry: Column | str) -> Column:
    """The override (peildatum) when present, even if blank or invalid, else the entry date."""
    return F.coalesce(_col(override), _col(entry))


def parse_dmy(c: Column | str) -> Column:
    """Parse ``d-M-yyyy`` text to a date; impossible or malformed text gives null."""
    c = _col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d-M-yyyy"))


def month_label(d: Column | str) -> Column:
    """Date to a month label such as ``m6y2025`` (no padding); null stays null."""
    d = _col(d)
    return F.when(
        d.isNotNull(),
        F.concat(F.lit("m"), F.month(d).cast("string"), F.lit("y"), F.year(d).cast("string")),
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
