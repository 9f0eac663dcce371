"""Table checks: required columns, non-empty results and personal-data columns."""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame

# Column of form exports naming the data steward of a file; personal data that is
# never published.
STEWARD_COLUMN = "operationeel_databewaker"


class SensitiveColumnWarning(UserWarning):
    """A column holding personal data was found and dropped."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail with KeyError when any listed column is missing; starts no job."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise KeyError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    """Fail with ValueError when the frame has no rows (a LIMIT 1 job)."""
    if df.isEmpty():
        raise ValueError(message)
    return df


def drop_sensitive_columns(
    df: DataFrame, columns: Iterable[str] = (STEWARD_COLUMN,), what: str = "input"
) -> DataFrame:
    """Drop personal-data columns if present, warning once per dropped column."""
    found = [c for c in columns if c in df.columns]
    for c in found:
        warnings.warn(f"{what}: dropping personal-data column {c!r}", SensitiveColumnWarning, stacklevel=2)
    return df.drop(*found) if found else df
