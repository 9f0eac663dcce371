"""Number parsing and publication rendering (Column -> Column).

Parsing stays in native expressions (``try_cast``), so bad text becomes null instead of
failing the job under ANSI mode. Rendering a double with the fewest digits that read
back to the same value needs a shortest round-trip algorithm, which the JVM of Spark's
supported Java versions does not guarantee; that one step is an Arrow-batched helper.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def to_double(c: Column | str) -> Column:
    """Text or number to double; text that is no plain decimal number (``12d``, ``NaN``) gives null."""
    c = _col(c)
    return F.when(is_number(c), c.try_cast("double"))


def is_number(c: Column | str) -> Column:
    """Whether text is a decimal number, with an exponent or spaces around it at most."""
    return _col(c).cast("string").rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def to_int_or_zero(c: Column | str) -> Column:
    """Read a cell as a decimal number truncated toward zero; anything unreadable is 0."""
    return F.coalesce(to_double(c).try_cast("int"), F.lit(0))


def fraction_text(c: Column | str) -> Column:
    """A fraction written as ``-0.031`` or as a percentage ``-3.1%`` (divided by 100)."""
    c = _col(c)
    trimmed = F.trim(c)
    return F.when(
        trimmed.endswith("%"),
        to_double(F.regexp_replace(trimmed, "%$", "")) / F.lit(100.0),
    ).otherwise(to_double(c))


def abs_percent(fraction: Column) -> Column:
    """|fraction| x 100."""
    return F.abs(fraction) * F.lit(100.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is 0."""
    return F.try_divide(num, F.when(den != 0, den))


def one_decimal_comma(c: Column | str) -> Column:
    """Round half-even to one decimal and write it with a decimal comma (``37,5``)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.translate(F.call_function("format_number", c, F.lit("0.0")), ".", ","))


@pandas_udf(StringType())
def _shortest_positional(values: pd.Series) -> pd.Series:
    out = np.empty(len(values), dtype=object)
    for i, v in enumerate(values.to_numpy(dtype="float64", na_value=np.nan)):
        if np.isnan(v):
            out[i] = None
        elif np.isinf(v):
            out[i] = "-inf" if v < 0 else "inf"
        else:
            out[i] = np.format_float_positional(v, unique=True, trim="0")
    return pd.Series(out, dtype=object)


def decimal_comma_text(c: Column | str) -> Column:
    """Shortest round-trip digits, decimal comma, no exponent (``1532,0``, ``0,00012``)."""
    from pyspark.sql import SparkSession

    from indikit.session import share_python_path

    active = SparkSession.getActiveSession()
    if active is not None:
        share_python_path(active)
    return F.translate(_shortest_positional(_col(c).cast("double")), ".", ",")


def integer_text(c: Column | str) -> Column:
    """Whole-number rendering for integer-valued measures (``-15``)."""
    return _col(c).cast("bigint").cast("string")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
