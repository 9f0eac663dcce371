"""Properties every job must keep: partition independence, row counts, reshape round trips, plan shape."""

from __future__ import annotations

import contextlib
import inspect
import io
import re
import warnings

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from indikit.plans import  forms, liveability
from indikit.session import read_table
from tests.compare import assert_same_rows


def _shuffled(df, seed):
    """The same rows spread over other partitions in another order."""
    return df.repartition(5, F.rand(seed))


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_lookups_keep_row_count(spark, request, folder):
    tables = request.getfixturevalue(folder)
    n = read_table(spark, tables, "nbhd_scores").count()
    assert liveability.nbhd_code_correction_from_tables(spark, tables).count() == n
    assert liveability.parent_region_lookup_from_tables(spark, tables).count() == n


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_form_pivot_then_unpivot_keeps_cells(spark, request, folder):
    tables = request.getfixturevalue(folder)
    wide = forms.form_wide_pivot_from_tables(spark, tables)
    back = wide.select("source_file", "period", F.explode("values").alias("indicator_nr", "value"))
    long = forms.form_indicators_from_tables(spark, tables).filter(F.col("value").isNotNull())
    assert_same_rows(back.collect(), long.select("source_file", "period", "indicator_nr", "value").collect())


# Python may run inside a plan only where Spark has no built-in: rendering the shortest digits.
PYTHON_ALLOWED = {"decimal_comma_render_from_tables"}
# Jobs whose entry writes and publishes files; their plans are the fact-table plans checked here.
WRITERS = {"publish_indicator_files_from_tables", "indicator_catalog_from_tables"}


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes fed by a single-partition exchange (a window over all rows in one task)."""
    lines = plan.splitlines()
    return [
        line for i, line in enumerate(lines)
        if re.search(r"\bWindow \[", line) and any("Exchange SinglePartition" in nxt for nxt in lines[i + 1:i + 3])
    ]


def test_window_check_finds_unpartitioned_window(spark):
    def plan_of(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    ordered = F.row_number().over(Window.orderBy("id"))
    partitioned = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    assert unpartitioned_windows(plan_of(spark.range(10).withColumn("r", ordered)))
    assert not unpartitioned_windows(plan_of(spark.range(10).withColumn("r", partitioned)))
