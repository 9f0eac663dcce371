"""indikit: regional policy indicators as composable Spark DataFrame jobs.

The library reads irregular statistical inputs (neighbourhood scores, construction
project rows, form exports, statistics records, workbook cells and survey cross-tabs),
harmonises their region codes and periods, reshapes and aggregates them into one long
indicator fact table, and publishes each indicator as a semicolon, decimal-comma file.

Subpackages:

- ``functions``: Column -> Column helpers (names, numbers, dates, rendering).
- ``operators``: DataFrame -> DataFrame building blocks (lookups, reshaping, checks,
  graph walks over code corrections and the region hierarchy, profiles).
- ``sources``: readers for form CSV exports, score CSV files, workbooks and JSON pages.
- ``sinks``: the locale CSV publisher and append-only versioned tables.
- ``plans``: the indicator jobs, each a function of DataFrames plus a thin
  ``*_from_tables(spark, tables_dir)`` entry that reads the named parquet tables.
- ``streaming``: incremental and streaming variants that survive restarts.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
