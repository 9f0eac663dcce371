"""Counting the rows of each stage of a job while the job runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Takes a stage's name and its rows, and returns the rows to go on with.
Watch = Callable[[str, DataFrame], DataFrame]


def unwatched(stage: str, rows: DataFrame) -> DataFrame:
    """Leave the rows of a stage as they are."""
    return rows


class StageCounts:
    """Rows of each stage, counted by the job itself, without another scan.

    The counts are there once one action has run on all the watched rows; an action on a part of them
    must not come before it, since each count is taken once.
    """

    def __init__(self) -> None:
        self._seen: list[tuple[str, str, Observation]] = []

    def watch(self, pipeline: str) -> Watch:
        def count(stage: str, rows: DataFrame) -> DataFrame:
            seen = Observation()
            self._seen.append((pipeline, stage, seen))
            return rows.observe(seen, F.count(F.lit(1)).alias("n"))

        return count

    def counts(self) -> dict[tuple[str, str], int]:
        """Rows by pipeline and stage, in the order in which the stages were watched."""
        return {(pipeline, stage): seen.get["n"] for pipeline, stage, seen in self._seen}

    def accounting(self, spark: SparkSession, source: str = "source") -> DataFrame:
        """``pipeline, stage, rows_in, rows_out``: each stage takes what the one before left, the first what ``source`` holds."""
        rows, before = [], {}
        for (pipeline, stage), n in self.counts().items():
            if stage != source:
                rows.append((pipeline, stage, before[pipeline], n))
            before[pipeline] = n
        return spark.createDataFrame(rows, "pipeline string, stage string, rows_in bigint, rows_out bigint")
