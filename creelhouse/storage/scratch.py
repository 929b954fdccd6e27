"""Intermediate tables in the shared work directory."""

from __future__ import annotations

import itertools
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from creelhouse.functions.sql import exprs
from creelhouse.session import new_work_path
from creelhouse.storage.files import Location

# Parquet buffers and reads thousands of rows at a time. Limit memory use for very large rows.
LARGE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": "16",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


class ScratchSpace:
    """A private directory for intermediate results that a job reuses or builds iteratively.

    Materializing a table truncates its lineage, protects against executor loss and gives Spark a
    known size for join planning. When used as a context manager, the directory is removed on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_work_path(spark, purpose)
        self._numbers = itertools.count(1)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        Location(self._spark, self._folder).remove()

    def new_path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def save(self, frame: DataFrame, *, large_rows: bool = False) -> DataFrame:
        """Write ``frame`` to Parquet and return a DataFrame backed by the written files."""
        path = self.new_path()
        options = LARGE_ROW_OPTIONS if large_rows else {}
        frame.write.options(**options).parquet(path, compression="zstd")
        return self._spark.read.schema(frame.schema).parquet(path)

    def save_measuring(
        self, frame: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save``, but also return named aggregate metrics observed during the write."""
        observation = Observation()
        metric_exprs = exprs(
            *(f"{metric} AS {name}" for name, metric in metrics.items())
        )
        return self.save(frame.observe(observation, *metric_exprs)), observation.get
