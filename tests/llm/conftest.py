from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import with_clashing_columns


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from (doc_id, text) rows.

    Extra columns named after the operators' internal columns are added to expose name collisions.
    """

    def make_documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
        schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return with_clashing_columns(spark.createDataFrame(table).coalesce(3))

    return make_documents


@pytest.fixture(scope="session")
def large_sample(sample: str) -> str:
    """Return the path to a corpus with enough labels for a holdout set."""
    return str(Path(sample).with_name("sf0.1"))
