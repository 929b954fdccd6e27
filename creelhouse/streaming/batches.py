"""File stream ingestion and exactly-once publishing of one version per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creelhouse.sources.schemas import to_ddl
from creelhouse.storage.versions import Draft, VersionedFolder


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory. ``files_per_batch`` bounds the work per task."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key. No watermark is set, to catch any late duplicate, so state is unbounded.

    Streaming deduplication has no map-side combine. Each task therefore deduplicates its Arrow
    record batches before the shuffle, so that a heavily duplicated key cannot overload one task.
    Only the key columns are sent to Python, so its memory use is independent of row size.
    """

    @F.arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        row_indices = pa.arange(0, len(columns[0]))
        indexed_keys = pa.table([*columns, row_indices], [*key_cols, "row"])
        first_rows = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
            [("row", "min")]
        )
        return pc.is_in(row_indices, first_rows["row_min"].combine_chunks())

    return stream_df.where(is_first.asNondeterministic()(*key_cols)).dropDuplicates(
        list(key_cols)
    )


def publish_batches(
    stream_df: DataFrame,
    target: VersionedFolder,
    process_batch: Callable[[DataFrame, Draft], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that uses ``process_batch`` to write one ``target`` version per micro-batch.

    ``interval`` is the trigger interval, such as '30 seconds'. Without it, the query processes the
    available data and stops. Each version records its batch ID, so if the query fails between
    publishing and the checkpoint commit, the replayed batch is detected and not counted twice.
    """
    current = target.current()

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal current
        last_batch_id = current.properties.get("batch", -1) if current else -1
        if batch_id == last_batch_id:
            # Stateful operators only update their state if the batch is consumed.
            batch.write.format("noop").mode("append").save()
        elif batch_id == last_batch_id + 1:
            with target.publish(current, batch=batch_id) as draft:
                process_batch(batch, draft)
            current = draft
        else:
            raise RuntimeError(
                f"the checkpoint in {target.path} does not match its versions"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{target.path}/_stream").start()
