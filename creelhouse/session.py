"""Spark session configuration and the shared working directory for jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession

# Keep the last value for duplicate JSON keys; by default Spark rejects the document.
REPEATED_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    REPEATED_JSON_KEYS: "true",
    # Most aggregations group by IDs, where the two-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on AQE to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state retains every ID seen and would outgrow the heap, so use RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh compiles far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library defaults, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("creelhouse")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys unless already configured. No other setting affects results."""
    if spark.conf.get(REPEATED_JSON_KEYS, None) is None:
        spark.conf.set(REPEATED_JSON_KEYS, "true")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the whole cluster can reach"
        )
    return f"file://{_temporary_folder().name}"


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/creelhouse/{prefix}-{uuid.uuid4().hex}"


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="creelhouse-", ignore_cleanup_errors=True)
