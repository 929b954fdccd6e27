"""Utilities for slicing Arrow batches of text to bound per-task memory usage.

Each slice holds at least one whole text, so memory scales with the longest text, not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creelhouse.llm.arrays import lengths_to_offsets

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7_500_000
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so slices of very short texts are also bounded.
ROW_BYTES = 128

Settings = TypeVar("Settings")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch is copied several times off-heap, which can exhaust memory on small executors.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return evenly sized row slices of at most ``max_bytes``, excluding each slice's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes + ROW_BYTES)
    target_offsets = np.linspace(0, offsets[-1], -(-offsets[-1] // max_bytes) + 1)
    boundaries = np.unique(offsets.searchsorted(target_offsets)).tolist()
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], max_bytes):
            yield batch[row_slice]
        # Python workers are reused, so Arrow would otherwise retain its peak memory across jobs.
        pa.default_memory_pool().release_unused()


def to_bytes_list(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_string_list(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise flat numeric arrays into a single compressed value for a binary column."""
    header = " ".join(f"{array.dtype.char}{array.size}" for array in arrays).encode()
    body = b"".join(array.tobytes() for array in arrays)
    return header + b"\n" + pa.compress(body, "zstd", asbytes=True)


def unpack(value: bytes) -> list[np.ndarray]:
    header, _, body = value.partition(b"\n")
    layout = [(np.dtype(field[0]), int(field[1:])) for field in header.decode().split()]
    offsets = lengths_to_offsets(
        np.array([dtype.itemsize * size for dtype, size in layout])
    ).tolist()
    body = pa.decompress(body, offsets[-1], "zstd")
    return [
        np.frombuffer(body, dtype, size, offset)
        for (dtype, size), offset in zip(layout, offsets)
    ]


def apply_text_udf(func: Callable[[list[str]], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. No other column leaves the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(to_string_list(texts[row_slice])) for row_slice in iter_slices(texts)]
        )

    return F.arrow_udf(apply, return_type)(F.col("text").cast("string"))


def bind_settings(
    func: Callable[[Settings, pa.Table], pa.Table], settings: Settings
) -> Callable[[pa.Table], pa.Table]:
    """Bind ``settings`` as the first argument of ``func``, as ``applyInArrow`` rejects partials."""

    def apply(group: pa.Table) -> pa.Table:
        return func(settings, group)

    return apply
