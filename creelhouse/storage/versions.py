"""Atomic, versioned publishing of multiple tables.

Overwriting Parquet in place is neither atomic nor safe against job failures. Instead, each version
is written to a new directory ``v<number>-<random>`` and committed by writing a small manifest last.
Published files are never modified or deleted. A versioned folder supports one writer at a time and
any number of readers.

Versions can be incremental. A manifest may reference tables from earlier versions and, for a
hash-bucketed table, the version that last wrote each bucket.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creelhouse.errors import MissingInputError
from creelhouse.operators.salting import will_be_broadcast
from creelhouse.operators.sieve import filter_by_keys, split_by_bloom_filter
from creelhouse.parallel import run_concurrently
from creelhouse.storage.files import Location, input_sizes

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
COMPRESSION = "zstd"
APPENDS_PER_MERGE = 16
BUCKET_BYTES = 64 << 20
FEWEST_BUCKETS, MOST_BUCKETS = 4, 16_384
MOST_FILES_PER_BUCKET = 8


def bucket_count(source_df: DataFrame) -> int:
    """Choose a bucket count based on the total input file size of ``source_df``."""
    return min(
        FEWEST_BUCKETS + sum(input_sizes(source_df)) // BUCKET_BYTES, MOST_BUCKETS
    )


def _bucket(key: str, num_buckets: int) -> str:
    return f"pmod(xxhash64(string({key})), {num_buckets})"


def _max_folders_after_writes(writes: int) -> int:
    """Return an appended table's directory limit, which keeps reads fast for long-running streams.

    Every 16th append compacts the previous 15 appends, every 256th also compacts the previous 15
    compactions, and so on. The remaining directory count is the digit sum of ``writes`` in base 16.
    """
    compactions, uncompacted = divmod(writes, APPENDS_PER_MERGE)
    return uncompacted + (_max_folders_after_writes(compactions) if compactions else 0)


@dataclass(frozen=True)
class TableEntry:
    """A table's manifest entry. Its files are stored in ``versions`` (several after appends).

    For a table hash-bucketed by ``key``, ``buckets`` holds each bucket's version, or None if empty.
    """

    versions: list[str]
    writes: int
    schema: dict[str, Any]
    file_format: str
    key: str | None = None
    buckets: list[str | None] | None = None


class Version:
    """A snapshot of named tables, with metadata in ``properties``."""

    def __init__(
        self,
        folder: VersionedFolder,
        name: str,
        tables: dict[str, TableEntry],
        properties: dict[str, Any],
    ) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.name = name
        self.path = f"{folder.path}/{name}"
        self.tables = tables
        self.properties = properties
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            entry = self.tables[table]
            if entry.buckets:
                self._opened[table] = self.read_buckets(
                    table, range(len(entry.buckets))
                )
            else:
                self._opened[table] = self.read(table, entry.versions)
        return self._opened[table]

    def bucket(self, table: str) -> str:
        """Return the SQL expression that computes a row's bucket ID in ``table``."""
        return _bucket(self.tables[table].key, len(self.tables[table].buckets))

    def buckets_of(self, table: str, keys_df: DataFrame) -> list[int]:
        """Return the sorted IDs of the buckets in ``table`` that the given keys hash to."""
        return sorted(
            row[0]
            for row in keys_df.selectExpr(self.bucket(table)).distinct().collect()
        )

    def read_buckets(self, table: str, bucket_ids: Iterable[int]) -> DataFrame:
        """Read the given buckets of a table without listing or opening any other files."""
        entry = self.tables[table]
        locations = ((bucket_id, entry.buckets[bucket_id]) for bucket_id in bucket_ids)
        paths = [
            f"{self.folder.path}/{name}/{table}/bucket={n}"
            for n, name in locations
            if name
        ]
        return self.spark.read.schema(StructType.fromJson(entry.schema)).parquet(*paths)

    def rows_of(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a bucketed table whose key is in ``keys_df``."""
        candidates_df = self.read_buckets(table, self.buckets_of(table, keys_df))
        return filter_by_keys(candidates_df, keys_df, self.tables[table].key)

    def read(self, table: str, versions: Sequence[str]) -> DataFrame:
        """Read a table's files from the given version directories."""
        return self.spark.read.load(
            self._paths(table, versions),
            format=self.tables[table].file_format,
            schema=StructType.fromJson(self.tables[table].schema),
            # Allow each appended version to have its own partition directories.
            ignoreInvalidPartitionPaths=True,
        )

    def require(self, *tables: str) -> Version:
        """Check that ``tables`` are in the manifest and still on disk, then return this version."""
        missing = [table for table in tables if not self._is_stored(table)]
        if missing:
            raise MissingInputError(
                f"{self.path} lacks the tables {', '.join(missing)}"
            )
        return self

    def _is_stored(self, table: str) -> bool:
        paths = (
            self._paths(table, self.tables[table].versions)
            if table in self.tables
            else []
        )
        return bool(paths) and all(
            Location(self.spark, path).exists() for path in paths
        )

    def _paths(self, table: str, versions: Sequence[str]) -> list[str]:
        return [f"{self.folder.path}/{name}/{table}" for name in versions]


class Draft(Version):
    """An uncommitted version. The writer can read its tables back before they are published."""

    def __init__(
        self,
        folder: VersionedFolder,
        previous: Version | None,
        properties: dict[str, Any],
    ) -> None:
        self.previous = previous
        self.written_at: dict[str, float] = {}
        version_number = (
            int(self.previous.name[1:].split("-")[0]) + 1 if self.previous else 1
        )
        super().__init__(
            folder, f"v{version_number:010d}-{uuid.uuid4().hex[:12]}", {}, properties
        )
        self._finished: dict[str, Event] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._finished:
            self._finished[table].wait()
        return super().__getitem__(table)

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        append: bool = False,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Write ``rows`` to ``table``, optionally appending to the previous version's rows."""
        retained_versions, writes = [], 1
        if append and self.previous:
            previous_entry = self.previous.tables[table]
            writes = previous_entry.writes + 1
            retained_versions = previous_entry.versions[
                : _max_folders_after_writes(writes) - 1
            ]
            if versions_to_compact := previous_entry.versions[len(retained_versions) :]:
                rows = rows.unionByName(self.previous.read(table, versions_to_compact))
        writer = rows.write.format(file_format)
        if file_format == "text":
            writer = writer.option("maxRecordsPerFile", 0)
        elif file_format == "parquet":
            writer = writer.option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.path}/{table}")
        schema = rows.schema.jsonValue()
        self._record(
            table,
            TableEntry([*retained_versions, self.name], writes, schema, file_format),
        )

    def write_buckets(
        self, table: str, rows: DataFrame, key: str, num_buckets: int
    ) -> None:
        """Write ``rows`` to hash buckets that later versions can overwrite individually."""
        self._write_buckets(table, rows, key, [None] * num_buckets)

    def replace_buckets(
        self,
        table: str,
        bucket_ids: Collection[int],
        rows: DataFrame,
        passthrough_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the given buckets with ``rows``, leaving all other buckets in place.

        ``passthrough_df`` holds extra rows read directly from those buckets, which need no shuffle.
        """
        previous_entry = self.previous.tables[table]
        if not bucket_ids:
            self._record(table, replace(previous_entry, schema=rows.schema.jsonValue()))
            return
        bucket_ids = set(bucket_ids)
        retained = [
            None if n in bucket_ids else name
            for n, name in enumerate(previous_entry.buckets)
        ]
        self._write_buckets(table, rows, previous_entry.key, retained, passthrough_df)

    def replace_rows(self, table: str, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete rows matching ``keys_df`` and insert ``rows``, whose keys must be in ``keys_df``.

        Unaffected rows in large buckets are shuffled only when those buckets have too many files.
        """
        key = self.previous.tables[table].key
        bucket_ids = self.previous.buckets_of(table, keys_df)
        candidates_df = self.previous.read_buckets(table, bucket_ids)
        passthrough_df = None
        needs_compaction = len(
            candidates_df.inputFiles()
        ) > MOST_FILES_PER_BUCKET * len(bucket_ids)
        if not needs_compaction and not will_be_broadcast(candidates_df):
            passthrough_df, candidates_df = split_by_bloom_filter(
                candidates_df, keys_df, key
            )
        unmatched_df = candidates_df.join(keys_df, key, "left_anti")
        merged_df = unmatched_df.select(candidates_df.columns).unionByName(
            rows, allowMissingColumns=True
        )
        self.replace_buckets(table, bucket_ids, merged_df, passthrough_df)

    def keep_the_rest(self) -> None:
        """Carry forward, by reference, the previous version's tables not written in this draft."""
        self.tables = self.previous.tables | self.tables

    def write_all(
        self,
        tables: Mapping[str, Callable[[], DataFrame]],
        buckets: Mapping[str, tuple[str, int]] | None = None,
    ) -> None:
        """Build and write tables concurrently. ``buckets`` maps a table to (key, bucket count).

        A table may read tables listed before it from the draft, blocking until they are written.
        After a failure, no new writes start and the first error is raised.
        """
        self._finished |= {table: Event() for table in tables}
        failures: list[Exception] = []

        def write_table(table: str) -> None:
            try:
                df = None if failures else tables[table]()
                if failures:
                    return
                if buckets and table in buckets:
                    self.write_buckets(table, df, *buckets[table])
                else:
                    self.write(table, df)
            except Exception as error:
                failures.append(error)
            finally:
                self._finished[table].set()

        run_concurrently(self.spark, write_table, tables)
        if failures:
            raise failures[0]

    def _write_buckets(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        kept: list[str | None],
        passthrough_df: DataFrame | None = None,
    ) -> None:
        path = f"{self.path}/{table}"
        bucket_expr = f"{_bucket(key, len(kept))} AS bucket"
        # Unlike repartition, the rebalance hint lets AQE split a bucket skewed by a hot key.
        df = rows.selectExpr("*", bucket_expr).hint("rebalance", "bucket")
        if passthrough_df is not None:
            df = df.unionByName(
                passthrough_df.selectExpr("*", bucket_expr), allowMissingColumns=True
            )
        df.write.partitionBy("bucket").parquet(path, compression=COMPRESSION)
        written = set(Location(self.spark, path).names("bucket=*"))
        buckets = [
            self.name if f"bucket={n}" in written else name
            for n, name in enumerate(kept)
        ]
        versions = sorted({self.name, *filter(None, buckets)})
        schema = rows.schema.jsonValue()
        self._record(table, TableEntry(versions, 1, schema, "parquet", key, buckets))

    def _record(self, table: str, entry: TableEntry) -> None:
        self.tables[table] = entry
        self._opened.pop(table, None)
        self.written_at[table] = time.monotonic()
        self.folder.on_table(table)


class VersionedFolder:
    """The published versions of one set of tables.

    The ``on_table`` callback receives the table name after each write. If it raises, the version
    is not published.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_table: Callable[[str], None] = lambda table: None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.on_table = on_table

    @contextmanager
    def publish(
        self, base_version: Version | None = None, **properties: Any
    ) -> Iterator[Draft]:
        """Yield a draft that is committed if the block succeeds and deleted otherwise.

        Pass the current version as ``base_version``, if known, to avoid a directory listing.
        """
        draft = Draft(self, base_version or self.current(), properties)
        try:
            yield draft
            tables = {
                name: asdict(entry) for name, entry in sorted(draft.tables.items())
            }
            manifest = {"properties": draft.properties, "tables": tables}
            self._manifest(draft.name).create_text(json.dumps(manifest))
        except BaseException:
            Location(self.spark, draft.path).remove()
            raise
        draft.previous = None
        log.info("published %s", draft.path)

    def current(self) -> Version | None:
        """Return the latest version, ignoring directories that killed jobs left with no manifest."""
        published = (
            name for name in reversed(self._names()) if self._manifest(name).exists()
        )
        name = next(published, None)
        return self.version(name) if name else None

    def require(self, *tables: str) -> Version:
        """Return the current version, raising if there is none or it lacks any of ``tables``."""
        version = self.current()
        if version is None:
            raise MissingInputError(f"nothing is published in {self.path}")
        return version.require(*tables)

    def version(self, name: str) -> Version:
        location = self._manifest(name)
        if not location.exists():
            raise MissingInputError(f"{self.path} has no version {name}")
        manifest = json.loads(location.read_text())
        tables = {
            table: TableEntry(**entry) for table, entry in manifest["tables"].items()
        }
        return Version(self, name, tables, manifest["properties"])

    def superseded(self) -> list[str]:
        """List older directories that the current version no longer references, for cleanup."""
        current = self.current()
        if current is None:
            return []
        in_use = {name for entry in current.tables.values() for name in entry.versions}
        obsolete = (
            name for name in self._names() if name < current.name and name not in in_use
        )
        return [f"{self.path}/{name}" for name in obsolete]

    def _names(self) -> list[str]:
        return Location(self.spark, self.path).names("v[0-9]*-*")

    def _manifest(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}/{MANIFEST}")
