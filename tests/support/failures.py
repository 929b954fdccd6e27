"""Helpers for injecting mid-job failures and inspecting the files left on disk."""

from __future__ import annotations

from pathlib import Path

from creelhouse.storage.versions import VersionedFolder


class InjectedFailure(RuntimeError):
    pass


def failing_after(table: str, folder: VersionedFolder) -> VersionedFolder:
    """Return a handle to the same folder that fails to publish after writing ``table``."""

    def on_table_written(written_table: str) -> None:
        if written_table == table:
            raise InjectedFailure(table)

    return VersionedFolder(folder.spark, folder.path, on_table_written)


def read_all_files(path: str | Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in Path(path).rglob("*") if file.is_file()}
