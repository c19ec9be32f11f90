"""Atomic publishing of versioned snapshots, so readers never see partial output.

Each run writes a new snapshot directory (``edition-000001``, ``edition-000002``, ...) and adds a
completion marker as its last step. Readers use the latest complete snapshot. A run never deletes
another run's files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vacancylake.operators.checksums import checksum
from vacancylake.sources.files import Folder, OwnedFolder

_SNAPSHOT_PREFIX = "edition-"
_COMPLETE = "_COMPLETE"


def publish_snapshot(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    read: Callable[[str], DataFrame],
) -> DataFrame:
    """Publish the output of ``write`` as the current snapshot and return it, loaded with ``read``.

    Publishing is idempotent: if the new snapshot has the same checksum as the current one, it is
    deleted and the current one is returned.
    """
    previous_path = _find_latest_complete_snapshot(Folder(spark, path))
    snapshot = _next_snapshot_folder(spark, path)
    write(snapshot.path)
    if previous_path and checksum(read(previous_path)) == checksum(read(snapshot.path)):
        snapshot.remove()
        return read(previous_path)
    snapshot.create_text(_COMPLETE, "")
    return read(snapshot.path)


def get_current_snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete snapshot."""
    if snapshot_path := _find_latest_complete_snapshot(Folder(spark, path)):
        return snapshot_path
    raise FileNotFoundError(f"No complete edition in {path}")


def _list_snapshots(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(_SNAPSHOT_PREFIX)]


def _find_latest_complete_snapshot(folder: Folder) -> str | None:
    complete_snapshots = (
        name
        for name in reversed(_list_snapshots(folder))
        if folder.has(f"{name}/{_COMPLETE}")
    )
    return next((f"{folder.path}/{name}" for name in complete_snapshots), None)


def _next_snapshot_folder(spark: SparkSession, path: str) -> OwnedFolder:
    folder = Folder(spark, path)
    latest_number = max(
        (int(name.removeprefix(_SNAPSHOT_PREFIX)) for name in _list_snapshots(folder)),
        default=0,
    )
    return OwnedFolder(
        spark, f"{folder.path}/{_SNAPSHOT_PREFIX}{latest_number + 1:06d}"
    )
