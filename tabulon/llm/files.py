"""Plain files in the shared folder, read and written by tasks."""

from __future__ import annotations

from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, object store) and the path inside it."""
    return fs.FileSystem.from_uri(path)
