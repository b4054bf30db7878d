"""Files that tasks write and read themselves, in any store that pyarrow opens."""

from __future__ import annotations

import pyarrow.fs


def open_storage(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it; a bare path is a local or mounted one."""
    return pyarrow.fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
