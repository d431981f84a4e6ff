"""Read and write plain files in the shared folder from inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3 ...), and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", location))
