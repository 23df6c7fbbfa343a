"""Files that tasks read and write outside Spark's own readers and writers."""

from __future__ import annotations

import os
import re

from pyarrow import fs


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder: a plain path, ``file:/...``, ``file:///...`` or another URI."""
    local = re.fullmatch(r"file:/{1,3}([^/].*)?", folder)
    if local:
        return fs.LocalFileSystem(), f"/{local[1] or ''}"
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)
