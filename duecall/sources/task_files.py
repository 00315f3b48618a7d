"""PyArrow helpers for tasks that read and write files directly on shared storage."""

import os
import re
import sys

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def qualify_path(path: str) -> str:
    """Return ``path`` with a URI scheme, so that it resolves identically on every node."""
    path = str(path).rstrip("/")
    return path if re.match(r"\w+:/", path) else f"file:{os.path.abspath(path)}"


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve the URI ``address`` to a file system and a path within it."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", address)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", address))
