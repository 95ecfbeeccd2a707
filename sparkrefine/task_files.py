"""Executor-side file access through PyArrow, since Python workers cannot call Hadoop's filesystem clients."""

import sys
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the URI schemes that PyArrow supports.
SUPPORTED_SCHEME_PATTERN = "^(?:file|hdfs|viewfs|s3a?|gs|abfss?):"


class FileSystemCache:
    """A task's cache of PyArrow filesystem clients, keyed by URI scheme and authority."""

    def __init__(self):
        self._roots: dict[tuple[str, str], tuple[FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        """Resolve a URI in ``_metadata.file_path`` format to a filesystem and a path within it."""
        scheme, authority, path, *_ = urlsplit(uri)
        if (scheme, authority) not in self._roots:
            self._roots[scheme, authority] = FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}://{authority}/"
            )
        fs, root = self._roots[scheme, authority]
        return fs, root.rstrip("/") + unquote(path)
