"""Helpers for injecting job failures and checking which files a job modified."""

import pkgutil
from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(target, call=1):
    """Return a context manager that patches ``target`` to raise ``Stopped`` on the given call (1-based)."""
    original = pkgutil.resolve_name(target)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped(target)
        return original(*args, **kwargs)

    return patch(target, fail_or_delegate)


def get_file_mtimes(directory):
    """Map each file in a directory tree to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }
