"""Binary files that tasks write to, and read from, a shared folder.

Paths are those that Spark uses (a local path or a URI that Arrow's file systems
know).  A file appears under its final name only when it is complete, so a task
that is lost or runs twice leaves no part of a file that a reader would find.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def new_file(folder: str, name: str):
    """A stream for ``name`` in ``folder``, which is made if it is missing."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=None) as stream:
        yield stream
    system.move(part, f"{path}/{name}")


def open_file(folder: str, name: str):
    """``name`` in ``folder``, open for reading anywhere."""
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")
