"""Files in the cluster's shared folder, written whole by tasks that may run more than once."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    path = re.sub(r"^file:/*", "/", path)
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


@contextmanager
def written_whole(path: str):
    """A stream to a new file that appears under its name only when complete.

    Two attempts of one task write different files; the last to finish gives the
    name, and both have the same content.
    """
    store, name = file_system(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    draft = f"{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, name)
