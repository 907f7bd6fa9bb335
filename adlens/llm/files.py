"""Files that tasks write themselves, in any store that PyArrow reaches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed(uri: str) -> Iterator:
    """Open a new file under a temporary name; it gets its own name once complete.

    A lost task leaves at most a temporary file, and its retry writes the same
    content under the same final name, so readers never see part of a file.
    """
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    temporary = f"{path}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(temporary, compression=None) as out:
        yield out
    store.move(temporary, path)


def write_manifest(folder: str, entries: list[dict]) -> None:
    """List the finished files of a folder; written last, it marks the folder complete."""
    with committed(f"{folder}/manifest.json") as out:
        out.write(json.dumps({"files": entries}).encode())


def read_manifest(folder: str) -> list[dict]:
    """The files that a finished job lists."""
    store, path = locate(f"{folder}/manifest.json")
    with store.open_input_stream(path) as f:
        return json.loads(f.read())["files"]
