"""Binary files that tasks write and read, on whatever file system a path names."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame


# What Spark calls a store, and what it is called here.
_STORES = {"s3a": "s3", "s3n": "s3"}


def store_uri(path: str) -> str:
    """The path with its store named as outside Spark."""
    scheme, colon, rest = path.partition("://")
    return f"{_STORES.get(scheme, scheme)}://{rest}" if colon else path


def _at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_uri(path)) if ":/" in path else (fs.LocalFileSystem(), path)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """(path, stream) of a new file in ``folder``.

    Every attempt of a task writes a file of its own name, and a job goes by
    the names that its successful tasks return. What a lost executor leaves
    behind is therefore never read.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, place = _at(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    with system.open_output_stream(place, compression=None) as out:
        yield path, out


@contextmanager
def existing_file(path: str) -> Iterator[object]:
    """A file open for reading at any position."""
    system, place = _at(path)
    with system.open_input_file(place) as f:
        yield f


def spread(places: DataFrame, each: int, *by: str) -> DataFrame:
    """Rows that name parts of files, dealt to tasks of about ``each`` parts.

    Such rows are tiny but stand for much data. With a stated number of
    partitions, adaptive execution doesn't put them together in one task.
    """
    return places.repartition(places.count() // each + 1, *by)
