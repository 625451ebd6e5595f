"""Small objects read and written from within tasks, on a file system that all tasks share.

Plain paths and ``file:`` name a mounted folder; ``hdfs://``, ``s3://`` and
``gs://`` go through pyarrow.  Any other scheme is refused with a
``ValueError``, rather than written to a task's own disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from tidepool.session import is_local, local_path, materialize, ship_code


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), local_path(path)) if is_local(path) else fs.FileSystem.from_uri(path)


@contextmanager
def new_object(path: str) -> Iterator[IO[bytes]]:
    """A stream whose content is written under a temporary name and moved into place at the end."""
    store, target = _resolve(path)
    store.create_dir(target.rpartition("/")[0], recursive=True)
    temporary = f"{target}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(temporary) as out:
        yield out
    store.move(temporary, target)


def put_object(path: str, data: bytes) -> None:
    """Write one object under a temporary name and move it into place."""
    with new_object(path) as out:
        out.write(data)


def open_object(path: str) -> IO[bytes] | None:
    """A stream of the object's bytes, or None if there is none."""
    store, target = _resolve(path)
    if store.get_file_info(target).type != fs.FileType.File:
        return None
    return store.open_input_stream(target)


def get_object(path: str) -> bytes | None:
    """The object's bytes, or None if there is none."""
    stream = open_object(path)
    if stream is None:
        return None
    with stream:
        return stream.read()


def write_folders(rows: DataFrame, key: str, root: str) -> DataFrame:
    """Write the rows of each value of the integer column ``key`` as Parquet to a folder ``<root>/<key>=<value>``.

    Returns (key, error): a folder that can't be written has the reason there, and
    doesn't stop the others.  Many small folders cost little, since each is one
    object written by one task.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)).tolist()
            for start, end in zip(edges, [*edges[1:], len(keys)]):
                yield int(keys[start]), batch.slice(start, end - start).drop_columns([key])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None]]:
        for value, group in groupby(pieces(batches), itemgetter(0)):
            first = next(group)[1]
            try:
                with new_object(f"{root}/{key}={value}/rows.parquet") as out, pq.ParquetWriter(out, first.schema) as file:
                    file.write_batch(first)
                    for _, piece in group:
                        file.write_batch(piece)
                yield value, None
            except OSError as exc:
                yield value, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = written(batches)
        while held := list(islice(found, 1000)):
            values, errors = zip(*held)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()), pa.array(errors, pa.string())], [key, "error"])

    ship_code(rows.sparkSession)
    # The number of partitions is given, since small ones would otherwise be merged into one task that writes every folder.
    parts = 4 * rows.sparkSession.sparkContext.defaultParallelism
    spread = rows.repartition(parts, key).sortWithinPartitions(key)
    return materialize(spread.mapInArrow(run, f"`{key}` long, error string"), "written-folders")
