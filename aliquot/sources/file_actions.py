"""Executor-side operations on individual files in a landing folder.

This module is shipped to executors with the tasks, so it must import nothing else from the package.
"""

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Object stores have high latency per request but support many concurrent requests.
REMOTE_CALLS_PER_TASK = 16

# File systems with atomic writes. Others get atomicity by renaming a temporary file.
ATOMIC_WRITE_FILESYSTEMS = ("s3", "gcs")

# File contents are much larger than their keys, so process a few at a time and flush by size.
FILES_PER_STEP = 4 * REMOTE_CALLS_PER_TASK
RESULT_BYTES = 2**20

# Chunk size for reading locally mounted files. The first chunk of each file is prefetched.
READ_BYTES = 2**16

NAMES_PER_BATCH = 10_000
LISTING_SCHEMA = pa.schema(
    {"object_key": pa.string(), "millis": pa.int64(), "size": pa.int64()}
)


def write(file_system: FileSystem, path: str, body: bytes) -> bool:
    """Create or replace a file atomically, so readers never see a partial write."""
    is_atomic = file_system.type_name in ATOMIC_WRITE_FILESYSTEMS
    write_path = (
        path if is_atomic else f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    )
    with file_system.open_output_stream(
        write_path, compression=None, metadata={"Content-Type": "application/json"}
    ) as stream:
        stream.write(body)
    if not is_atomic:
        file_system.move(write_path, path)
    return True


def read(file_system: FileSystem, path: str) -> bytes | None:
    """Return a file's contents, or None if it does not exist."""
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _open_if_exists(path: str | None) -> int | None:
    try:
        return None if path is None else os.open(path.encode(), os.O_RDONLY)
    except FileNotFoundError:
        return None


def _read_with_prefetch(paths: Iterable[str | None]) -> Iterator[bytes | None]:
    """Read locally mounted files like ``read``, prefetching all before blocking on any."""
    fds = []
    try:
        for path in paths:
            fds.append(fd := _open_if_exists(path))
            if fd is not None:
                os.posix_fadvise(fd, 0, READ_BYTES, os.POSIX_FADV_WILLNEED)
        for fd in fds:
            yield (
                None
                if fd is None
                else b"".join(iter(partial(os.read, fd, READ_BYTES), b""))
            )
    finally:
        for fd in set(fds) - {None}:
            os.close(fd)


def size(file_system: FileSystem, path: str) -> int | None:
    """Return a file's size in bytes, or None if it does not exist."""
    info = file_system.get_file_info(path)
    return info.size if info.type == FileType.File else None


def delete(file_system: FileSystem, path: str) -> bool:
    """Delete a file and return whether it existed."""
    try:
        file_system.delete_file(path)
    except FileNotFoundError:
        return False
    return True


def _list_files_in_shard(uri: str, shard_id: int, shares: int):
    """List one shard of a folder. Object store listings can't be split, so shard 0 lists all."""
    file_system, folder = FileSystem.from_uri(uri)
    if file_system.type_name != "local":
        yield from (
            file_system.get_file_info(FileSelector(folder)) if shard_id == 0 else ()
        )
        return
    with os.scandir(folder.encode()) as entries:
        for entry in entries:
            if zlib.crc32(entry.name) % shares == shard_id:
                yield file_system.get_file_info(entry.path.decode(errors="replace"))


def list_shares(uri: str, shares: int, batches):
    """Yield batches of file names, modification times and sizes for the shard IDs in ``batches``.

    ``shares`` is the total number of shards.
    """
    for shard_id in (
        value for batch in batches for value in batch.column(0).to_pylist()
    ):
        files = (
            info
            for info in _list_files_in_shard(uri, shard_id, shares)
            if info.type == FileType.File
        )
        rows = ((file.base_name, file.mtime_ns // 10**6, file.size) for file in files)
        for chunk in batched(rows, NAMES_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), LISTING_SCHEMA)


def apply(action, folder_uris: dict[str, str], result_type: pa.DataType, batches):
    """Run an action on batches of (destination, key, arguments). A null key yields a null result.

    Regardless of batch size, a task buffers at most ``RESULT_BYTES`` of content plus
    ``FILES_PER_STEP`` files.
    """
    folders = {name: FileSystem.from_uri(uri) for name, uri in folder_uris.items()}
    is_local = all(
        file_system.type_name == "local" for file_system, _ in folders.values()
    )

    def resolve_path(destination, key):
        return None if key is None else f"{folders[destination][1]}/{key}"

    def process_file(destination, key, *args):
        if key is None:
            return None
        return action(folders[destination][0], resolve_path(destination, key), *args)

    def process_chunk(*columns):
        if is_local and action is read and hasattr(os, "posix_fadvise"):
            return _read_with_prefetch(map(resolve_path, *columns))
        return (map if is_local else pool.map)(process_file, *columns)

    with ThreadPoolExecutor(REMOTE_CALLS_PER_TASK) as pool:
        for batch in batches:
            results, buffered_bytes = [], 0
            for start in range(0, len(batch[0]), FILES_PER_STEP):
                chunk = (
                    column.slice(start, FILES_PER_STEP).to_pylist() for column in batch
                )
                for result in process_chunk(*chunk):
                    if buffered_bytes >= RESULT_BYTES:
                        yield pa.array(results, result_type)
                        results, buffered_bytes = [], 0
                    results.append(result)
                    buffered_bytes += len(result) if isinstance(result, bytes) else 0
            yield pa.array(results, result_type)
