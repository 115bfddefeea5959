"""Small-file I/O and folder listings on any file system that Spark can access.

Tables go through Spark's readers and writers. This module is for fixed-size artifacts: reports, models and markers.
"""

from __future__ import annotations

import json
import re
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"

# Matches the entries Spark writes to a table's folder: data files, markers, checksums and partition folders.
TABLE_ENTRY = re.compile(r"part-|[_.]|\w+=")

# Exceptions that indicate a missing, truncated or corrupt file, as opposed to an unreachable one.
DAMAGE_ERRORS = ("FileNotFoundException", "EOFException", "ChecksumException")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_bytes_if_valid(spark: SparkSession, path: str) -> bytes | None:
    """Return a file's content, or None if it is missing or the file system reports it as corrupt."""
    try:
        return read_bytes(spark, path)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in DAMAGE_ERRORS:
            return None
        raise


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file, creating parent folders as needed and overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def read_json_or_empty(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON object, returning an empty dict if the file is missing or invalid, as it may be after a crash."""
    try:
        document = json.loads(read_bytes_if_valid(spark, path) or b"{}")
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(
        spark,
        path,
        (json.dumps(document, indent=2, ensure_ascii=False) + "\n").encode(),
    )


def commit(spark: SparkSession, folder: str) -> None:
    """Write a folder's commit marker. Readers using `list_committed_folders` never see a partially written folder."""
    write_bytes(spark, f"{folder}/{COMMIT_MARKER}", b"")


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed folders directly under `parent`."""
    file_system, pattern = resolve_hadoop_path(spark, f"{parent}/*/{COMMIT_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    )


def children(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of all entries directly under `parent`, committed or not."""
    file_system, pattern = resolve_hadoop_path(spark, f"{parent}/*")
    return sorted(
        child.getPath().getName() for child in file_system.globStatus(pattern) or ()
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Reject an output path that contains anything other than a table, since overwriting would delete it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    if file_system.getFileStatus(hadoop_path).isFile() or not all(
        map(TABLE_ENTRY.match, children(spark, path))
    ):
        raise FileExistsError(f"{path} holds something other than an earlier table")


def next_numbered_folder(spark: SparkSession, parent: str) -> str:
    """Return a folder name that sorts after every numbered folder under `parent`, including uncommitted ones."""
    existing_numbers = [
        int(name) for name in children(spark, parent) if name.isdecimal()
    ]
    return f"{max(existing_numbers, default=0) + 1:06d}"
