"""Direct file I/O from tasks, for formats that Spark has no writer for.

I/O goes through PyArrow's file systems, so the folder must be a URI that every executor can reach: a shared mount, HDFS
or an object store. Credentials come from the executor's environment, not from Spark's Hadoop configuration.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from termgrid.sources import files

MAX_SHIPPED_BYTES = 32 << 30


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that must not exist yet, and return its fully qualified URI for use in tasks."""
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return files.qualify_path(spark, folder)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://"))


def share(
    spark: SparkSession, folder_uri: str, max_bytes: int = MAX_SHIPPED_BYTES
) -> None:
    """Make a folder's files available for workers to memory-map. Its name must be unique within the application.

    Files on a shared mount are mapped in place. For any other storage, Spark copies them to each executor's disk,
    unless they exceed `max_bytes`, which raises `ValueError`.
    """
    if folder_uri.startswith("file:"):
        return
    if (size := files.total_bytes(spark, folder_uri)) > max_bytes:
        raise ValueError(
            f"{folder_uri} has {size} bytes, too many to copy to every executor; put it on a shared mount"
        )
    spark.sparkContext.addFile(folder_uri, recursive=True)


def get_local_folder(folder_uri: str) -> str:
    """Return the executor-local path of a folder distributed with `share`."""
    return (
        resolve_filesystem(folder_uri)[1]
        if folder_uri.startswith("file:")
        else SparkFiles.get(folder_uri.rpartition("/")[2])
    )


@contextmanager
def whole_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so task failures and retries leave no partial or duplicate output."""
    file_system, folder = resolve_filesystem(folder_uri)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")
