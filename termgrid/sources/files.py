"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, with the file system scheme Spark would use."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _paths_from_statuses(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return the paths in a `FileStatus` array, fetched as one string to avoid several Py4J calls per entry."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return list(
        filter(
            None,
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0"),
        )
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        path.rpartition("/")[2]
        for path in _paths_from_statuses(spark, file_system.listStatus(hadoop_path))
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def partition_folders(
    spark: SparkSession, parent: str, folder: str, depth: int
) -> list[str]:
    """List the `column=value` partition directories `depth` levels below `parent/folder`, relative to `parent`."""
    if not depth:
        return [folder]
    file_system, pattern = resolve_hadoop_path(
        spark, f"{parent}/{folder}" + "/*=*" * depth
    )
    return sorted(
        "/".join(path.split("/")[-depth - 1 :])
        for path in _paths_from_statuses(spark, file_system.globStatus(pattern))
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a text file atomically by writing a hidden staging file and renaming it."""
    (file_system, staging_path), (_, target_path) = resolve_hadoop_path(
        spark, f"{folder}/_{name}"
    ), resolve_hadoop_path(spark, f"{folder}/{name}")
    write_text(spark, f"{folder}/_{name}", text)
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise OSError(f"Could not create {folder}/{name}")


def create_folder_atomically(
    spark: SparkSession, path: str, fill: Callable[[str], None]
) -> bool:
    """Atomically create a populated directory at `path` if absent, and return whether it was created.

    `fill` must write at least one file to a hidden staging directory, which is then renamed to `path`, or deleted
    if a concurrent writer committed first.
    """
    parent = path.rpartition("/")[0]
    staging_name = f"_pending-{uuid.uuid4().hex}"
    fill(f"{parent}/{staging_name}")
    if move_if_absent(spark, f"{parent}/{staging_name}", path):
        return True
    for staging_parent in (parent, path):
        file_system, staging_path = resolve_hadoop_path(
            spark, f"{staging_parent}/{staging_name}"
        )
        file_system.delete(staging_path, True)
    return False


def move_if_absent(spark: SparkSession, folder: str, path: str) -> bool:
    """Try to rename a hidden directory to `path`, and return whether it succeeded.

    Checking for existence first would race with concurrent writers. A rename never overwrites a non-empty directory:
    it either fails or moves the source inside the target, where it remains hidden.
    """
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, folder
    ), resolve_hadoop_path(spark, path)
    if file_system.rename(source, target):
        return not exists(spark, f"{path}/{source.getName()}")
    if not file_system.exists(target):
        raise OSError(f"Could not create {path}")
    return False
