"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = _resolve_path(spark, location)
    return file_system.isFile(path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Return a file's content, or empty bytes if it does not exist."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return b""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a file, creating any missing parent folders."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
