"""File and folder utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def count_files(spark: SparkSession, location: str) -> int:
    """Count the files under a folder recursively."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getFileCount()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def move_folder(spark: SparkSession, location: str, target: str) -> None:
    """Move a folder within the same file system. The target must not already exist."""
    (file_system, path), (_, new_path) = resolve_hadoop_path(
        spark, location
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(new_path.getParent())
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise OSError(f"could not move {location} to {target}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write bytes to a small file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(content)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, location).decode()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a single UTF-8 file."""
    write_bytes(spark, location, text.encode())
