"""File utilities for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_PUBLISHED = "_PUBLISHED"

# Inputs with more files than this are assumed to be large, which avoids a size lookup per file.
_MAX_FILES_TO_STAT = 512


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders of `folder` that have a commit marker."""
    return [
        name
        for name in list_entries(spark, folder)
        if exists(spark, f"{folder}/{name}/{_PUBLISHED}")
    ]


def get_input_bytes(df: DataFrame) -> float:
    """Return the total size of the input files of `df`, or infinity if they are unknown or too numerous."""
    spark, uris = df.sparkSession, df.inputFiles()
    if not 0 < len(uris) <= _MAX_FILES_TO_STAT:
        return float("inf")
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    to_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (to_path(to_uri(uri)) for uri in uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class ManagedFolder:
    """A uniquely named folder owned by the current run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def publish(self) -> None:
        """Write the commit marker so that `list_committed_folders` includes this folder."""
        touch(self._spark, f"{self.path}/{_PUBLISHED}")

    def discard(self) -> None:
        """Delete the folder and its contents."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
