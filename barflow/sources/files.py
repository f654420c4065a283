"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class TempFolder:
    """A uniquely named temporary directory in ``parent``; the only kind this library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/{uuid4().hex}"

    def remove(self, child: str = "") -> None:
        """Recursively delete the directory, or only ``child`` if given."""
        fs, hadoop_path = _get_fs_and_path(self._spark, f"{self.path}/{child}")
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def move_into(spark: SparkSession, pattern: str, target_dir: str) -> None:
    """Move the files that match a glob pattern into ``target_dir``."""
    fs, target_path = _get_fs_and_path(spark, target_dir)
    for status in fs.globStatus(_get_fs_and_path(spark, pattern)[1]) or []:
        source_path = status.getPath()
        if not fs.rename(source_path, target_path.suffix(f"/{source_path.getName()}")):
            raise OSError(f"Could not move {source_path} into {target_dir}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
