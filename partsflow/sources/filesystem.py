"""Hadoop FileSystem helpers for directory operations that the DataFrame API does not cover."""

from functools import lru_cache

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    """Return the Hadoop ``Path`` class and configuration.

    Cached because looking up a JVM class by name is much slower than the calls made on it.
    """
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders of ``folder`` that contain a ``_SUCCESS`` marker."""
    filesystem, pattern = resolve_path(spark, f"{folder}/*/{SUCCESS_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern) or []
    ]
