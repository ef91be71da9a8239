"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from partsflow.sources.filesystem import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="partsflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under a per-application directory, which can be cleaned up after the application ends."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/partsflow/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    The files also give the optimizer accurate size statistics, as estimates degrade after a few joins.
    """
    return _materialize_to_path(df, new_scratch_path(df.sparkSession))


def _materialize_to_path(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A context manager that stores intermediate results and deletes them on exit.

    Each write also cleans up its upstream shuffle files, so a multi-step job needs disk space
    for its largest step rather than for all steps combined.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem, scratch_path = resolve_path(self._spark, self._folder)
        filesystem.delete(scratch_path, True)

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` to files that are deleted when the context exits."""
        return self._write(df, f"{self._folder}/{uuid.uuid4().hex}", *partition_by)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to files that are retained after the context exits."""
        return self._write(df, new_scratch_path(self._spark))

    def _write(self, df: DataFrame, path: str, *partition_by: str) -> DataFrame:
        original_value = self._spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return _materialize_to_path(df, path, *partition_by)
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)
