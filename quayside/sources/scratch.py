"""Scratch storage for intermediate results that are reused and must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayside.session import default_settings
from quayside.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in the shared checkpoint directory, deleted when the application ends."""
    return files.create_temporary_folder(
        spark, _get_scratch_root(spark), f"quayside-{label}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch Parquet and return a DataFrame that reads it back.

    This truncates the lineage, freezes nondeterministic values, enables column pruning in later
    scans, and gives the planner accurate size statistics for choosing a join strategy.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, label))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable eager shuffle file cleanup for a block whose steps write their results to tables."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {setting: "true"})


class IterationCheckpoint:
    """Checkpoints a DataFrame between loop iterations, retaining only the latest copy."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint, which must not be read again."""
        folder = create_scratch_folder(rows.sparkSession, self._label)
        checkpoint_df = _store(rows, folder)
        if self._folder:
            files.remove_temporary_folder(rows.sparkSession, self._folder)
        self._folder = folder
        return checkpoint_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` within the context so its size is known. Lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
