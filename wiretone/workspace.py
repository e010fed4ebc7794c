"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.wiretone.outputDir"

_CACHED_ROWS_PER_PARTITION = 10_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wiretone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/wiretone-{app_id}/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str) -> str:
    """Return the output path for a named job's store, model or report.

    This is `name` under the `OUTPUT_SETTING` directory, or a scratch path if that is unset.
    """
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    return (
        scratch_path(spark, name)
        if output_dir is None
        else f"{output_dir.rstrip('/')}/{name}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. The path must not exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint `rows` as Parquet, so that readers of wide rows benefit from column pruning."""
    return write_and_read(rows, scratch_path(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def cached_by_key(rows: DataFrame, key: str) -> AbstractContextManager[DataFrame]:
    """Cache `rows` partitioned by `key` so windows, joins and aggregations on it skip shuffles."""
    checkpointed = checkpoint(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(cores, checkpointed.count() // _CACHED_ROWS_PER_PARTITION)
    return cached(checkpointed.repartition(n_partitions, key).sortWithinPartitions(key))
