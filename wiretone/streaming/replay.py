"""Run streaming jobs from an inbox directory and backfill them from a stored table."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wiretone.streaming.job import StreamJob


def read_inbox_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream the Parquet files arriving in `path`, in micro-batches of at most `batch_bytes`."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_periods: int
) -> Iterator[DataFrame]:
    """Split `df` into consecutive periods of similar row count by a non-null timestamp column."""
    fractions = [i / n_periods for i in range(1, n_periods + 1)]
    quantiles = (
        df.agg(F.percentile_approx(F.unix_micros(arrival_col), fractions)).first()[0]
        or []
    )
    boundaries = [
        F.timestamp_micros(F.lit(micros)) for micros in sorted(set(quantiles[:-1]))
    ]
    for start, end in pairwise([None, *boundaries, None]):
        period_df = df if start is None else df.filter(F.col(arrival_col) > start)
        yield period_df if end is None else period_df.filter(F.col(arrival_col) <= end)


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_col: str,
    n_runs: int = 3,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay stored rows through a new job in arrival order and return its results.

    Each period is written to the job's inbox and processed in a separate run that resumes from the
    previous run's checkpoint, as a scheduled job would.
    """
    inbox = f"{job.folder}/inbox"
    for period_df in split_by_arrival_time(df, arrival_col, n_runs):
        period_df.write.mode("append").parquet(inbox)
        job.catch_up(read_inbox_stream(job.spark, inbox, df.schema), state_partitions)
    return job.results()
