"""Ranking, running sums and lag for groups too large for a single task.

A window function sorts each group in one task. Here each group is split into ordered range
partitions, windows run within each partition, and one summary row per partition carries state
across the boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions.columns import ColumnOrName
from wiretone.workspace import checkpoint

_PARTITION_ID_COL = "_slice"
_CARRY_COL = "_carried"


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit in each map task, so skewed groups shrink before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version_cols` in each group."""
    return top_k(df, keys, [F.desc(name) for name in version_cols], 1, "_rank").drop(
        "_rank"
    )


def filter_newer_records(
    df: DataFrame, existing_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is absent from `existing_df` or has a lower version there."""
    existing_versions = existing_df.select(
        F.col(key).alias("_key"), F.struct(*version_cols).alias("_stored")
    )
    is_stale = (F.col(key) == F.col("_key")) & (
        F.struct(*version_cols) <= F.col("_stored")
    )
    return df.join(existing_versions, is_stale, "left_anti")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    slice_no: Column | None = None,
) -> DataFrame:
    """Add a running total per group for each of `sums`, including the current row.

    The keys must not be null, and `order` must be unique within a group. `slice_no` is a partition
    number that must be non-decreasing along `order`; if omitted, evenly sized range partitions are
    determined by sampling.
    """
    partitioned = (
        _range_partition(df, keys, order)
        if slice_no is None
        else df.withColumn(_PARTITION_ID_COL, slice_no)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_PARTITION_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_totals = partitioned.groupBy(*keys, _PARTITION_ID_COL).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets = (
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in sums
    )
    carry_df = partition_totals.select(
        *keys, _PARTITION_ID_COL, F.struct(*offsets).alias(_CARRY_COL)
    )

    partition_window = Window.partitionBy(*keys, _PARTITION_ID_COL).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.col(_CARRY_COL)[name] + F.sum(value).over(running_window)
        for name, value in sums.items()
    }
    return (
        partitioned.join(carry_df, [*keys, _PARTITION_ID_COL])
        .withColumns(running_sums)
        .drop(_PARTITION_ID_COL, _CARRY_COL)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the `columns` of the preceding row in the group, or null.

    The keys must not be null, and the ascending `order` must be unique within a group.
    """
    partitioned = _range_partition(df, keys, order)
    values = F.struct(*columns)
    last_rows = partitioned.groupBy(*keys, _PARTITION_ID_COL).agg(
        F.max_by(values, F.struct(*order)).alias("last")
    )
    previous_last_row = F.lag("last").over(
        Window.partitionBy(*keys).orderBy(_PARTITION_ID_COL)
    )
    carry_df = last_rows.select(
        *keys, _PARTITION_ID_COL, previous_last_row.alias(_CARRY_COL)
    ).dropna(subset=_CARRY_COL)

    partition_window = Window.partitionBy(*keys, _PARTITION_ID_COL).orderBy(*order)
    return (
        partitioned.join(carry_df, [*keys, _PARTITION_ID_COL], "left")
        .withColumn(
            "previous", F.coalesce(F.lag(values).over(partition_window), _CARRY_COL)
        )
        .drop(_PARTITION_ID_COL, _CARRY_COL)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    # Range bounds are resampled each time the plan runs; checkpoint to keep partition IDs stable.
    partitioned = df.repartitionByRange(*keys, *order)
    return checkpoint(partitioned.withColumn(_PARTITION_ID_COL, F.spark_partition_id()))
