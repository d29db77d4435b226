"""Ordered computations over groups too large for one task.

A plain window sorts each group in a single task. These operators split a group into consecutive
slices, process them in parallel, and combine the results using one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.times import hour_bucket
from ebbline.operators.grouping import apply_per_group
from ebbline.operators.joins import join_group_stats
from ebbline.sources.workspace import materialize

_SLICE = "_slice"


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, count_cols: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive running sum (``<col>_through``) and total (``<col>_total``).

    Spark samples the data to choose range partition boundaries, so the slices are materialized to
    keep them consistent across both reads.
    """
    partitioned_df = df.repartitionByRange(*keys, order_by)
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))
    group_window = Window.partitionBy(*keys)
    slice_window = Window.partitionBy(*keys, _SLICE)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = slice_window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *keys,
            _SLICE,
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ),
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in count_cols
            ),
        )
    )
    running_sums = {
        f"{name}_through": F.col(f"_{name}") + F.sum(name).over(running_window)
        for name in count_cols
    }
    totals_df = join_group_stats(sliced_df, offsets_df, [*keys, _SLICE]).withColumns(
        running_sums
    )
    return totals_df.drop(_SLICE, *(f"_{name}" for name in count_cols))


def with_previous_timestamp(
    events_df: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Pair each distinct timestamp in a group with its predecessor, ``previous_ts``.

    The first timestamp of each group is dropped. Large groups are lagged within each clock hour
    and then across hours, so a task sorts at most one hour of the group, or one row per hour.
    """

    def lag_in_single_window(df: DataFrame) -> DataFrame:
        previous_ts = F.lag(ts_col).over(Window.partitionBy(*keys).orderBy(ts_col))
        return (
            df.distinct()
            .withColumn("previous_ts", previous_ts)
            .dropna(subset=["previous_ts"])
        )

    timestamps_df = events_df.select(*keys, ts_col).filter(F.col(ts_col).isNotNull())
    return apply_per_group(
        timestamps_df,
        keys,
        lambda df: _lag_by_hour_bucket(df.distinct(), keys, ts_col),
        lag_in_single_window,
    )


def _lag_by_hour_bucket(df: DataFrame, keys: Sequence[str], ts_col: str) -> DataFrame:
    hour_window = Window.partitionBy(*keys, hour_bucket(F.col(ts_col))).orderBy(ts_col)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = df.withColumns(
        {
            "previous_ts": F.lag(ts_col).over(hour_window),
            "_hour_end": F.max(ts_col).over(full_hour_window),
        }
    )
    first_in_hour_df = lagged_df.filter(F.col("previous_ts").isNull()).withColumn(
        "previous_ts",
        F.lag("_hour_end").over(Window.partitionBy(*keys).orderBy(ts_col)),
    )
    return (
        lagged_df.unionByName(first_in_hour_df)
        .filter(F.col("previous_ts").isNotNull())
        .drop("_hour_end")
    )
