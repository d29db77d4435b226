"""Skew-aware operations on high-cardinality keys, with task size independent of table size.

Spark sizes scan partitions by compressed bytes, so one task can read many millions of rows. If
nearly all keys are distinct, partial aggregation fills its memory without reducing the shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import lookup_join
from ebbline.session import small_scans
from ebbline.sources.workspace import materialize

GroupTransform = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 250_000
_SAMPLES_PER_TASK = 200


def _estimate_partitions_and_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, list[int]]:
    """Estimate the partition count and the hashes of hot keys (over half of ``ROWS_PER_TASK``)."""
    sample_df = df.sample(min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK), seed=42)
    hot_hash = F.when(F.col("count") > _SAMPLES_PER_TASK / 2, F.col("group"))
    counts_df = sample_df.groupBy(F.xxhash64(*keys).alias("group")).count()
    sample_size, hot_hashes = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.collect_list(hot_hash)
    ).first()
    return math.ceil(sample_size / _SAMPLES_PER_TASK), hot_hashes


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    on_small_groups: GroupTransform | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each key's rows independently.

    Rows are first repartitioned by key, with the partition count scaled to the input. Hot keys are
    not repartitioned, so ``transform`` can still partially aggregate them before any shuffle. The
    other keys may use ``on_small_groups``, a cheaper transform that must give the same result.

    Sizes are estimated from a sample. This only affects partitioning; every row is processed.
    """
    key_hash = F.xxhash64(*keys)
    num_partitions, hot_hashes = _estimate_partitions_and_hot_keys(df, keys)
    if num_partitions <= 1:
        return transform(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    small_groups_df = df.filter(~key_hash.isin(hot_hashes)).repartition(
        max(num_partitions, parallelism), *keys
    )
    result = (on_small_groups or transform)(small_groups_df)
    return (
        result.unionByName(transform(df.filter(key_hash.isin(hot_hashes))))
        if hot_hashes
        else result
    )


def partitioned_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left `lookup_join` two materialized tables when the lookup is too large to broadcast.

    Rows are repartitioned as in `apply_per_group`, regardless of the session's shuffle partition
    count, and a shuffle hash join avoids sorting them. Rows with hot keys are not shuffled; only
    the few lookup entries for those keys are broadcast.
    """
    estimated_partitions, hot_hashes = _estimate_partitions_and_hot_keys(df, keys)
    num_partitions = max(
        estimated_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    is_hot_key = F.xxhash64(*keys).isin(hot_hashes)

    def repartition_non_hot(side_df: DataFrame) -> DataFrame:
        # Wrap the join keys in a struct to make the comparison null-safe.
        return (
            side_df.filter(~is_hot_key)
            .withColumn("_key", F.struct(*keys))
            .repartition(num_partitions, "_key")
        )

    joined_df = repartition_non_hot(df).join(
        repartition_non_hot(lookup_df).drop(*keys).hint("shuffle_hash"), "_key", "left"
    )
    result = joined_df.drop("_key")
    hot_joined_df = lookup_join(
        df.filter(is_hot_key), F.broadcast(lookup_df.filter(is_hot_key)), keys
    )
    return result.unionByName(hot_joined_df) if hot_hashes else result


def materialize_partitioned(result: DataFrame) -> DataFrame:
    """`materialize` a repartitioned result, using small scan partitions to bound map task size."""
    with small_scans(result.sparkSession):
        return materialize(result)
