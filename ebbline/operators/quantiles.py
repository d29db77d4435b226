"""Quantiles and related summary statistics for groups of any size.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. This module
uses a histogram to find the value range containing each target rank, and refines only those
ranges. That usually takes two passes, and the raw values are never sorted or shuffled.

Inputs must have a non-null ``value`` column, as produced by `melt`. An optional ``weight`` column
gives the frequency of each value.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numbers import normalize_double, stable_sum
from ebbline.operators.joins import (
    broadcast_materialized_if_small,
    lookup_join,
    union_by_name,
    join_group_stats,
)
from ebbline.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Ranges with at most this many rows are sorted in one task; larger ones are split into sub-bins.
MAX_SORT_ROWS = 500_000
_BINS_PER_RANGE = 4_096
_WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def melt(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], var_name: str
) -> DataFrame:
    """Unpivot ``value_cols`` into ``var_name`` and ``value`` columns, dropping nulls and NaNs."""
    doubles_df = df.select(
        *id_cols,
        *(normalize_double(F.col(column)).alias(column) for column in value_cols),
    )
    return doubles_df.unpivot(
        list(id_cols), list(value_cols), var_name, "value"
    ).dropna(subset=["value"])


def _weight(df: DataFrame) -> Column:
    return F.col("weight") if "weight" in df.columns else F.lit(1)


def materialize_value_counts(df: DataFrame) -> DataFrame:
    """Materialize distinct rows with their count as ``weight``, to avoid costly recomputation."""
    return materialize(df.groupBy(*df.columns).agg(F.count("*").alias("weight")))


def _log_bin(value: Column) -> Column:
    """Map a value to a non-decreasing log-scale bin index, with 256 bins per factor of e."""
    return F.signum(value) * F.rint(256 * F.asinh(F.abs(value) * 1e6))


def _quantile_position(level: float) -> tuple[Column, Column]:
    """Return the integer and fractional parts of ``level * (total - 1)``.

    Uses integer arithmetic so rounding errors cannot select the wrong rank.
    """
    ratio = Fraction(level).limit_denominator(1_000_000)
    scaled = f"((total - 1) * {ratio.numerator})"
    integer_part = F.expr(f"{scaled} div {ratio.denominator}")
    return integer_part, F.expr(f"{scaled} % {ratio.denominator}") / ratio.denominator


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("before")).between(0, F.col("n") - 1)


def _find_values_at_ranks(
    df: DataFrame, keys: Sequence[str], has_target_rank: Column
) -> DataFrame:
    """Find the values at the target ranks, returned in ``low``.

    Each range spans ``low`` to ``high`` and contains ``n`` of its group's ``total`` values;
    ``before`` counts the smaller values. Ranges containing a target rank are split iteratively
    until each holds a single distinct value.
    """
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    agg_exprs = [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(_weight(df)).alias("n"),
        F.count("*").alias("rows"),
    ]

    def select_target_ranges(ranges_df: DataFrame, *parent_cols: str) -> DataFrame:
        preceding_count = F.sum("n").over(
            Window.partitionBy(*keys, *parent_cols).orderBy("low")
        ) - F.col("n")
        targets_df = ranges_df.withColumn(
            "before", F.col("before") + preceding_count
        ).filter(has_target_rank)
        return materialize(targets_df.drop(*parent_cols))

    binned_df = df.withColumn("bin", _log_bin(value))
    initial_cols = {
        "before": F.lit(0),
        "total": F.sum("n").over(Window.partitionBy(*keys)),
    }
    range_dfs = [
        select_target_ranges(
            binned_df.groupBy(*keys, "bin").agg(*agg_exprs).withColumns(initial_cols)
        )
    ]
    sub_bin = F.when(F.col("rows") <= MAX_SORT_ROWS, value).otherwise(
        F.nanvl(F.rint((value - start) / (end - start) * _BINS_PER_RANGE), value)
    )
    while not (unresolved_df := range_dfs[-1].filter("low < high")).isEmpty():
        unresolved_df = broadcast_materialized_if_small(
            unresolved_df.withColumnsRenamed({"low": "start", "high": "end"})
        )
        in_range_df = lookup_join(
            binned_df, unresolved_df, [*keys, "bin"], "inner"
        ).filter(value.between(start, end))
        grouped = in_range_df.groupBy(
            *keys, "bin", "start", "before", "total", sub_bin.alias("part")
        )
        range_dfs.append(
            select_target_ranges(grouped.agg(*agg_exprs).drop("part"), "start")
        )
    return union_by_name(range_dfs).filter("low = high")


def quantiles(
    df: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size ``n`` and an exact, linearly interpolated quantile per level."""
    rank_conditions, quantile_exprs = [], []
    for name, level in levels.items():
        rank, fraction = _quantile_position(level)
        has_lower_rank, has_upper_rank = _contains_rank(rank), _contains_rank(
            rank + (fraction > 0).cast("int")
        )
        low, high = (
            F.max(F.when(condition, F.col("low")))
            for condition in (has_lower_rank, has_upper_rank)
        )
        interpolated = low + (high - low) * F.max(fraction)
        quantile_exprs.append(
            F.when(low == high, low).otherwise(interpolated).alias(name)
        )
        rank_conditions += [has_lower_rank, has_upper_rank]
    rank_values_df = _find_values_at_ranks(df, keys, reduce(or_, rank_conditions))
    return rank_values_df.groupBy(*keys).agg(F.max("total").alias("n"), *quantile_exprs)


def summarize(
    df: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute `quantiles`, ``mean``, population ``variance``, minimum and maximum per group.

    ``levels`` must include ``median``. Moments are centred on it, which avoids catastrophic
    cancellation and gives a constant group a variance of exactly 0.
    """
    offset = F.col("value") - F.col("median")
    weight = _weight(df)
    mean_offset = stable_sum(weight * offset) / F.col("n")
    return (
        join_group_stats(df, quantiles(df, keys, levels), keys)
        .groupBy(*keys, "n", *levels)
        .agg(
            (F.col("median") + mean_offset).alias("mean"),
            (
                stable_sum(weight * offset * offset) / F.col("n")
                - mean_offset * mean_offset
            ).alias("variance"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def box_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per group."""
    value = F.col("value")
    weight = _weight(df)
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = _WHISKER_IQR_MULTIPLIER * (q3 - q1)
    within_fences = value.between(
        q1 - fence_offset - _FENCE_TOLERANCE, q3 + fence_offset + _FENCE_TOLERANCE
    )
    return (
        join_group_stats(df, quantiles(df, keys, QUARTILES), keys)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.least(F.min(F.when(within_fences, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(within_fences, value)), q3).alias("whisker_high"),
            F.sum(F.when(within_fences, 0).otherwise(weight)).alias("outliers"),
        )
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], levels: Sequence[float], rank_error: float
) -> DataFrame:
    """Compute group size ``n`` and an unweighted quantile ``estimate`` per group and ``level``.

    Runs in a single pass, with a rank error of at most ``rank_error * n``. The sketch is
    configured for half that error to allow for rank rounding.
    """
    sketch = F.percentile_approx("value", list(levels), round(2 / rank_error))
    estimates_df = df.groupBy(*keys).agg(
        F.count("value").alias("n"), sketch.alias("estimate")
    )
    estimates_df = estimates_df.withColumn("level", F.lit(list(levels)))
    return estimates_df.select(*keys, "n", F.inline(F.arrays_zip("level", "estimate")))
