"""Aggregations for histograms, scatter charts, density curves and correlation heatmaps."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import clip, normalize_double
from ebbline.operators.joins import (
    broadcast_materialized_if_small,
    lookup_join,
    join_group_stats,
)
from ebbline.operators.quantiles import melt
from ebbline.sources.tables import create_literal_table
from ebbline.sources.workspace import materialize

_DENSITY_FLOOR = 1e-12
_GRID_TOLERANCE = 1e-9
# Truncate the kernel at this many bandwidths; contributions beyond it are numerically negligible.
_KERNEL_CUTOFF = 12.0


def histograms(
    df: DataFrame, bins: Mapping[str, int], split_by: Sequence[str] = ()
) -> DataFrame:
    """Compute an equal-width histogram for each ``measure`` in ``bins``, with row counts in ``n``.

    All ``split_by`` groups share the same bin edges. Empty bins are included, and the last bin
    includes the maximum. A constant measure gets a range of width 1 centred on its value.
    """
    values_df = melt(df, split_by, list(bins), "measure")
    pad = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bins_by_measure = F.map_from_arrays(F.lit(list(bins)), F.lit(list(bins.values())))
    ranges_df = values_df.groupBy("measure").agg(
        (F.min("value") - pad).alias("low"),
        (F.max("value") + pad).alias("high"),
        bins_by_measure[F.col("measure")].alias("bins"),
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    num_bins = F.col("bins")
    position = F.floor(F.try_divide(num_bins * (F.col("value") - low), span))
    bin_index = F.least(position, num_bins - 1).cast("int")
    group_cols = ["measure", *split_by, "low", "high", "bins"]
    bin_no = F.col("bin_no")
    return (
        join_group_stats(values_df, ranges_df, ["measure"])
        .groupBy(*group_cols, bin_index.alias("bin_no"))
        .count()
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "filled"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), num_bins - 1)))
        .select(
            "measure",
            *split_by,
            "bin_no",
            (low + span * bin_no / num_bins).alias("low_edge"),
            (low + span * (bin_no + 1) / num_bins).alias("high_edge"),
            F.zeroifnull(F.try_element_at("filled", bin_no)).alias("n"),
        )
    )


def scatter_grid(
    points: DataFrame, facet_cols: Sequence[str], series_cols: Sequence[str], bins: int
) -> DataFrame:
    """Bin ``points`` by ``x`` and ``y``, returning the count and edges of each non-empty cell.

    Each ``facet_cols`` group has ``bins`` equal-width bins per axis, shared by all of its series.
    A range of near-zero width is first padded by 0.5 on each side.
    """
    points = points.dropna(subset=["x", "y"])
    extents, cells, edges = [], [], []
    for axis in ("x", "y"):
        pad = F.when(F.max(axis) - F.min(axis) <= _GRID_TOLERANCE, 0.5).otherwise(0.0)
        low, high = F.min(axis) - pad, F.max(axis) + pad
        extents += [low.alias(f"{axis}_start"), (high - low).alias(f"{axis}_span")]
        start, span, cell = (
            F.col(f"{axis}_{suffix}") for suffix in ("start", "span", "bin")
        )
        position = F.floor(
            F.try_divide(bins * (F.col(axis) - start), span) + _GRID_TOLERANCE
        )
        cells += [
            F.least(position, F.lit(bins - 1)).cast("int").alias(f"{axis}_bin"),
            start,
            span,
        ]
        edges += [
            (start + span * cell / bins).alias(f"{axis}_low"),
            (start + span * (cell + 1) / bins).alias(f"{axis}_high"),
        ]
    return (
        join_group_stats(points, points.groupBy(*facet_cols).agg(*extents), facet_cols)
        .groupBy(*facet_cols, *series_cols, *cells)
        .agg(F.count("*").alias("points"))
        .select(*facet_cols, *series_cols, "x_bin", "y_bin", *edges, "points")
    )


def densities(
    df: DataFrame, keys: Sequence[str], margin: float = 0.0, points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of ``value`` per group, using Scott's bandwidth.

    The grid extends ``margin`` bandwidths beyond the minimum and maximum. Kernel contributions are
    partially aggregated per grid point, so the raw values are not shuffled for the sum. Groups
    with fewer than two distinct values are omitted.
    """
    value, start, step, bandwidth = (
        F.col(name) for name in ("value", "start", "step", "bandwidth")
    )
    scott_bw = F.stddev_samp(value) * F.pow(F.count(value), -0.2)
    params_df = materialize(
        df.groupBy(*keys)
        .agg(
            scott_bw.alias("bandwidth"),
            (F.min(value) - margin * scott_bw).alias("start"),
            (
                (F.max(value) - F.min(value) + 2 * margin * scott_bw) / (points - 1)
            ).alias("step"),
            F.count(value).alias("n"),
            (F.min(value) < F.max(value)).alias("varies"),
        )
        .filter("varies")
    )
    first = F.greatest(
        F.floor((value - _KERNEL_CUTOFF * bandwidth - start) / step), F.lit(0)
    )
    last = F.least(
        F.ceil((value + _KERNEL_CUTOFF * bandwidth - start) / step), F.lit(points - 1)
    )
    x = start + step * F.col("point_no")
    distance = (x - value) / bandwidth
    kernel_sums_df = (
        lookup_join(df, broadcast_materialized_if_small(params_df), keys, "inner")
        .withColumn(
            "point_no", F.explode(F.sequence(first.cast("int"), last.cast("int")))
        )
        .groupBy(*keys, "point_no")
        .agg(F.sum(F.exp(-distance * distance / 2)).alias("mass"))
    )
    kernel_mean = F.col("mass") / F.col("n") / math.sqrt(2 * math.pi)
    grid_df = params_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    return grid_df.join(kernel_sums_df, [*keys, "point_no"], "left").select(
        *keys,
        "point_no",
        x.alias("x"),
        "bandwidth",
        F.when(kernel_mean >= _DENSITY_FLOOR, kernel_mean / bandwidth)
        .otherwise(0.0)
        .alias("density"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair, over the ``n`` rows where both have a value.

    Runs in a single pass and shuffles only the moments of each pair. ``r`` is null if either
    column is constant.
    """
    names = sorted(columns)
    a, b = F.col("a"), F.col("b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    remaining_values = F.slice("cells", F.col("i") + 2, len(names))
    stats_df = (
        df.select(
            F.array(*(normalize_double(F.col(name)) for name in names)).alias("cells")
        )
        .select("cells", F.posexplode("cells").alias("i", "a"))
        .select("i", "a", F.posexplode(remaining_values).alias("offset", "b"))
        .dropna()
        .groupBy("i", (F.col("i") + F.col("offset") + 1).alias("j"))
        .agg(F.count("*").alias("n"), F.when(both_vary, clip(r, -1.0, 1.0)).alias("r"))
    )
    pairs_df = create_literal_table(
        df.sparkSession,
        [(i, j, names[i], names[j]) for i, j in combinations(range(len(names)), 2)],
        {"i": "int", "j": "int", "feature_a": "string", "feature_b": "string"},
    )
    return pairs_df.join(stats_df, ["i", "j"], "left").select(
        "feature_a", "feature_b", F.zeroifnull("n").alias("n"), "r"
    )
