"""Join and union helpers that handle null keys, hot keys and tables of unknown size."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.sources.workspace import materialize

MAX_BROADCAST_ROWS = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table on ``keys`` using null-safe equality.

    There is no broadcast hint, because lookups grow with the catalog: Spark broadcasts the lookup
    if it measures it as small and shuffles otherwise. Null-safe keys force a separate shuffle on
    each side, even right after an aggregation on the same key, which is the plan shape adaptive
    query execution needs to split a hot key across tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_materialized_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a materialized DataFrame and add a broadcast hint if it is within ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame without collecting it, then apply `broadcast_materialized_if_small`.

    Checking the size first avoids shuffling the large side of a join, which Spark would start
    doing before it knows the size of an aggregate.
    """
    return broadcast_materialized_if_small(materialize(df), max_rows)


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group statistics to each row, dropping rows whose group has none."""
    return lookup_join(df, broadcast_if_small(stats_df), keys, "inner")
