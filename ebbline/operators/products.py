"""Product profiles used for segmentation, and the resulting segment lookup table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numbers import clip, stable_mean, stable_sum
from ebbline.operators.cleaning import is_return
from ebbline.operators.grouping import (
    partitioned_lookup_join,
    apply_per_group,
    materialize_partitioned,
)
from ebbline.operators.joins import lookup_join
from ebbline.schemas import CUSTOMER, SEGMENT_LOOKUP_SCHEMA, UNCLASSIFIED

CUSTOMER_PRODUCT_KEYS = [CUSTOMER, "stock_code"]
# Lookup rows hold only a stock code and a segment, so this limit is a few tens of megabytes.
MAX_BROADCAST_CODES = 500_000


def net_quantities(lines: DataFrame) -> DataFrame:
    """Compute net quantity (bought minus returned) and line counts per customer and product."""
    return lines.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
        F.zeroifnull(F.sum("quantity")).alias("net_quantity"),
        F.count("*").alias("line_count"),
        F.count_if(is_return()).alias("return_lines"),
    )


def _net_returned(lines: DataFrame) -> DataFrame:
    return net_quantities(lines).filter(F.col("net_quantity") <= 0)


def net_returned_pairs(lines: DataFrame) -> DataFrame:
    """Return the customer-product pairs whose net quantity is zero or negative."""
    return apply_per_group(lines, CUSTOMER_PRODUCT_KEYS, _net_returned)


def drop_net_returned(lines: DataFrame) -> DataFrame:
    """Keep all lines, including returns, of customer-product pairs with positive net quantity."""

    def filter_with_anti_join(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            _net_returned(df).select(*CUSTOMER_PRODUCT_KEYS),
            CUSTOMER_PRODUCT_KEYS,
            "left_anti",
        )

    def filter_with_window(df: DataFrame) -> DataFrame:
        net_quantity = F.sum("quantity").over(
            Window.partitionBy(*CUSTOMER_PRODUCT_KEYS)
        )
        return df.withColumn("_net", net_quantity).filter("_net > 0").drop("_net")

    return apply_per_group(
        lines,
        CUSTOMER_PRODUCT_KEYS,
        filter_with_anti_join,
        on_small_groups=filter_with_window,
    )


def with_log_features(profiles_df: DataFrame) -> DataFrame:
    """Add log-transformed volume and price to reduce the right skew from wholesale orders."""
    return profiles_df.withColumns(
        {"log_qty": F.log1p("total_quantity"), "log_price": F.log1p("avg_price")}
    )


def traded_profiles(lines: DataFrame) -> DataFrame:
    """Aggregate volume, mean price and value per product over all lines.

    Only products with positive volume and mean price are returned.
    """
    profiles_df = lines.groupBy("stock_code").agg(
        F.sum("quantity").alias("total_quantity"),
        stable_mean(F.col("price")).alias("avg_price"),
        stable_sum(F.col("monetary_value")).alias("total_monetary"),
        F.count("invoice").alias("transaction_count"),
    )
    return with_log_features(profiles_df.filter("total_quantity > 0 AND avg_price > 0"))


def kept_profiles(lines: DataFrame) -> DataFrame:
    """Aggregate volume, mean price and value per product, excluding fully returned purchases.

    Equivalent to profiling the output of `drop_net_returned`, but rolls up customer-product totals
    instead, so the lines are shuffled once and never joined.
    """
    agg_exprs = [
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("lines"),
        stable_sum(F.col("price")).alias("prices"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
        stable_sum(F.col("monetary_value")).alias("value"),
    ]
    pairs_df = apply_per_group(
        lines,
        CUSTOMER_PRODUCT_KEYS,
        lambda df: df.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(*agg_exprs),
    )
    mean_price = stable_sum(F.col("prices")) / F.sum("lines")
    net_positive_df = pairs_df.filter(F.col("quantity") > 0)
    profiles_df = net_positive_df.groupBy("stock_code").agg(
        F.sum("quantity").alias("total_quantity"),
        clip(mean_price, F.min("lowest"), F.max("highest")).alias("avg_price"),
        stable_sum(F.col("value")).alias("total_monetary"),
        F.sum("lines").alias("line_count"),
    )
    return with_log_features(profiles_df)


def _fill_missing_segment(df: DataFrame) -> DataFrame:
    return df.withColumn("segment", F.coalesce("segment", F.lit(UNCLASSIFIED)))


def attach_segments(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``segment`` by stock code, defaulting to -1 for codes missing from the lookup."""
    return _fill_missing_segment(
        lookup_join(df, lookup_df.select(*SEGMENT_LOOKUP_SCHEMA), ["stock_code"])
    )


def attach_line_segments(
    lines: DataFrame, lookup_df: DataFrame, stored: bool = True
) -> DataFrame:
    """Add segments like `attach_segments`, with task size independent of either table's size.

    A catalog too large to broadcast requires several scans of ``lines``, so in that case they are
    materialized first unless already ``stored``.
    """
    segments_df = lookup_df.select(*SEGMENT_LOOKUP_SCHEMA)
    if segments_df.count() <= MAX_BROADCAST_CODES:
        return attach_segments(lines, F.broadcast(segments_df))
    lines = lines if stored else materialize_partitioned(lines)
    return _fill_missing_segment(
        partitioned_lookup_join(lines, segments_df, ["stock_code"])
    )


def filter_classified(df: DataFrame) -> DataFrame:
    """Keep only rows whose product has a segment."""
    return df.filter(F.col("segment") != UNCLASSIFIED)


def summarize_segments(profiles_df: DataFrame) -> DataFrame:
    """Compute the product count and the mean and maximum volume and price per segment."""
    return profiles_df.groupBy("segment").agg(
        F.count("*").alias("product_count"),
        F.avg("total_quantity").alias("mean_qty"),
        F.max("total_quantity").alias("max_qty"),
        stable_mean(F.col("avg_price")).alias("mean_price"),
        F.max("avg_price").alias("max_price"),
    )


def diff_segment_lookup(lookup_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Merge assignments into a lookup, returning old and new segments and ``change_type``."""
    old, new = F.col("old_segment"), F.col("segment")
    existing_df = lookup_df.select("stock_code", new.alias("old_segment"))
    incoming_df = assignments_df.select(*SEGMENT_LOOKUP_SCHEMA).dropna()
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    return existing_df.join(incoming_df, "stock_code", "full").select(
        "stock_code",
        old,
        F.coalesce(new, old).alias("segment"),
        change_type.alias("change_type"),
    )
