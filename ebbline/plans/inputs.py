"""Loaders for input tables shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import cleaning, products
from ebbline.schemas import CUSTOMER, LINE_SCHEMA
from ebbline.sources.tables import read_input
from ebbline.sources.workspace import materialize


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_input(spark, data_dir, "invoice_lines")


def read_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current lookup from stock code to segment."""
    return read_input(spark, data_dir, "product_segments")


def customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature matrix: one row per customer, labelled where the outcome is known."""
    return read_input(spark, data_dir, "customer_matrix")


def load_segmented_lines(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = tuple(LINE_SCHEMA),
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Load cleaned lines with their segment. See `cleaning.clean` for ``columns``.

    ``lookup`` defaults to the current segment lookup. It is joined before the lines are
    materialized, so that later scans do not repeat the join.
    """
    lookup = read_segment_lookup(spark, data_dir) if lookup is None else lookup
    deduplicated = cleaning.prune_columns(
        cleaning.distinct_lines(read_raw_lines(spark, data_dir)), columns
    )
    segmented = products.attach_line_segments(deduplicated, lookup, stored=False)
    return cleaning.finalize_prices(segmented).select(
        *deduplicated.columns, "monetary_value", "segment"
    )


def materialize_product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product profiles for segmentation and materialize them for reuse."""
    lines = cleaning.clean(read_raw_lines(spark, data_dir), [CUSTOMER])
    return materialize(products.kept_profiles(lines))
