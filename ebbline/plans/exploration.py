"""Exploratory reports on raw lines, products and labelled customers, singly and all at once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import audits, cleaning, cohorts, distributions
from ebbline.operators.joins import union_by_name
from ebbline.operators.products import attach_segments
from ebbline.operators.quantiles import box_stats, melt
from ebbline.plans.inputs import (
    customer_matrix,
    read_raw_lines,
    read_segment_lookup,
    materialize_product_profiles,
)
from ebbline.schemas import LABEL, LINE_SCHEMA
from ebbline.session import run_in_parallel
from ebbline.sources.tables import create_literal_table, write_table
from ebbline.sources.workspace import materialize, output_folder, releases_scratch

PRODUCT_BINS = {"total_quantity": 50, "avg_price": 50, "log_qty": 30, "log_price": 30}
RECENCY_BINS = 40
SCATTER_BINS = 50
MEDIAN_FEATURES = (
    "recency",
    "frequency",
    "lifetime_spend",
    "aov",
    "customer_tenure_days",
)
DENSITY_FEATURES = ("customer_tenure_days", "aov")
BOX_FEATURES = (
    "frequency",
    "lifetime_spend",
    "cluster_median_delta",
    "financial_momentum",
    "lifespan_consistency",
)
# Correlated with each other and with every segment's spend column.
CORRELATED_COLUMNS = (
    "recency",
    "frequency",
    "lifetime_spend",
    "total_line_items",
    "aov",
    "customer_tenure_days",
    "purchase_velocity",
    "return_frequency",
    "return_value_ratio",
    "cluster_median_delta",
    "financial_momentum",
    "lifespan_consistency",
    "is_churned",
)


def _load_standard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standard_lines(read_raw_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw lines."""
    return audits.null_profile(read_raw_lines(spark, data_dir).select(*LINE_SCHEMA))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of known customers that were delivered more than once."""
    lines = cleaning.normalize_missing(read_raw_lines(spark, data_dir))
    return audits.find_duplicates(cleaning.drop_anonymous(lines))


def describe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw quantities and prices, overall and for returns."""
    return audits.describe_lines(read_raw_lines(spark, data_dir))


def nonstandard_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stock codes that are not products, and which of them cleaning lets through."""
    return audits.nonstandard_codes(read_raw_lines(spark, data_dir))


def return_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of gross product sales that returns take back, before any repair."""
    return audits.return_leakage(
        cleaning.catalog_lines(read_raw_lines(spark, data_dir))
    )


def line_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give exact percentiles of sale line values, up to the 99.95th."""
    return audits.tail_percentiles(_load_standard_lines(spark, data_dir))


def approx_line_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of line quantity and value from sketches, without sorting."""
    return audits.approx_line_percentiles(_load_standard_lines(spark, data_dir))


def line_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give box-plot figures of quantity and value for sales and for returns."""
    return audits.line_box_stats(_load_standard_lines(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 99.95th percentiles of quantity and value, and count the lines above them."""
    return audits.outlier_fences(_load_standard_lines(spark, data_dir))


def _product_histograms(profiles: DataFrame) -> DataFrame:
    return distributions.histograms(profiles, PRODUCT_BINS).withColumnRenamed(
        "n", "products"
    )


def _product_densities(profiles: DataFrame) -> DataFrame:
    return distributions.densities(
        melt(profiles, [], list(PRODUCT_BINS), "measure"), ["measure"]
    )


def product_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin products by volume and price, raw and logged, to show why clustering needs the logs."""
    return _product_histograms(materialize_product_profiles(spark, data_dir))


def product_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw smooth curves of product volume and price, raw and logged."""
    return _product_densities(materialize_product_profiles(spark, data_dir))


def scatter_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by quantity and value, and products by volume and price, on 50 by 50 grids.

    Sales and returns each have their own axes. Products are on logarithmic axes that all segments
    share.
    """

    def lines() -> DataFrame:
        quantity = F.col("quantity")
        value = F.col("monetary_value")
        sold = cleaning.is_sale()
        traded = _load_standard_lines(spark, data_dir).filter(quantity != 0)
        points = traded.select(
            F.lit("lines").alias("chart"),
            F.when(sold, "sale").otherwise("return").alias("series"),
            F.abs(quantity.cast("double")).alias("x"),
            F.when(sold, value).otherwise(F.abs(value)).alias("y"),
        )
        axes = ["chart", "series"]
        return distributions.scatter_grid(materialize(points), axes, [], SCATTER_BINS)

    def products() -> DataFrame:
        profiles = materialize_product_profiles(spark, data_dir)
        lookup = read_segment_lookup(spark, data_dir)
        points = attach_segments(profiles, lookup).select(
            F.lit("products").alias("chart"),
            F.col("segment").cast("string").alias("series"),
            F.log10("total_quantity").alias("x"),
            F.log10("avg_price").alias("y"),
        )
        return distributions.scatter_grid(points, ["chart"], ["series"], SCATTER_BINS)

    return union_by_name(run_in_parallel(spark, [lines, products]))


def _recency_histogram(customers: DataFrame) -> DataFrame:
    bins = distributions.histograms(
        cohorts.filter_labelled(customers), {"recency": RECENCY_BINS}, [LABEL]
    )
    return bins.drop("measure").withColumnRenamed("n", "customers")


def _medians_by_label(customers: DataFrame) -> DataFrame:
    return cohorts.medians_by_label(customers, MEDIAN_FEATURES)


def _feature_box_stats(customers: DataFrame) -> DataFrame:
    return box_stats(
        cohorts.feature_values(customers, BOX_FEATURES), ["feature", LABEL]
    )


def _feature_densities(customers: DataFrame) -> DataFrame:
    values = cohorts.feature_values(customers, DENSITY_FEATURES)
    return distributions.densities(values, ["feature", LABEL], margin=3.0)


def _feature_correlations(customers: DataFrame) -> DataFrame:
    spends = [name for name in customers.columns if name.startswith("spend_cluster_")]
    return distributions.correlations(customers, [*CORRELATED_COLUMNS, *spends])


# The reports that can be made of any customer dataset.
CUSTOMER_REPORTS = {
    "class_balance": cohorts.class_balance,
    "recency_histogram": _recency_histogram,
    "medians_by_label": _medians_by_label,
    "feature_box_stats": _feature_box_stats,
    "feature_densities": _feature_densities,
    "feature_correlations": _feature_correlations,
}


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and active customers, with the weights that even them out in training."""
    return cohorts.class_balance(customer_matrix(spark, data_dir))


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin churned and active customers by their days of silence, on the same edges."""
    return _recency_histogram(customer_matrix(spark, data_dir))


def medians_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the typical churned customer with the typical active one."""
    return _medians_by_label(customer_matrix(spark, data_dir))


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give box-plot figures of five behaviour features for each label."""
    return _feature_box_stats(customer_matrix(spark, data_dir))


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw smooth curves of tenure and order value for each label."""
    return _feature_densities(customer_matrix(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the main features, segment spends and the label, to expose collinearity."""
    return _feature_correlations(customer_matrix(spark, data_dir))


def return_friction_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how churn rises or falls with the frequency and weight of a customer's returns."""
    return cohorts.return_friction(customer_matrix(spark, data_dir))


@releases_scratch
def exploratory_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sixteen exploratory reports, each under its own name, and count their rows.

    The priced lines and the product profiles are computed once for all reports that use them.
    """
    out = output_folder(spark, out_dir, "exploratory_report")
    # Both inputs are checked before the first report is replaced.
    read_raw_lines(spark, data_dir)
    customer_matrix(spark, data_dir)

    def publish(name: str, build: Callable[..., DataFrame], *source) -> tuple[str, int]:
        return name, write_table(build(*source), f"{out}/{name}").count()

    def publish_all(
        reports: dict[str, Callable[..., DataFrame]], *source
    ) -> list[tuple[str, int]]:
        return run_in_parallel(
            spark, [partial(publish, *item, *source) for item in reports.items()]
        )

    def on_lines() -> list[tuple[str, int]]:
        reports = {
            "line_value_percentiles": audits.tail_percentiles,
            "line_box_stats": audits.line_box_stats,
            "outlier_fences": audits.outlier_fences,
        }
        sizes = _load_standard_lines(spark, data_dir).select(
            "quantity", "monetary_value"
        )
        return publish_all(reports, materialize(sizes))

    def on_products() -> list[tuple[str, int]]:
        reports = {
            "product_histograms": _product_histograms,
            "product_densities": _product_densities,
        }
        return publish_all(reports, materialize_product_profiles(spark, data_dir))

    def on_inputs() -> list[tuple[str, int]]:
        jobs = (
            null_profile,
            duplicate_report,
            describe_lines,
            nonstandard_codes,
            return_leakage,
            class_balance,
            recency_histogram,
            medians_by_label,
            feature_box_stats,
            feature_densities,
            feature_correlations,
        )
        return publish_all({job.__name__: job for job in jobs}, spark, data_dir)

    groups = run_in_parallel(spark, [on_products, on_lines, on_inputs])
    written = sorted(report for group in groups for report in group)
    return create_literal_table(
        spark, written, {"report": "string", "row_count": "bigint"}
    )
