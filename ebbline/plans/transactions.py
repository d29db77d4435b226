"""Jobs that clean invoice lines and audit the dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import audits, cleaning, products
from ebbline.plans.inputs import read_raw_lines
from ebbline.schemas import CUSTOMER
from ebbline.sources.metrics import cleaning_counts, record_metrics, row_counts
from ebbline.sources.tables import write_table
from ebbline.sources.workspace import output_folder, releases_scratch

_PREVIEW_ORDER = (
    "invoice_ts",
    "invoice",
    "stock_code",
    "customer_id",
    "quantity",
    "price",
    "description",
    "country",
)


@releases_scratch
def clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw lines into transactions. Writes ``transactions`` and ``metrics``."""
    out = output_folder(spark, out_dir, "clean_transactions")
    raw = read_raw_lines(spark, data_dir)
    cleaned = write_table(cleaning.clean(raw), f"{out}/transactions")
    record_metrics(spark, out, cleaning_counts("clean", raw.count(), cleaned.count()))
    return cleaned


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest cleaned lines, breaking ties deterministically."""
    return audits.preview(
        cleaning.clean(read_raw_lines(spark, data_dir)), _PREVIEW_ORDER
    )


@releases_scratch
def cleaning_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the raw rows dropped and retained by each cleaning rule.

    Writes these ``counts``, and the dropped rows with their original values to ``quarantine``.
    """
    out = output_folder(spark, out_dir, "cleaning_audit")
    outcomes = audits.line_outcomes(read_raw_lines(spark, data_dir))
    write_table(
        outcomes.filter(F.col("outcome").isin(*audits.DROP_REASONS)),
        f"{out}/quarantine",
    )
    return write_table(audits.outcome_counts(outcomes), f"{out}/counts")


def extreme_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines dropped as outliers, to distinguish wholesale orders from entry errors."""
    return audits.outlier_lines(read_raw_lines(spark, data_dir))


def clean_standard_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter to catalog product lines and impute prices, keeping duplicates and outliers.

    Writes to ``metrics`` the number of known-customer lines dropped for a nonstandard stock code.
    """
    raw = read_raw_lines(spark, data_dir)
    dropped_count = (
        audits.nonstandard_codes(raw).agg(F.zeroifnull(F.sum("line_count"))).first()[0]
    )
    out = output_folder(spark, out_dir, "clean_standard_lines")
    record_metrics(spark, out, row_counts("clean", nonstandard_rows=dropped_count))
    return cleaning.standard_lines(raw)


def net_returned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer-product pairs whose returned quantity is at least the purchased quantity."""
    return products.net_returned_pairs(
        cleaning.clean(read_raw_lines(spark, data_dir), [CUSTOMER])
    )


def kept_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines used for segmentation, excluding fully returned purchases."""
    return products.drop_net_returned(cleaning.clean(read_raw_lines(spark, data_dir)))
