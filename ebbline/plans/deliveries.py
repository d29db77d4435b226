"""Incremental batch and streaming jobs that keep stored tables up to date.

Rerunning a job with the same ``out_dir`` processes only data that has not yet been applied.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbline.models.classifiers import PLAIN_LOGISTIC, fit_and_save
from ebbline.operators import incremental
from ebbline.operators.archive import (
    LineArchive,
    backlog_and_newest_month,
    quarterly_deliveries,
)
from ebbline.plans.inputs import customer_matrix, read_raw_lines, read_segment_lookup
from ebbline.sources.files import exists
from ebbline.sources.workspace import output_folder, releases_scratch
from ebbline.streaming.base import stream_input
from ebbline.streaming.ingestion import LineRouter, WorkbookLoader
from ebbline.streaming.lapses import LapseAlerts
from ebbline.streaming.scoring import CustomerScorer
from ebbline.streaming.totals import CustomerActivity, DailyLeakage, ProductProfiles


@releases_scratch
def merge_line_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each quarterly delivery into ``lines``, the deduplicated table of raw lines."""
    output_path = output_folder(spark, out_dir, "merge_line_deliveries")
    raw_lines = read_raw_lines(spark, data_dir)
    archive = LineArchive(spark, f"{output_path}/lines")
    for delivery, batch_df in archive.pending(
        raw_lines, quarterly_deliveries(raw_lines)
    ):
        archive.merge(delivery, batch_df)
    return archive.ledger().withColumnRenamed("period_start", "quarter_start")


@releases_scratch
def upsert_customer_segment_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert spend per customer and segment from each quarter's new lines."""
    output_path = output_folder(spark, out_dir, "upsert_customer_segment_spend")
    segment_spend = incremental.SegmentSpendTable(spark, output_path)
    segment_spend.catch_up(
        read_raw_lines(spark, data_dir), read_segment_lookup(spark, data_dir)
    )
    return segment_spend.table.read()


def refresh_cleaned_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest month into the cleaned table and return the changed lines."""
    table = incremental.CleanedTable(
        spark, output_folder(spark, out_dir, "refresh_cleaned_table")
    )
    raw_lines = read_raw_lines(spark, data_dir)
    deliveries = backlog_and_newest_month(raw_lines)
    table.catch_up(raw_lines, deliveries)
    return table.changes(deliveries[-1] if deliveries else None)


def _read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "invoice_lines")


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming lines and route them to the ``ok``, ``unpriced`` or ``rejected`` table."""
    stream = LineRouter(spark, output_folder(spark, out_dir, "stream_ingest_lines"))
    return stream.catch_up(_read_line_stream(spark, data_dir))


def stream_workbook_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each uploaded workbook to ``raw_lines`` and return the upload log."""
    stream = WorkbookLoader(
        spark, output_folder(spark, out_dir, "stream_workbook_uploads")
    )
    return stream.catch_up(stream_input(spark, data_dir, "workbooks"))


def stream_customer_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's purchase timestamps, invoice counts and spend."""
    stream = CustomerActivity(
        spark, output_folder(spark, out_dir, "stream_customer_activity")
    )
    return stream.catch_up(_read_line_stream(spark, data_dir))


def stream_product_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update product profiles, retracting purchases cancelled by returns."""
    stream = ProductProfiles(
        spark, output_folder(spark, out_dir, "stream_product_profiles")
    )
    return stream.catch_up(_read_line_stream(spark, data_dir))


def stream_daily_leakage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update daily sales and return totals, routing lines over a week late to ``late_lines``."""
    stream = DailyLeakage(spark, output_folder(spark, out_dir, "stream_daily_leakage"))
    return stream.catch_up(_read_line_stream(spark, data_dir))


def stream_lapse_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise, close and correct alerts for customers who stop buying from a product segment."""
    output_path = output_folder(spark, out_dir, "stream_lapse_alerts")
    stream = LapseAlerts(spark, output_path, read_segment_lookup(spark, data_dir))
    return stream.catch_up(_read_line_stream(spark, data_dir))


def stream_score_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score customer feature rows as they arrive, appending to ``scores``.

    Without ``model_path``, the first run fits a logistic regression model and saves it to
    ``model``. Later runs reuse that model, so all scores in the table are comparable.
    """
    output_path = output_folder(spark, out_dir, "stream_score_customers")
    if model_path is None and not exists(spark, f"{output_path}/checkpoint"):
        fit_and_save(
            customer_matrix(spark, data_dir), PLAIN_LOGISTIC, f"{output_path}/model"
        )
    stream = CustomerScorer(spark, output_path, model_path or f"{output_path}/model")
    return stream.catch_up(stream_input(spark, data_dir, "customer_matrix"))
