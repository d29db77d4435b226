"""Jobs that ingest and export invoice lines and customer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.cohorts import describe_columns
from ebbline.operators.joins import union_by_name
from ebbline.plans import inputs
from ebbline.schemas import CSV_RECORD_SCHEMA, LINE_SCHEMA
from ebbline.session import run_in_parallel
from ebbline.sources import workbooks
from ebbline.sources.csv_files import read_customers, write_csv
from ebbline.sources.csv_records import parse_records
from ebbline.sources.metrics import record_metrics, row_counts
from ebbline.sources.tables import read_input, write_table
from ebbline.sources.workspace import materialize, output_folder


def _read_workbook_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.workbook_contents(read_input(spark, data_dir, "workbooks"))


def ingest_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union all sheets of the uploaded workbooks into one typed table of raw lines.

    Writes ``raw_lines``, ``unreadable_files`` and ``metrics``. Corrupt files are reported and
    skipped entirely without failing the job.
    """
    out = output_folder(spark, out_dir, "ingest_workbooks")
    contents = _read_workbook_contents(spark, data_dir)
    lines, unreadable = run_in_parallel(
        spark,
        [
            lambda: write_table(workbooks.sheet_lines(contents), f"{out}/raw_lines"),
            lambda: write_table(
                workbooks.unreadable_files(contents), f"{out}/unreadable_files"
            ),
        ],
    )
    counts = row_counts(
        "ingest", raw_rows=lines.count(), unreadable_files=unreadable.count()
    )
    record_metrics(spark, out, counts)
    return lines


def workbook_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each uploaded sheet with its size, missing headers and overlap with earlier sheets."""
    return workbooks.audit_sheets(_read_workbook_contents(spark, data_dir))


def ingest_csv_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the web shop's CSV records into typed lines, each with a parse status.

    Writes valid records to ``lines``, and invalid records with their source location and raw text
    to ``quarantine``. Each file's first record is its header and is skipped.
    """
    out = output_folder(spark, out_dir, "ingest_csv_records")
    records = read_input(spark, data_dir, "csv_records").filter(F.col("line_no") != 1)
    is_valid = F.col("status") == "ok"
    parsed = materialize(
        parse_records(records).withColumn(
            "raw_text", F.when(~is_valid, F.col("raw_text"))
        )
    )
    valid = parsed.filter(is_valid).select("record_id", "status", *LINE_SCHEMA)
    invalid = parsed.filter(~is_valid).select(*CSV_RECORD_SCHEMA, "status")
    tables = run_in_parallel(
        spark,
        [
            lambda: write_table(valid, f"{out}/lines"),
            lambda: write_table(invalid, f"{out}/quarantine"),
        ],
    )
    return union_by_name(tables).select(*valid.columns)


def export_transactions_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export cleaned lines with their assigned segment to CSV, and return the reloaded data."""
    out = output_folder(spark, out_dir, "export_transactions_csv")
    return write_csv(
        inputs.load_segmented_lines(spark, data_dir), f"{out}/transactions"
    )


def load_customer_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the customer dataset to CSV, reload it without a schema and profile its columns."""
    path = f"{output_folder(spark, out_dir, 'load_customer_csv')}/customers"
    write_csv(inputs.customer_matrix(spark, data_dir), path)
    return describe_columns(read_customers(spark, path))
