"""Test cleaning rule edge cases and the outputs written by the cleaning jobs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ebbline import CleaningRules, SchemaMismatch
from ebbline.operators import cleaning, products
from ebbline.plans import exploration, exploration_sql, transactions
from ebbline.plans.inputs import read_raw_lines
from ebbline.schemas import DELIVERED_LINE_SCHEMA
from ebbline.sources.tables import create_literal_table
from tests.compare import assert_same_rows, run_sql
from tests.shop import EDGE_LINES, NAN, append_input_file, make_line, write_tables


def get_cleaned_prices(spark, rows, **options) -> dict:
    cleaned = cleaning.clean(
        create_literal_table(spark, rows, DELIVERED_LINE_SCHEMA), **options
    )
    return dict(cleaned.select("invoice", "price").collect())


def test_cleaning_keeps_valid_lines_and_imputes_prices(spark):
    prices = get_cleaned_prices(spark, EDGE_LINES)
    assert sorted(int(invoice.lstrip("C")) for invoice in prices) == list(range(1, 15))
    assert prices["2"] == 3.0


def test_imputes_prices_before_dropping_outliers(spark):
    rows = [
        make_line("a", price=30_000.0),
        make_line("b", price=2.0),
        make_line("c", price=NAN),
    ]
    assert get_cleaned_prices(spark, rows) == {"b": 2.0, "c": 15_001.0}


def test_null_stock_codes_are_grouped_as_one_product(spark):
    rows = [
        make_line("a", None, price=4.0),
        make_line("b", None, None, price=None),
        make_line("c", "", price=0.0),
    ]
    assert get_cleaned_prices(spark, rows) == {"a": 4.0, "b": 4.0}


def test_fit_until_excludes_later_prices_from_imputation(spark):
    rows = [
        make_line("a", price=2.0),
        make_line("b", price=0.0),
        make_line("c", time="2011-06-01", price=8.0),
    ]
    assert get_cleaned_prices(spark, rows, fit_until=datetime(2011, 3, 1)) == {
        "a": 2.0,
        "b": 2.0,
        "c": 8.0,
    }


def test_applies_custom_cleaning_rules(spark):
    rows = [make_line("a", "POST"), make_line("b", "GIFT"), make_line("c", quantity=11)]
    rules = CleaningRules(admin_codes=("GIFT",), max_quantity=10)
    assert list(get_cleaned_prices(spark, rows, rules=rules)) == ["a"]


def test_schema_mismatch_lists_invalid_columns(spark):
    raw_df = create_literal_table(spark, [make_line()], DELIVERED_LINE_SCHEMA)
    invalid_df = raw_df.drop("country").withColumn(
        "price", F.col("price").cast("string")
    )
    with pytest.raises(
        SchemaMismatch, match="price is string, not double; country is missing"
    ):
        cleaning.clean(invalid_df)


def test_profiles_exclude_net_returned_lines(spark, odd_dir):
    lines = cleaning.clean(read_raw_lines(spark, odd_dir))
    expected = products.traded_profiles(products.drop_net_returned(lines)).drop(
        "transaction_count"
    )
    assert_same_rows(products.kept_profiles(lines).drop("line_count"), expected)


def test_rerun_overwrites_table_and_records_counts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", invoice_lines=EDGE_LINES)
    output_dir = str(tmp_path / "out")
    transactions.clean_transactions(spark, data_dir, output_dir)
    append_input_file(data_dir, "invoice_lines", EDGE_LINES[::-1])
    assert transactions.clean_transactions(spark, data_dir, output_dir).count() == 14
    counts = spark.read.parquet(f"{output_dir}/metrics").select("metric", "row_count")
    assert dict(counts.collect()) == {
        "raw_rows": 40,
        "cleaned_rows": 14,
        "rows_removed": 26,
    }


def test_quarantines_all_rejected_rows_unmodified(spark, tmp_path):
    original = make_line("20", description=None, received="2012-01-01")
    duplicate = make_line("20", " 10001\t", description="nan", received="2012-03-04")
    rows = [duplicate, *EDGE_LINES, original, duplicate]
    data_dir = write_tables(tmp_path / "data", invoice_lines=rows)
    output_dir = str(tmp_path / "out")
    transactions.cleaning_audit(spark, data_dir, output_dir)
    reasons = {"1": "duplicate", "15": "anonymous", "16": "admin_code", "17": "extreme"}
    reasons |= {"18": "unpriced", "19": "unpriced"}
    expected = {(*row, reasons[row[0]]) for row in EDGE_LINES if row[0] in reasons}
    quarantined = spark.read.parquet(f"{output_dir}/quarantine")
    assert_same_rows(quarantined, [*expected, *[(*duplicate, "duplicate")] * 2])


def test_stock_code_filter_records_removed_row_count(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", invoice_lines=EDGE_LINES)
    output_dir = str(tmp_path / "out")
    transactions.clean_standard_lines(spark, data_dir, output_dir)
    assert spark.read.parquet(f"{output_dir}/metrics").first().row_count == 1


def test_written_reports_match_sql(spark, odd_dir, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/null_profile")
    exploration.exploratory_report(spark, odd_dir, str(tmp_path))
    for name, query in exploration_sql.REPORTS.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), run_sql(query, odd_dir)
        )


def test_no_report_is_written_if_an_input_is_missing(spark, tmp_path):
    append_input_file(tmp_path, "invoice_lines", EDGE_LINES)
    with pytest.raises(FileNotFoundError, match="customer_matrix"):
        exploration.exploratory_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
