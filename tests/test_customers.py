"""Test customer features, labels and purchase cadence against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from ebbline.functions.times import timestamp_ntz_literal
from ebbline.operators import cadence
from ebbline.operators.customers import Timeline, customer_dataset
from ebbline.plans import customers, customers_sql
from ebbline.plans.inputs import load_segmented_lines
from ebbline.sources.tables import write_partitions
from tests.compare import assert_same_rows, run_sql
from tests.shop import (
    EDGE_LINES,
    EDGE_SEGMENTS,
    make_line,
    make_messy_tables,
    write_tables,
)


@pytest.fixture
def edge_dir(tmp_path):
    return write_tables(
        tmp_path / "data", invoice_lines=EDGE_LINES, product_segments=EDGE_SEGMENTS
    )


def test_post_snapshot_lines_affect_labels_without_leaking_into_features(
    spark, odd_dir
):
    lines = load_segmented_lines(spark, odd_dir)
    snapshot = Timeline.of(lines).snapshot(269)
    with_future = customer_dataset(lines, snapshot)
    without_future = customer_dataset(
        lines.filter(F.col("invoice_ts") <= timestamp_ntz_literal(snapshot.time)),
        snapshot,
    )
    assert_same_rows(
        with_future.drop("is_churned"), without_future.drop("is_churned"), tolerance=0
    )
    assert {row.is_churned for row in with_future.collect()} == {0, 1}
    assert {row.is_churned for row in without_future.collect()} == {1}


def test_snapshots_exclude_segments_not_yet_observed(spark, tmp_path):
    rows = [
        make_line("1", "10005", 1, "2010-05-01"),
        make_line("C2", "10002", -1, "2010-09-01"),
        make_line("3", "10001", 1, "2011-01-01", customer=2),
        make_line("4", "10001", 1, "2011-12-01", customer=2),
    ]
    data_dir = write_tables(
        tmp_path, invoice_lines=rows, product_segments=EDGE_SEGMENTS
    )
    snapshots = customers.rolling_snapshot_labels(spark, data_dir)
    assert_same_rows(
        snapshots, run_sql(customers_sql.ROLLING_SNAPSHOT_LABELS, data_dir)
    )
    customer_rows = snapshots.filter("customer_id = 1").orderBy("snapshot_ts").collect()
    assert list(dict.fromkeys(row.dominant_segment for row in customer_rows)) == [
        None,
        1,
        0,
    ]


def test_snapshot_overwrite_preserves_other_partitions(spark, edge_dir, tmp_path):
    row_count = customers.rolling_snapshot_labels(
        spark, edge_dir, str(tmp_path)
    ).count()
    table_dir = tmp_path / "snapshots"
    files_before = set(table_dir.rglob("*.parquet"))
    latest_snapshot = (
        spark.read.parquet(str(table_dir))
        .filter("snapshot_date = DATE'2011-03-15'")
        .checkpoint()
    )
    assert (
        write_partitions(latest_snapshot, str(table_dir), "snapshot_date").count()
        == row_count
    )
    replaced_files = files_before - set(table_dir.rglob("*.parquet"))
    assert {path.parent.name for path in replaced_files} == {"snapshot_date=2011-03-15"}


def test_repeat_buyers_require_two_invoices_and_gaps_require_two_timestamps(
    spark, tmp_path
):
    rows = [
        make_line("1", customer=1),
        make_line("2", customer=1),
        make_line("3", time="2011-01-01", customer=2),
        make_line("3", time="2011-02-01", customer=2),
        make_line(None, time="2011-03-01", customer=2),
    ]
    data_dir = write_tables(
        tmp_path, invoice_lines=rows, product_segments=EDGE_SEGMENTS
    )
    lines = load_segmented_lines(spark, data_dir)
    assert_same_rows(cadence.purchase_cadence(lines), [(0, 1, 0, None, None, None)])
    assert_same_rows(
        customers.repeat_buyer_sales(spark, data_dir).select("invoice"),
        [("1",), ("2",)],
    )


def test_writes_policy_derived_from_cadence(spark, small_dir, tmp_path):
    customers.cadence_driven_labels(spark, small_dir, str(tmp_path))
    cadence_stats = spark.createDataFrame(
        run_sql(customers_sql.PURCHASE_CADENCE, small_dir)
    ).dropna()
    expected = cadence_stats.select("segment", F.floor("p90"), "p50")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/policy"), expected)
