"""Operators repartitioned into bounded-size tasks return the same rows as the default plan."""

import pytest
from pyspark.sql import functions as F

from ebbline.operators import cadence, cleaning, customers, grouping, products
from ebbline.plans.inputs import read_raw_lines, load_segmented_lines
from ebbline.sources.workspace import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    """Lines from the dirty dataset, skewed so that a third share one customer and product."""
    segmented_df = load_segmented_lines(spark, odd_dir)
    hot_key = {
        "customer_id": F.lit(1).cast("bigint"),
        "stock_code": F.lit("1"),
        "segment": F.lit(0),
    }
    return materialize(
        segmented_df.unionByName(segmented_df.sample(0.5, 1).withColumns(hot_key))
    )


@pytest.fixture
def assert_dealt_alike(monkeypatch):
    def assert_matches_baseline(operator, df):
        baseline_df = operator(df)
        monkeypatch.setattr(grouping, "ROWS_PER_TASK", df.count() // 5)
        repartitioned_df = operator(df)
        assert (
            "REPARTITION_BY_NUM"
            in repartitioned_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_rows(repartitioned_df, baseline_df.toArrow())

    return assert_matches_baseline


@pytest.mark.parametrize("size", [30_000, 90_000])
def test_partition_size_stays_bounded_as_skewed_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 2_000)
    df = spark.range(0, size, 1, size // 3_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    repartitioned_df = grouping.apply_per_group(df, ["key"], lambda group_df: group_df)
    partition_sizes = [
        n for _, n in repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 2_500


def test_deduplication_is_unchanged_by_repartitioning(
    spark, odd_dir, assert_dealt_alike
):
    raw_df = read_raw_lines(spark, odd_dir)
    single_row_df = raw_df.filter(
        "customer_id IS NOT NULL AND stock_code LIKE '1%'"
    ).limit(1)
    duplicates_df = single_row_df.crossJoin(spark.range(raw_df.count())).drop("id")
    assert_dealt_alike(
        cleaning.distinct_lines, materialize(raw_df.unionByName(duplicates_df))
    )


def test_customer_features_are_unchanged_by_repartitioning(lines, assert_dealt_alike):
    assert_dealt_alike(customers.labelled_customers, lines)


def test_product_profiles_are_unchanged_by_repartitioning(lines, assert_dealt_alike):
    assert_dealt_alike(products.kept_profiles, lines)


def test_spend_trends_are_unchanged_by_repartitioning(lines, assert_dealt_alike):
    assert_dealt_alike(customers.spend_trend, lines)


def test_net_returned_pairs_are_unchanged_by_repartitioning(lines, assert_dealt_alike):
    assert_dealt_alike(products.net_returned_pairs, lines)


def test_drop_net_returned_is_unchanged_by_repartitioning(lines, assert_dealt_alike):
    assert_dealt_alike(products.drop_net_returned, lines)


def test_purchase_gaps_are_unchanged_by_repartitioning(lines, assert_dealt_alike):
    assert_dealt_alike(cadence.purchase_gaps, lines)
