"""Tests for the query plan properties that keep jobs efficient on very large tables."""

import pytest
from pyspark.sql import functions as F

from ebbline.operators import cleaning, cohorts, products
from ebbline.operators.customers import Timeline, customer_dataset
from ebbline.plans import customers, exploration
from ebbline.plans.inputs import customer_matrix, read_raw_lines, load_segmented_lines
from ebbline.sources.workspace import materialize


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def best_seller_lines(spark, settings):
    """Lines where a third share one stock code, with AQE thresholds lowered to detect the skew."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
        }
    )
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS stock_code",
        "double(id % 7 % 2) AS price",
        "md5(string(id)) AS description",
    )


def test_price_imputation_uses_skew_join(best_seller_lines):
    assert "skew=true" in get_executed_plan(cleaning.imputed_lines(best_seller_lines))


def test_attach_segments_uses_skew_join(best_seller_lines):
    lookup_df = best_seller_lines.groupBy("stock_code").agg(
        F.max("price").alias("segment")
    )
    assert "skew=true" in get_executed_plan(
        products.attach_segments(best_seller_lines, lookup_df)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, settings, small_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(exploration.return_leakage(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert (
        "struct<stock_code:string,quantity:bigint,price:double,customer_id:bigint>"
        in plan
    )


def test_mean_price_aggregation_skips_stock_code_regex_filter(spark, small_dir):
    plan = get_executed_plan(cleaning.standard_lines(read_raw_lines(spark, small_dir)))
    filters = [line for line in plan.splitlines() if " Filter " in line]
    assert sum("RLIKE" in line for line in filters) == 2


def test_churn_labels_use_one_shuffle_and_no_join_or_python_udf(spark, small_dir):
    plan = get_executed_plan(customers.churn_labels(spark, small_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Python" not in plan


def test_customer_features_use_one_scan_and_no_join(spark, small_dir):
    lines_df = materialize(load_segmented_lines(spark, small_dir))
    plan = get_executed_plan(
        customer_dataset(lines_df, Timeline.of(lines_df).snapshot(269))
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_top_spend_at_risk_applies_partial_limit_before_shuffle(spark, small_dir):
    scored_df = customer_matrix(spark, small_dir).withColumn("probability", F.lit(0.5))
    assert "20, Partial" in get_executed_plan(cohorts.top_spend_at_risk(scored_df, 20))
