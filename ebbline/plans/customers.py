"""Jobs that compute customer features and churn labels from cleaned invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import cadence, cleaning, customers
from ebbline.operators.customers import Timeline, labelled_customers
from ebbline.plans.inputs import read_raw_lines, load_segmented_lines
from ebbline.rules import DEFAULT_POLICY
from ebbline.schemas import CUSTOMER, LABEL
from ebbline.sources.tables import create_literal_table, write_partitions, write_table
from ebbline.sources.workspace import output_folder

BACKFILL_SNAPSHOTS = 12
BACKFILL_STEP_DAYS = 30
_CUSTOMER_TIME_COLUMNS = (CUSTOMER, "invoice_ts")
_PURCHASE_COLUMNS = (*_CUSTOMER_TIME_COLUMNS, "invoice")


def customer_purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, spend and primary country as of the snapshot."""
    lines = cleaning.clean(
        read_raw_lines(spark, data_dir), [*_PURCHASE_COLUMNS, "country"]
    )
    return labelled_customers(lines).select(
        CUSTOMER,
        "country",
        "recency",
        "frequency",
        "customer_tenure_days",
        "lifetime_spend",
        "avg_quantity_per_line",
        "total_line_items",
        "aov",
        "purchase_velocity",
        "financial_momentum",
        "lifespan_consistency",
    )


def customer_return_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's return recency, frequency and value as of the snapshot."""
    return labelled_customers(
        cleaning.clean(read_raw_lines(spark, data_dir), _PURCHASE_COLUMNS)
    ).select(
        CUSTOMER,
        "return_recency",
        "return_frequency",
        "total_return_value",
        "avg_return_value",
        "total_return_line_items",
        "avg_return_quantity_per_line",
        "return_value_ratio",
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers as churned if they made no purchase within their segment's churn horizon."""
    labelled_df = labelled_customers(
        load_segmented_lines(spark, data_dir, _CUSTOMER_TIME_COLUMNS)
    )
    return labelled_df.select(CUSTOMER, "dominant_segment", "horizon_days", LABEL)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn and lost spend per dominant segment.

    ``resting`` counts retained customers who would be labelled as churned if the shortest horizon
    were applied to all segments.
    """
    labelled_df = labelled_customers(
        load_segmented_lines(spark, data_dir, _CUSTOMER_TIME_COLUMNS)
    )
    return customers.churn_by_segment(
        labelled_df, min(DEFAULT_POLICY.horizon_days.values())
    )


def customer_silence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as active, overdue or lapsed by days since their last purchase."""
    return customers.inactivity_status(
        load_segmented_lines(spark, data_dir, _CUSTOMER_TIME_COLUMNS)
    )


def rolling_snapshot_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill core features and labels for twelve snapshots 30 days apart.

    Writes ``snapshots``, partitioned by snapshot date. Partitions for other dates are preserved.
    """
    output_path = output_folder(spark, out_dir, "rolling_snapshot_labels")
    lines = load_segmented_lines(spark, data_dir, _PURCHASE_COLUMNS)
    timeline = Timeline.of(lines)
    snapshots = [
        timeline.snapshot(DEFAULT_POLICY.holdout_days + BACKFILL_STEP_DAYS * steps_back)
        for steps_back in reversed(range(BACKFILL_SNAPSHOTS))
    ]
    snapshots_df = customers.snapshot_series(lines, snapshots)
    output_df = snapshots_df.withColumn(
        "snapshot_date", F.col("snapshot_ts").cast("date")
    )
    stored_df = write_partitions(output_df, f"{output_path}/snapshots", "snapshot_date")
    snapshot_dates = [snapshot.time.date() for snapshot in snapshots if snapshot.time]
    return stored_df.filter(F.col("snapshot_date").isin(snapshot_dates)).select(
        *snapshots_df.columns
    )


def leak_free_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage from post-snapshot prices into each customer's historical spend."""
    return customers.leak_free_spend(read_raw_lines(spark, data_dir))


def rolling_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling 30-day spend and its trend against the prior 30 days."""
    return customers.spend_trend(
        cleaning.clean(read_raw_lines(spark, data_dir), _CUSTOMER_TIME_COLUMNS)
    )


def repeat_buyer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale lines of each segment's repeat buyers, used to compute purchase cadence."""
    return cadence.repeat_sales(load_segmented_lines(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each repeat buyer's consecutive purchases in a segment."""
    return cadence.purchase_gaps(
        load_segmented_lines(spark, data_dir, _PURCHASE_COLUMNS)
    )


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of purchase gaps per segment."""
    return cadence.purchase_cadence(
        load_segmented_lines(spark, data_dir, _PURCHASE_COLUMNS)
    )


def approx_purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase gap percentiles per segment, using sketches to avoid a sort."""
    return cadence.approx_purchase_cadence(
        load_segmented_lines(spark, data_dir, _PURCHASE_COLUMNS)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer and invoice counts per segment, monthly and overall."""
    return cadence.approx_active_customers(
        load_segmented_lines(spark, data_dir, _PURCHASE_COLUMNS)
    )


def cadence_driven_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label customers using churn horizons derived from the purchase gaps in the input data.

    Writes each segment's derived horizon and median purchase gap to ``policy``.
    """
    output_path = output_folder(spark, out_dir, "cadence_driven_labels")
    lines = load_segmented_lines(spark, data_dir, _PURCHASE_COLUMNS)
    policy = cadence.policy_from_cadence(cadence.purchase_cadence(lines))
    policy_df = create_literal_table(
        spark,
        [
            (segment, horizon, policy.usual_gap_days[segment])
            for segment, horizon in policy.horizon_days.items()
        ],
        {"segment": "int", "horizon_days": "int", "usual_gap_days": "double"},
    )
    write_table(policy_df.coalesce(1), f"{output_path}/policy")
    return labelled_customers(lines, policy).select(
        CUSTOMER,
        "snapshot_ts",
        "dominant_segment",
        "horizon_days",
        "recency",
        "cluster_median_delta",
        LABEL,
    )
