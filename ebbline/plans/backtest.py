"""Out-of-time backtesting of the full pipeline at historical cutoff dates.

A random test split overstates a churn model's performance through data leakage: prices, segments
and horizons are learned from the whole timeline, and test and training customers share a season.
Here each cutoff is fitted only on lines received by then, and evaluated on later purchases.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.errors import InsufficientData
from ebbline.functions.features import churn_label
from ebbline.functions.times import days, timestamp_ntz_literal
from ebbline.models import classifiers
from ebbline.models.classifiers import (
    PLAIN_BOOSTED,
    PLAIN_FOREST,
    PLAIN_LOGISTIC,
    Candidate,
)
from ebbline.models.evaluation import headline_metrics
from ebbline.models.segmentation import search_segments
from ebbline.operators import cadence, cleaning, products
from ebbline.operators.cohorts import filter_labelled
from ebbline.operators.customers import (
    FEATURE_INPUTS,
    Snapshot,
    Timeline,
    customer_dataset,
    customer_features,
)
from ebbline.operators.joins import union_by_name
from ebbline.plans.inputs import read_raw_lines
from ebbline.rules import DEFAULT_POLICY
from ebbline.schemas import CUSTOMER, LABEL, UNCLASSIFIED
from ebbline.session import run_in_parallel
from ebbline.sources.tables import create_literal_table, write_table
from ebbline.sources.workspace import materialize, output_folder, releases_scratch

DAYS_BEFORE_END = tuple(DEFAULT_POLICY.holdout_days + offset for offset in (120, 60, 0))
CANDIDATES = (PLAIN_LOGISTIC, PLAIN_FOREST, PLAIN_BOOSTED)
# Baseline: rank customers by recency and predict churn after this many days of inactivity.
RECENCY_RULE = "recency_rule"
RECENCY_RULE_DAYS = 90

_SETTING_COLUMNS = ["cutoff_ts", "segments", "longest_horizon_days", "train_rows"]
_REPORT_SCHEMA = {
    "cutoff_ts": "timestamp_ntz",
    **dict.fromkeys(["model_name", "status"], "string"),
    **dict.fromkeys(["segments", "longest_horizon_days"], "int"),
    **dict.fromkeys(["train_rows", "test_rows", "open_rows"], "bigint"),
    **dict.fromkeys(["churn_rate", "auc", "churn_recall", "churn_f1"], "double"),
}


def forecast(
    raw_df: DataFrame, cutoff: datetime, candidates: Sequence[Candidate]
) -> DataFrame:
    """Predict churn probability per customer and model, using only lines known at the cutoff."""
    return _forecast(
        cleaning.deduplicate_with_known_ts(raw_df, FEATURE_INPUTS), cutoff, candidates
    )


def _forecast(
    deduped_df: DataFrame, cutoff: datetime, candidates: Sequence[Candidate]
) -> DataFrame:
    """Run `forecast` on `cleaning.deduplicate_with_known_ts` output, reusable across cutoffs."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    history_df = deduped_df.filter(F.col("known_ts") <= cutoff_ts).drop("known_ts")
    cleaned_df = cleaning.finalize_materialized_prices(history_df)
    profiles_df = materialize(products.kept_profiles(cleaned_df))
    segmenter = search_segments(profiles_df).model
    lines = materialize(
        products.attach_line_segments(cleaned_df, segmenter.assign(profiles_df))
    )
    policy = cadence.policy_from_cadence(cadence.purchase_cadence(lines))

    segments = [UNCLASSIFIED, *segmenter.centres]
    train_snapshot = Snapshot(cutoff - timedelta(days=policy.holdout_days), segments)
    train_set = classifiers.training_set(
        materialize(customer_dataset(lines, train_snapshot, policy))
    )
    features_df = materialize(
        customer_features(lines, Snapshot(cutoff, segments), policy)
    )

    def fit_and_score(candidate: Candidate) -> DataFrame:
        scores_df = classifiers.score(
            classifiers.fit_model(train_set, candidate), features_df
        )
        return scores_df.withColumn("model_name", F.lit(candidate.model_name))

    recency_score = F.col("recency") / (F.col("recency") + RECENCY_RULE_DAYS)
    baseline_df = features_df.withColumns(
        {"model_name": F.lit(RECENCY_RULE), "probability": recency_score}
    )
    score_dfs = run_in_parallel(
        deduped_df.sparkSession, [partial(fit_and_score, c) for c in candidates]
    )
    return union_by_name([*score_dfs, baseline_df]).select(
        cutoff_ts.alias("cutoff_ts"),
        F.lit(len(segmenter.centres)).alias("segments"),
        F.lit(policy.holdout_days).alias("longest_horizon_days"),
        F.lit(train_set.size).cast("bigint").alias("train_rows"),
        "model_name",
        CUSTOMER,
        "horizon_days",
        "probability",
    )


def with_outcomes(
    forecasts_df: DataFrame, lines: DataFrame, cutoff: datetime, end: datetime
) -> DataFrame:
    """Add churn labels from post-cutoff purchases; null if the horizon extends past ``end``."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    horizon = F.col("horizon_days")
    next_sales_df = (
        lines.filter(cleaning.is_sale() & (F.col("invoice_ts") > cutoff_ts))
        .groupBy(CUSTOMER)
        .agg(F.min("invoice_ts").alias("next_sale_ts"))
    )
    horizon_elapsed = cutoff_ts + days(horizon) <= timestamp_ntz_literal(end)
    label = F.when(
        horizon_elapsed, churn_label(cutoff_ts, F.col("next_sale_ts"), horizon)
    )
    return forecasts_df.join(next_sales_df, CUSTOMER, "left").withColumn(LABEL, label)


def build_report(forecasts_df: DataFrame) -> DataFrame:
    """Aggregate `with_outcomes` output into row counts and metrics per cutoff and model."""
    keys = [*_SETTING_COLUMNS, "model_name"]
    counts_df = forecasts_df.groupBy(*keys).agg(
        F.when(F.count(LABEL) > 0, "scored")
        .otherwise("all horizons are open")
        .alias("status"),
        F.count(LABEL).alias("test_rows"),
        F.count_if(F.col(LABEL).isNull()).alias("open_rows"),
        F.avg(LABEL).alias("churn_rate"),
    )
    return counts_df.join(
        headline_metrics(filter_labelled(forecasts_df), keys), keys, "left"
    )


@releases_scratch
def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_before_end: Sequence[int] = DAYS_BEFORE_END,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Refit prices, segments, horizons and models at each cutoff, and evaluate on later data.

    Returns, and writes to ``report``, one row per cutoff and model, including a recency baseline.
    ``open_rows`` counts customers who cannot be evaluated because their horizon has not ended. A
    cutoff with insufficient history gets one row with the skip reason in ``status``. All
    predictions are written to ``forecasts``.
    """
    output_path = output_folder(spark, out_dir, "out_of_time_backtest")
    deduped_df = cleaning.deduplicate_with_known_ts(
        read_raw_lines(spark, data_dir), FEATURE_INPUTS
    )
    lines = cleaning.finalize_materialized_prices(
        cleaning.prune_columns(deduped_df, [CUSTOMER, "invoice_ts"])
    )
    if (end := Timeline.of(lines).end) is None:
        raise InsufficientData(
            "without a dated line there is not enough history to learn from"
        )
    skipped_rows = []

    def run_backtest(cutoff: datetime) -> DataFrame | None:
        try:
            return with_outcomes(
                _forecast(deduped_df, cutoff, candidates), lines, cutoff, end
            )
        except InsufficientData as exc:
            fields = {"cutoff_ts": cutoff, "status": f"skipped: {exc}"}
            skipped_rows.append([fields.get(name) for name in _REPORT_SCHEMA])
            return None

    cutoffs = [end - timedelta(days=offset) for offset in days_before_end]
    results = run_in_parallel(
        spark, [partial(run_backtest, cutoff) for cutoff in cutoffs]
    )
    report_df = create_literal_table(spark, skipped_rows, _REPORT_SCHEMA)
    if forecast_dfs := [df for df in results if df is not None]:
        report_df = union_by_name(
            [
                report_df,
                build_report(
                    write_table(union_by_name(forecast_dfs), f"{output_path}/forecasts")
                ),
            ]
        )
    return write_table(
        report_df.select(*_REPORT_SCHEMA).coalesce(1), f"{output_path}/report"
    )
