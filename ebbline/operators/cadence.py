"""Purchase cadence per product segment, used to derive churn horizons."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.features import churn_horizon
from ebbline.functions.numbers import null_as_false
from ebbline.functions.times import fractional_days
from ebbline.operators.cleaning import is_sale
from ebbline.operators.joins import broadcast_if_small, lookup_join
from ebbline.operators.ordering import with_previous_timestamp
from ebbline.operators.products import filter_classified
from ebbline.operators.quantiles import approx_quantiles, quantiles
from ebbline.rules import DEFAULT_POLICY, ChurnPolicy
from ebbline.schemas import CUSTOMER
from ebbline.sources.workspace import materialize

BUYER_KEYS = ["segment", CUSTOMER]
GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def _classified_sales(lines: DataFrame) -> DataFrame:
    return filter_classified(lines).filter(is_sale())


def segment_buyers(lines: DataFrame) -> DataFrame:
    """Flag whether each customer has multiple invoices and multiple purchase times per segment."""
    sales_by_buyer = _classified_sales(lines).groupBy(*BUYER_KEYS)
    return sales_by_buyer.agg(
        null_as_false(F.min("invoice") < F.max("invoice")).alias("is_repeat"),
        null_as_false(F.min("invoice_ts") < F.max("invoice_ts")).alias("has_gaps"),
    )


def repeat_sales(lines: DataFrame) -> DataFrame:
    """Return the sales of customers with at least two invoices in the line's segment."""
    return lookup_join(
        _classified_sales(lines),
        segment_buyers(lines).filter("is_repeat"),
        BUYER_KEYS,
        "left_semi",
    )


def purchase_gaps(lines: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    """Compute the days between each repeat buyer's consecutive purchase times in a segment.

    Nearly every customer with a gap is a repeat buyer, so anti-joining the exceptions is much
    cheaper than the semi join in `repeat_sales`. Pass ``buyers`` to reuse `segment_buyers` output.
    """
    buyers = segment_buyers(lines) if buyers is None else buyers
    non_repeat_buyers = broadcast_if_small(
        buyers.filter("has_gaps AND NOT is_repeat").select(*BUYER_KEYS)
    )
    lagged_sales = with_previous_timestamp(
        _classified_sales(lines), BUYER_KEYS, "invoice_ts"
    )
    gap_days = fractional_days(F.col("previous_ts"), F.col("invoice_ts"))
    return lookup_join(
        lagged_sales, non_repeat_buyers, BUYER_KEYS, "left_anti"
    ).withColumn("gap_days", gap_days)


def _gap_values(gaps: DataFrame) -> DataFrame:
    return gaps.select("segment", F.col("gap_days").alias("value"))


def _cadence_and_gaps(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    buyers = materialize(segment_buyers(lines))
    gaps = materialize(_gap_values(purchase_gaps(lines, buyers)))
    summary = (
        buyers.groupBy("segment")
        .agg(F.count_if("is_repeat").alias("repeat_buyers"))
        .join(quantiles(gaps, ["segment"], GAP_QUANTILES), "segment", "left")
        .select(
            "segment",
            "repeat_buyers",
            F.zeroifnull("n").alias("gap_count"),
            *GAP_QUANTILES,
        )
    )
    return summary, gaps


def purchase_cadence(lines: DataFrame) -> DataFrame:
    """Return the repeat buyer count, gap count and pooled gap percentiles per segment."""
    return _cadence_and_gaps(lines)[0]


def horizon_check(lines: DataFrame, policy: ChurnPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return `purchase_cadence` plus ``gaps_beyond``, the count of gaps over the churn horizon."""
    summary, gaps = _cadence_and_gaps(lines)
    gaps_over_horizon = F.count_if(
        F.col("value") > churn_horizon(F.col("segment"), policy)
    )
    counts = gaps.groupBy("segment").agg(gaps_over_horizon.alias("gaps_beyond"))
    return summary.join(counts, "segment", "left").fillna(0, ["gaps_beyond"])


def approx_purchase_cadence(lines: DataFrame) -> DataFrame:
    """Estimate purchase gap percentiles per segment, within 0.1% rank error."""
    values = _gap_values(purchase_gaps(lines))
    return approx_quantiles(
        values, ["segment"], list(GAP_QUANTILES.values()), 0.001
    ).select(
        "segment",
        F.round(F.col("level") * 100).cast("int").alias("level_pct"),
        F.col("n").alias("gap_count"),
        F.col("estimate").alias("estimate_days"),
    )


def policy_from_cadence(
    cadence: DataFrame, fallback: ChurnPolicy = DEFAULT_POLICY
) -> ChurnPolicy:
    """Build a policy that uses each segment's 90th percentile purchase gap as its churn horizon."""
    segment_rows = cadence.filter(F.col("gap_count") > 0).collect()
    horizons = {row.segment: math.floor(row.p90) for row in segment_rows}
    return replace(
        fallback,
        horizon_days=horizons,
        usual_gap_days={row.segment: row.p50 for row in segment_rows},
        unsegmented_horizon_days=fallback.other_horizon_days,
        holdout_days=max(horizons.values(), default=fallback.holdout_days),
    )


def approx_active_customers(lines: DataFrame) -> DataFrame:
    """Count sale lines and estimate distinct buyers and invoices per segment, monthly and overall.

    HLL sketches are built once per month, then merged to produce the 'all' period.
    """
    month = F.trunc(F.col("invoice_ts").cast("date"), "month").alias("month")
    # Hash the invoice because sketches ignore empty strings, which are valid invoice numbers here.
    invoice_hash = F.when(F.col("invoice").isNotNull(), F.xxhash64("invoice"))
    sketch_keys = {"buyers": F.col(CUSTOMER), "invoices": invoice_hash}
    monthly_sketches = (
        lines.filter(is_sale() & F.col("invoice_ts").isNotNull())
        .groupBy("segment", month)
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("segment", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )
