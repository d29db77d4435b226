"""Customer features as of a snapshot, and churn labels from the activity after it.

Customers are partitioned into tasks of bounded size. A very large customer's lines are partially
aggregated before the shuffle, so even a reseller with a third of all lines causes no task skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions import features
from ebbline.functions.numbers import divide_or_zero, stable_sum
from ebbline.functions.times import days, timestamp_ntz_literal, whole_days
from ebbline.operators import cleaning
from ebbline.operators.cleaning import is_return, is_sale
from ebbline.operators.grouping import apply_per_group, materialize_partitioned
from ebbline.rules import DEFAULT_POLICY, DEFAULT_RULES, ChurnPolicy, CleaningRules
from ebbline.schemas import CUSTOMER, LABEL, build_customer_schema, spend_column
from ebbline.sources.workspace import materialize

# Line columns required for the full feature set, besides stock code, quantity and price.
FEATURE_INPUTS = (CUSTOMER, "invoice", "invoice_ts", "country")
UNKNOWN_COUNTRY = "Unknown"
_TREND_TOLERANCE = 0.0001


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time cutoff for features, and the segments with transactions up to it.

    ``time`` is None if no line has a timestamp, in which case there is no history or customer.
    """

    time: datetime | None
    segments: Sequence[int] = ()


@dataclass(frozen=True)
class Timeline:
    """The latest invoice timestamp overall and the earliest one for each segment."""

    end: datetime | None
    segment_starts: Mapping[int, datetime]

    @classmethod
    def of(cls, lines: DataFrame) -> "Timeline":
        """Build a timeline from cleaned lines, with or without segments, in one pass."""
        if "segment" not in lines.columns:
            return cls(lines.agg(F.max("invoice_ts")).first()[0], {})
        segment_ranges = lines.groupBy("segment").agg(
            F.min("invoice_ts"), F.max("invoice_ts")
        )
        rows = segment_ranges.dropna().collect()
        end = max((last_ts for _, _, last_ts in rows), default=None)
        return cls(end, {segment: first_ts for segment, first_ts, _ in rows})

    def snapshot(self, days_before_end: int) -> Snapshot:
        """Return the snapshot ``days_before_end`` 24-hour days before the latest line."""
        if self.end is None:
            return Snapshot(None)
        cutoff = self.end - timedelta(days=days_before_end)
        seen_segments = [
            segment
            for segment, first_ts in self.segment_starts.items()
            if first_ts <= cutoff
        ]
        return Snapshot(cutoff, sorted(seen_segments))


def _sum_spend(condition: Column) -> Column:
    return stable_sum(F.when(condition, F.col("monetary_value")))


def _segment_spends(condition: Column, segments: Sequence[int]) -> list[Column]:
    return [
        _sum_spend(condition & (F.col("segment") == s)).alias(spend_column(s))
        for s in segments
    ]


def _dimension_totals(
    lines: DataFrame, snapshot: Snapshot, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate by customer, dimension (``facet``, e.g. country or invoice) and value (``name``).

    Lines are exploded once per dimension, so additive metrics are computed only for the first
    dimension to avoid double counting.
    """
    invoice_ts = F.col("invoice_ts")
    quantity = F.col("quantity")
    stock_code = F.col("stock_code")
    in_history = in_totals = invoice_ts <= timestamp_ntz_literal(snapshot.time)
    group_cols = [CUSTOMER]
    if dimensions:
        dimension_values = F.array(
            *(F.when(in_history, F.col(dim)) for dim in dimensions)
        )
        lines = lines.select("*", F.posexplode(dimension_values).alias("facet", "name"))
        group_cols = [CUSTOMER, "facet", "name"]
        in_totals = in_history & (F.col("facet") == 0)
    in_return_totals = in_totals & is_return()
    return lines.groupBy(*group_cols).agg(
        F.min(F.when(in_history & is_sale(), invoice_ts)).alias("first_sale_ts"),
        F.max(F.when(in_totals & is_sale(), invoice_ts)).alias("last_sale_ts"),
        F.min(F.when(~in_history & is_sale(), invoice_ts)).alias("next_sale_ts"),
        F.max(F.when(in_history & is_return(), invoice_ts)).alias("last_return_ts"),
        F.count_if(in_totals).alias("lines"),
        F.count(F.when(in_totals, stock_code)).alias("coded_lines"),
        F.count(F.when(in_totals, quantity)).alias("measured_lines"),
        F.sum(F.when(in_totals, quantity.cast("double"))).alias("units"),
        _sum_spend(in_totals).alias("spend"),
        F.count_if(in_return_totals).alias("returns"),
        F.count(F.when(in_return_totals, stock_code)).alias("coded_returns"),
        F.sum(F.when(in_return_totals, -quantity.cast("double"))).alias(
            "returned_units"
        ),
        (0 - _sum_spend(in_return_totals)).alias("returned"),
        *_segment_spends(in_totals, snapshot.segments),
    )


def _customer_totals(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute all per-customer aggregates in a single scan, without a join."""
    dimensions = [name for name in ("country", "invoice") if name in lines.columns]
    returned_value = stable_sum(F.col("returned"))
    return_count = F.sum("returns")
    agg_exprs = {
        **{name: F.min(name) for name in ("first_sale_ts", "next_sale_ts")},
        **{name: F.max(name) for name in ("last_sale_ts", "last_return_ts")},
        "lifetime_spend": stable_sum(F.col("spend")),
        "avg_quantity_per_line": F.try_divide(F.sum("units"), F.sum("measured_lines")),
        "total_line_items": F.sum("coded_lines"),
        "total_return_value": returned_value,
        "avg_return_value": divide_or_zero(returned_value, return_count),
        "total_return_line_items": F.sum("coded_returns"),
        "avg_return_quantity_per_line": divide_or_zero(
            F.sum("returned_units"), return_count
        ),
        **{
            name: stable_sum(F.col(name))
            for name in map(spend_column, snapshot.segments)
        },
    }
    in_dimension = {
        dim: (F.col("facet") == i) & F.col("name").isNotNull()
        for i, dim in enumerate(dimensions)
    }
    if "country" in in_dimension:
        # Pick the most frequent country, breaking ties by code point order.
        top_country = F.min(
            F.when(in_dimension["country"], F.struct(-F.col("lines"), "name"))
        )
        agg_exprs["country"] = F.coalesce(top_country["name"], F.lit(UNKNOWN_COUNTRY))
    if "invoice" in in_dimension:
        agg_exprs["frequency"] = F.count(
            F.when(in_dimension["invoice"], F.col("first_sale_ts"))
        )
        agg_exprs["return_frequency"] = F.count(
            F.when(in_dimension["invoice"], F.col("last_return_ts"))
        )
    by_customer = _dimension_totals(lines, snapshot, dimensions).groupBy(CUSTOMER)
    totals = by_customer.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return totals.filter(F.col("last_sale_ts").isNotNull())


def _invoice_features() -> dict[str, Column]:
    frequency = F.col("frequency")
    tenure = F.col("customer_tenure_days")
    return {
        "aov": features.average_order_value(F.col("lifetime_spend"), frequency),
        "purchase_velocity": features.purchase_velocity(frequency, tenure),
        "lifespan_consistency": features.lifespan_consistency(frequency, tenure),
    }


def customer_features(
    lines: DataFrame, snapshot: Snapshot, policy: ChurnPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build features and a churn label for each customer with a purchase up to the snapshot.

    Only ``next_sale_ts`` and the label use lines after the snapshot. Invoice and country features
    are built only if ``lines`` has the corresponding column.
    """
    snapshot_ts = timestamp_ntz_literal(snapshot.time)
    spend = F.col("lifetime_spend")
    recency = F.col("recency")
    segment = F.col("dominant_segment")
    horizon = features.churn_horizon(segment, policy)
    base_cols = {
        "recency": whole_days(F.col("last_sale_ts"), snapshot_ts),
        "customer_tenure_days": whole_days(F.col("first_sale_ts"), snapshot_ts),
        "return_recency": F.coalesce(
            whole_days(F.col("last_return_ts"), snapshot_ts),
            F.lit(policy.never_returned_days),
        ),
        "dominant_segment": features.dominant_segment(
            {s: F.col(spend_column(s)) for s in snapshot.segments}
        ),
    }
    derived_cols = {
        "return_value_ratio": features.return_value_ratio(
            F.col("total_return_value"), spend
        ),
        "cluster_median_delta": recency / features.usual_gap(segment, policy),
        "financial_momentum": features.financial_momentum(spend, recency),
        "horizon_days": horizon,
        LABEL: features.churn_label(snapshot_ts, F.col("next_sale_ts"), horizon),
        "snapshot_ts": snapshot_ts,
    }
    if "invoice" in lines.columns:
        derived_cols |= _invoice_features()
    totals = apply_per_group(
        lines, [CUSTOMER], lambda df: _customer_totals(df, snapshot)
    )
    return totals.withColumns(base_cols).withColumns(derived_cols)


def labelled_customers(
    lines: DataFrame, policy: ChurnPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return `customer_features` at the latest snapshot with a complete holdout period."""
    return customer_features(
        lines, Timeline.of(lines).snapshot(policy.holdout_days), policy
    )


def customer_dataset(
    lines: DataFrame, snapshot: Snapshot, policy: ChurnPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the training table (ID, features, label), excluding timestamps that leak the label."""
    columns = build_customer_schema(list(snapshot.segments))
    return customer_features(lines, snapshot, policy).select(*columns)


def with_spend_columns(dataset: DataFrame, segments: Sequence[int]) -> DataFrame:
    """Add a zero-filled spend column for each segment missing from the dataset."""
    missing_cols = [
        name for name in map(spend_column, segments) if name not in dataset.columns
    ]
    return dataset.withColumns(dict.fromkeys(missing_cols, F.lit(0.0)))


def churn_by_segment(labelled: DataFrame, uniform_horizon_days: int) -> DataFrame:
    """Summarize churn per dominant segment, and false positives under a shorter uniform horizon."""
    is_churned = F.col(LABEL) == 1
    exceeds_uniform_horizon = F.col("next_sale_ts") > F.col("snapshot_ts") + days(
        uniform_horizon_days
    )
    return labelled.groupBy("dominant_segment", "horizon_days").agg(
        F.count("*").alias("customers"),
        F.count_if(is_churned).alias("churned"),
        F.avg(LABEL).alias("churn_rate"),
        stable_sum(F.when(is_churned, F.col("lifetime_spend"))).alias("churned_spend"),
        F.count_if(~is_churned & exceeds_uniform_horizon).alias("resting"),
    )


def inactivity_status(
    lines: DataFrame, policy: ChurnPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each customer as 'active', 'overdue' or 'lapsed' as of the latest line."""
    recency = F.col("recency")
    status = (
        F.when(recency > F.col("horizon_days"), "lapsed")
        .when(
            recency > features.usual_gap(F.col("dominant_segment"), policy), "overdue"
        )
        .otherwise("active")
    )
    return customer_features(lines, Timeline.of(lines).snapshot(0), policy).select(
        CUSTOMER,
        "dominant_segment",
        "recency",
        "cluster_median_delta",
        status.alias("status"),
    )


def _period_totals(lines: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Aggregate by customer and ``period``, the index of the first snapshot to include the line."""
    invoice_ts = F.col("invoice_ts")
    period = sum(
        (invoice_ts > timestamp_ntz_literal(snapshot.time)).cast("int")
        for snapshot in snapshots
    )
    dated_lines = lines.filter(invoice_ts.isNotNull()).withColumn("period", period)
    totals = dated_lines.groupBy(CUSTOMER, "period").agg(
        F.min(F.when(is_sale(), invoice_ts)).alias("first_sale_ts"),
        F.max(F.when(is_sale(), invoice_ts)).alias("last_sale_ts"),
        stable_sum(F.col("monetary_value")).alias("lifetime_spend"),
        *_segment_spends(F.lit(True), snapshots[-1].segments),
    )
    new_invoices = (
        dated_lines.filter(is_sale() & F.col("invoice").isNotNull())
        .groupBy(CUSTOMER, "invoice")
        .agg(F.min("period").alias("period"))
        .groupBy(CUSTOMER, "period")
        .agg(F.count("*").alias("frequency"))
    )
    return totals.join(new_invoices, [CUSTOMER, "period"], "left")


def snapshot_series(
    lines: DataFrame,
    snapshots: Sequence[Snapshot],
    policy: ChurnPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build core features and the label per customer and snapshot. Pass snapshots oldest first.

    Lines are aggregated once into the periods between snapshots, and each snapshot is a running
    total of those periods, so additional snapshots need no extra scans.
    """
    segments = snapshots[-1].segments
    period_window = Window.partitionBy(CUSTOMER).orderBy("period")
    future_window = period_window.rowsBetween(1, Window.unboundedFollowing)
    cumulative_cols = ["frequency", "lifetime_spend", *map(spend_column, segments)]
    snapshot_no = F.col("snapshot_no")
    running_totals = (
        _period_totals(lines, snapshots)
        .select(
            CUSTOMER,
            "period",
            F.lead("period", 1, len(snapshots))
            .over(period_window)
            .alias("next_period"),
            F.max("last_sale_ts").over(period_window).alias("last_sale_ts"),
            F.min("first_sale_ts").over(future_window).alias("next_sale_ts"),
            *(F.sum(name).over(period_window).alias(name) for name in cumulative_cols),
        )
        .filter(F.col("last_sale_ts").isNotNull() & (F.col("period") < len(snapshots)))
        .withColumn(
            "snapshot_no", F.explode(F.sequence("period", F.col("next_period") - 1))
        )
    )

    def spend_if_segment_seen(segment: int) -> Column:
        first_snapshot_no = min(
            i for i, snapshot in enumerate(snapshots) if segment in snapshot.segments
        )
        return F.when(snapshot_no >= first_snapshot_no, F.col(spend_column(segment)))

    snapshot_ts = F.array(
        *(timestamp_ntz_literal(snapshot.time) for snapshot in snapshots)
    )[snapshot_no]
    dominant_segment = features.dominant_segment(
        {s: spend_if_segment_seen(s) for s in segments}
    )
    horizon = features.churn_horizon(F.col("dominant_segment"), policy)
    return running_totals.withColumn("dominant_segment", dominant_segment).select(
        snapshot_ts.alias("snapshot_ts"),
        CUSTOMER,
        whole_days(F.col("last_sale_ts"), snapshot_ts).alias("recency"),
        F.zeroifnull("frequency").alias("frequency"),
        "lifetime_spend",
        "dominant_segment",
        features.churn_label(snapshot_ts, F.col("next_sale_ts"), horizon).alias(LABEL),
    )


def leak_free_spend(
    raw: DataFrame,
    policy: ChurnPolicy = DEFAULT_POLICY,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare historical spend with prices imputed from history only versus from all lines."""
    deduplicated = cleaning.distinct_lines(raw, rules)
    lines = materialize_partitioned(
        cleaning.prune_columns(deduplicated, [CUSTOMER, "invoice_ts"])
    )
    imputed = materialize(cleaning.imputed_lines(lines))
    timeline = Timeline.of(
        cleaning.filter_valid_transactions(lines.unionByName(imputed), rules)
    )
    in_history = F.col("invoice_ts") <= timestamp_ntz_literal(
        timeline.snapshot(policy.holdout_days).time
    )

    def tag_valid_history(df: DataFrame, leak_free: bool, baseline: bool) -> DataFrame:
        valid_lines = cleaning.filter_valid_transactions(df.filter(in_history), rules)
        return valid_lines.withColumns(
            {"strict": F.lit(leak_free), "usual": F.lit(baseline)}
        )

    is_leak_free = F.col("strict")
    is_baseline = F.col("usual")
    return (
        tag_valid_history(lines, leak_free=True, baseline=True)
        .unionByName(tag_valid_history(imputed, leak_free=False, baseline=True))
        .unionByName(
            tag_valid_history(
                cleaning.imputed_lines(lines.filter(in_history)),
                leak_free=True,
                baseline=False,
            )
        )
        .groupBy(CUSTOMER)
        .agg(
            F.count_if(is_leak_free).alias("line_count"),
            _sum_spend(is_leak_free).alias("lifetime_spend"),
            F.count_if(is_baseline).alias("usual_line_count"),
            _sum_spend(is_baseline).alias("usual_spend"),
            F.bool_or(is_leak_free & is_sale()).alias("has_bought"),
        )
        .filter("has_bought")
        .drop("has_bought")
    )


def spend_trend(lines: DataFrame) -> DataFrame:
    """Compare rolling 30-day spend with the prior 30 days for each customer and activity date.

    Lines are pre-aggregated, so the window processes only one row per customer and day.
    """
    return apply_per_group(lines, [CUSTOMER], _spend_trend)


def _spend_trend(lines: DataFrame) -> DataFrame:
    daily_spend = (
        lines.dropna(subset=["invoice_ts", "quantity"])
        .groupBy(CUSTOMER, F.col("invoice_ts").cast("date").alias("activity_date"))
        .agg(stable_sum(F.col("monetary_value")).alias("spend"))
        .withColumn("day", F.unix_date("activity_date"))
    )
    day_window = Window.partitionBy(CUSTOMER).orderBy("day")
    change = F.col("spend_30d") - F.col("prior_spend_30d")
    trend = F.when(change > _TREND_TOLERANCE, "up").when(
        change < -_TREND_TOLERANCE, "down"
    )
    return daily_spend.select(
        CUSTOMER,
        "activity_date",
        F.sum("spend").over(day_window.rangeBetween(-29, 0)).alias("spend_30d"),
        F.zeroifnull(F.sum("spend").over(day_window.rangeBetween(-59, -30))).alias(
            "prior_spend_30d"
        ),
    ).withColumn("trend", trend.otherwise("flat"))
