"""Alerts for customers whose inactivity in a product segment exceeds its churn horizon."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.functions.features import churn_horizon
from ebbline.functions.numbers import null_as_false
from ebbline.functions.times import days, timestamp_ntz_literal
from ebbline.operators import cleaning
from ebbline.operators.joins import lookup_join, union_by_name
from ebbline.operators.products import attach_segments, filter_classified
from ebbline.rules import DEFAULT_POLICY, DEFAULT_RULES, ChurnPolicy, CleaningRules
from ebbline.sources.stores import BatchTable, KeyedTable
from ebbline.sources.workspace import materialized
from ebbline.streaming.base import TableStream

_BUYER_KEY = ["customer_id", "segment"]
_ALERT_KEY = [*_BUYER_KEY, "last_sale_ts"]
_ALERT_SCHEMA = {
    "customer_id": "bigint",
    "segment": "int",
    "last_sale_ts": "timestamp_ntz",
    "lapsed_ts": "timestamp_ntz",
    "resumed_ts": "timestamp_ntz",
}
_ACTIVE_PERIOD_SCHEMA = _ALERT_SCHEMA | {"first_sale_ts": "timestamp_ntz"}


def _quarter(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "quarter")


class LapseAlerts(TableStream):
    """Opens an alert when event time passes the churn horizon and closes it on the next purchase.

    Purchases are sessionized into active periods in which no gap exceeds the horizon, which bounds
    state to one period per horizon for each customer and segment, regardless of purchase volume.
    Late data can only extend, merge or add periods, and the affected alerts are corrected to match.
    Open periods are also indexed by expiry, so only those due are read as event time advances.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        lookup_df: DataFrame,
        policy: ChurnPolicy = DEFAULT_POLICY,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, base_dir)
        self.lookup = lookup_df
        self.policy = policy
        self.rules = rules
        self.alerts = KeyedTable(spark, f"{base_dir}/alerts", _ALERT_SCHEMA, _ALERT_KEY)
        self._spells = KeyedTable(
            spark, f"{base_dir}/spells", _ACTIVE_PERIOD_SCHEMA, _ALERT_KEY
        )
        self._due = BatchTable(
            spark, f"{base_dir}/due", _ALERT_SCHEMA | {"quarter": "date"}, "quarter"
        )
        self._clock = BatchTable(
            spark, f"{base_dir}/clock", {"invoice_ts": "timestamp_ntz"}
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        # Duplicate lines do not affect active periods, so no cross-batch deduplication is needed.
        lines_df = cleaning.clean_stateless(source_df, self.rules).dropna(
            subset=["invoice_ts"]
        )
        return lines_df.select("customer_id", "stock_code", "quantity", "invoice_ts")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_ts = self._time_before(batch_id)
        latest_ts = F.greatest(F.max("invoice_ts"), timestamp_ntz_literal(previous_ts))
        self._clock.append(batch_id, batch_df.agg(latest_ts.alias("invoice_ts")))
        self._update_spells(batch_df, batch_id)
        self._update_alerts(batch_id, previous_ts, self._time_before(batch_id + 1))

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _time_before(self, batch_id: int) -> datetime | None:
        """Return the latest event time (``invoice_ts``) seen before the given batch."""
        row = self._clock.read(range(batch_id)[-1:]).first()
        return row.invoice_ts if row else None

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Merge purchase intervals into active periods, each with its lapse and resume times."""
        horizon = days(churn_horizon(F.col("segment"), self.policy))
        window = Window.partitionBy(*_BUYER_KEY).orderBy("first_sale_ts")
        previous_end_ts = F.max("last_sale_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "resumes",
                null_as_false(F.col("first_sale_ts") > previous_end_ts + horizon),
            )
            .withColumn("spell", F.count_if("resumes").over(window))
            .groupBy(*_BUYER_KEY, "spell")
            .agg(
                F.min("first_sale_ts").alias("first_sale_ts"),
                F.max("last_sale_ts").alias("last_sale_ts"),
            )
            .withColumn("lapsed_ts", F.col("last_sale_ts") + horizon)
            .withColumn("resumed_ts", F.lead("first_sale_ts").over(window))
            .select(*_ACTIVE_PERIOD_SCHEMA)
        )

    def _update_spells(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's purchases into the active periods of each customer and segment.

        A lapse cannot fall between same-day purchases, so they are pre-aggregated by day to bound
        the window partition size. With a zero-day horizon, each purchase is its own interval.
        """
        invoice_ts = F.col("invoice_ts")
        purchases_df = batch_df.filter(cleaning.is_sale()).drop("quantity").distinct()
        segmented_df = filter_classified(attach_segments(purchases_df, self.lookup))
        zero_horizon_key = F.when(
            churn_horizon(F.col("segment"), self.policy) < 1, invoice_ts
        ).alias("alone")
        daily_df = segmented_df.groupBy(
            *_BUYER_KEY, invoice_ts.cast("date").alias("day"), zero_horizon_key
        ).agg(
            F.min(invoice_ts).alias("first_sale_ts"),
            F.max(invoice_ts).alias("last_sale_ts"),
        )
        with materialized(self.spark, daily_df) as intervals_df:
            existing_df = self._spells.look_up(
                intervals_df.select(*_BUYER_KEY).distinct(), before=batch_id
            )
            merged_df = self._merge(union_by_name([existing_df, intervals_df]))
            stale_keys_df = lookup_join(
                existing_df.select(*_ALERT_KEY),
                merged_df.select(*_ALERT_KEY),
                _ALERT_KEY,
                "left_anti",
            )
            self._spells.upsert(
                batch_id,
                union_by_name([merged_df, stale_keys_df]),
                delete=F.col("lapsed_ts").isNull(),
            )

    def _update_alerts(
        self, batch_id: int, previous_ts: datetime | None, latest_ts: datetime | None
    ) -> None:
        """Upsert or delete alerts for changed periods and for open periods that just expired."""
        lapsed_ts = F.col("lapsed_ts")
        resumed_ts = F.col("resumed_ts")
        changed_df = self._spells.changes.read([batch_id])
        open_df = changed_df.filter(
            resumed_ts.isNull() & (lapsed_ts >= timestamp_ntz_literal(latest_ts))
        )
        self._due.append(batch_id, open_df.withColumn("quarter", _quarter(lapsed_ts)))
        due_df = self._due.read(range(batch_id)).filter(
            F.col("quarter").between(
                _quarter(timestamp_ntz_literal(previous_ts)),
                _quarter(timestamp_ntz_literal(latest_ts)),
            )
            & (lapsed_ts >= timestamp_ntz_literal(previous_ts))
            & (lapsed_ts < timestamp_ntz_literal(latest_ts))
        )
        expired_df = self._spells.look_up(due_df, before=batch_id + 1).filter(
            resumed_ts.isNull()
        )
        periods_df = union_by_name(
            [
                changed_df,
                lookup_join(
                    expired_df, changed_df.select(*_ALERT_KEY), _ALERT_KEY, "left_anti"
                ),
            ]
        )
        existing_alerts_df = self.alerts.look_up(changed_df, before=batch_id).select(
            *_ALERT_KEY, F.lit(True).alias("raised"), resumed_ts.alias("reported_ts")
        )
        is_lapse = null_as_false(
            F.coalesce(resumed_ts, timestamp_ntz_literal(latest_ts)) > lapsed_ts
        )
        needs_update = (
            is_lapse != null_as_false(F.col("raised"))
        ) | ~resumed_ts.eqNullSafe(F.col("reported_ts"))
        updates_df = lookup_join(periods_df, existing_alerts_df, _ALERT_KEY).filter(
            needs_update
        )
        self.alerts.upsert(batch_id, updates_df, delete=~is_lapse)
