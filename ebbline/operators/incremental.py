"""Incremental table updates from overlapping deliveries of invoice lines.

The cost of a delivery is proportional to its own size and to the stored rows it affects.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.numbers import clip, null_as_false, stable_sum
from ebbline.operators import cleaning
from ebbline.operators.archive import Delivery, LineArchive, quarterly_deliveries
from ebbline.operators.joins import lookup_join, union_by_name
from ebbline.operators.products import attach_segments
from ebbline.rules import DEFAULT_RULES, CleaningRules
from ebbline.schemas import CUSTOMER, LINE_SCHEMA
from ebbline.session import run_in_parallel
from ebbline.sources.stores import KeyedTable

# Changes to an imputed price within this relative tolerance are not reported.
_PRICE_TOLERANCE = 1e-9


class SegmentSpendTable:
    """Line count, net spend and last purchase time per customer and product segment."""

    COLUMNS = {
        "customer_id": "bigint",
        "segment": "int",
        "line_count": "bigint",
        "net_spend": "double",
        "last_sale_ts": "timestamp_ntz",
        "updated_quarter": "date",
    }

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self._rules = rules
        self._archive = LineArchive(spark, f"{path}/counted_lines")
        self.table = KeyedTable(
            spark, f"{path}/spend", self.COLUMNS, [CUSTOMER, "segment"]
        )

    def catch_up(self, raw_df: DataFrame, lookup_df: DataFrame) -> None:
        """Aggregate each quarter's new lines into the table, upserting only the affected rows.

        Each quarter's upsert runs in parallel with deduplicating the next against the archive.
        """
        for delivery, delivery_df in self._archive.pending(
            raw_df, quarterly_deliveries(raw_df)
        ):
            lines = cleaning.clean_stateless(delivery_df, self._rules)
            steps = [
                partial(
                    self._add_all,
                    _pending_batches(self._archive, self.table),
                    lookup_df,
                ),
                partial(self._archive.merge, delivery, lines),
            ]
            run_in_parallel(lookup_df.sparkSession, steps)
        self._add_all(_pending_batches(self._archive, self.table), lookup_df)

    def _add_all(self, batches: Sequence[int], lookup_df: DataFrame) -> None:
        for batch in batches:
            self._add(batch, lookup_df)

    def _add(self, batch: int, lookup_df: DataFrame) -> None:
        quarter = self._archive.period_of(batch)
        lines = self._archive.read([batch])
        incoming_df = attach_segments(lines, lookup_df).select(
            *self.table.key,
            F.lit(1).cast("bigint").alias("line_count"),
            cleaning.line_value().alias("net_spend"),
            F.when(cleaning.is_sale(), F.col("invoice_ts")).alias("last_sale_ts"),
            F.lit(quarter).alias("updated_quarter"),
        )
        existing_df = self.table.look_up(
            incoming_df.select(*self.table.key).distinct(), before=batch
        )
        grouped = incoming_df.unionByName(existing_df).groupBy(*self.table.key)
        self.table.upsert(
            batch,
            grouped.agg(
                F.sum("line_count").alias("line_count"),
                stable_sum(F.col("net_spend")).alias("net_spend"),
                F.max("last_sale_ts").alias("last_sale_ts"),
                F.max("updated_quarter").alias("updated_quarter"),
            ),
        )


def _to_price_totals(lines: DataFrame) -> DataFrame:
    """Convert each line with a positive price to one row in the price totals schema."""
    price_cols = (
        F.col("price").alias(name) for name in ("prices", "lowest", "highest")
    )
    priced_df = lines.filter(F.col("price") > 0)
    return priced_df.select(
        "stock_code", *price_cols, F.lit(1).cast("bigint").alias("donors")
    )


def _mean_price(condition: Column) -> Column:
    """Compute the mean price from totals matching ``condition``; exact if all prices are equal."""
    totals = {
        name: F.when(condition, F.col(name)) for name in CleanedTable.PRICE_TOTALS
    }
    mean = F.try_divide(stable_sum(totals["prices"]), F.sum(totals["donors"]))
    return clip(mean, F.min(totals["lowest"]), F.max(totals["highest"]))


class CleanedTable:
    """Incrementally maintained cleaned transactions, equivalent to a full refresh.

    New prices change a product's mean price, so earlier lines imputed with it are restated. They
    can also be inserted, once a price is known, or deleted, if the mean exceeds the price limit.
    To support this, price totals and unpriced lines are stored by product and delivery period.
    """

    PRICE_TOTALS = {
        "prices": "double",
        "lowest": "double",
        "highest": "double",
        "donors": "bigint",
    }

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self._rules = rules
        self._archive = LineArchive(spark, f"{path}/distinct_lines")
        key = {"stock_code": "string", "period": "date"}
        self._prices = KeyedTable(
            spark, f"{path}/prices", key | self.PRICE_TOTALS, list(key)
        )
        self._borrowers = KeyedTable(
            spark, f"{path}/borrowers", key | LINE_SCHEMA, list(key | LINE_SCHEMA)
        )
        cleaned_schema = LINE_SCHEMA | {"new_price": "double"}
        self._table = KeyedTable(
            spark, f"{path}/cleaned", cleaned_schema, list(LINE_SCHEMA)
        )

    def catch_up(self, raw_df: DataFrame, deliveries: Sequence[Delivery]) -> None:
        """Merge pending deliveries, with one commit per delivery."""
        for delivery, delivery_df in self._archive.pending(raw_df, deliveries):
            self._archive.merge(
                delivery, cleaning.product_lines(delivery_df, self._rules)
            )
        for batch in _pending_batches(self._archive, self._table):
            self._apply(batch)

    def _apply(self, batch: int) -> None:
        """Apply a batch, committing the cleaned table last so an interrupted batch is retried."""
        incoming_df = self._archive.read([batch])
        period = F.lit(self._archive.period_of(batch))
        prices_df, prior_unpriced_df = self._stored(incoming_df, before=batch)
        totals_df = (
            union_by_name(
                [
                    prices_df.filter(F.col("period") == period),
                    _to_price_totals(incoming_df),
                ]
            )
            .groupBy("stock_code", period.alias("period"))
            .agg(
                stable_sum(F.col("prices")).alias("prices"),
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
                F.sum("donors").alias("donors"),
            )
        )
        unpriced_df = incoming_df.filter(cleaning.is_price_missing()).withColumn(
            "period", period
        )
        steps = [partial(self._prices.upsert, batch, totals_df)]
        run_in_parallel(
            incoming_df.sparkSession,
            [*steps, partial(self._borrowers.upsert, batch, unpriced_df)],
        )
        changes_df = self._effect(incoming_df, prices_df, prior_unpriced_df)
        self._table.upsert(batch, changes_df, delete=F.col("new_price").isNull())

    def _stored(self, lines: DataFrame, before: int | None = None) -> list[DataFrame]:
        """Look up the stored price totals and unpriced lines for the products in ``lines``."""
        codes_df = lines.select("stock_code").distinct()
        tables = (self._prices, self._borrowers)
        return run_in_parallel(
            lines.sparkSession, [partial(t.look_up, codes_df, before) for t in tables]
        )

    def _effect(
        self, incoming_df: DataFrame, prices_df: DataFrame, prior_unpriced_df: DataFrame
    ) -> DataFrame:
        """Return the lines whose cleaned price changes when ``incoming_df`` is applied."""
        is_existing = F.col("period").isNotNull()
        old = F.col("old_price")
        new = F.col("new_price")
        by_product = union_by_name([prices_df, _to_price_totals(incoming_df)]).groupBy(
            "stock_code"
        )
        means_df = by_product.agg(
            _mean_price(is_existing).alias("old_price"),
            _mean_price(F.lit(True)).alias("new_price"),
        )

        def null_if_invalid(price: Column) -> Column:
            in_range = (price > 0) & (price <= self._rules.max_price)
            return F.when(
                in_range & ~cleaning.exceeds_quantity_limit(self._rules), price
            )

        unpriced_df = union_by_name(
            [prior_unpriced_df, incoming_df.filter(cleaning.is_price_missing())]
        )
        imputed_df = lookup_join(unpriced_df, means_df, ["stock_code"]).withColumns(
            {
                "old_price": F.when(is_existing, null_if_invalid(old)),
                "new_price": null_if_invalid(new),
            }
        )
        combined_df = union_by_name(
            [
                imputed_df,
                incoming_df.withColumn("new_price", null_if_invalid(F.col("price"))),
            ]
        )
        return combined_df.filter(~old.eqNullSafe(new)).select(*LINE_SCHEMA, old, new)

    def changes(self, delivery: Delivery | None) -> DataFrame:
        """Diff the table against one built without any batches from the delivery's period.

        Returns each line that the period inserts, updates or deletes, with its old and new price.
        """
        period = delivery and delivery.start
        batches = self._archive.table.batches()
        period_batches = [
            batch for batch in batches if self._archive.period_of(batch) == period
        ]
        incoming_df, is_other_period = self._archive.read(period_batches), F.col(
            "period"
        ) != F.lit(period)
        prices_df, prior_unpriced_df = (
            df.filter(is_other_period) for df in self._stored(incoming_df)
        )
        if later_batches := [
            batch
            for batch in batches[min(period_batches, default=0) :]
            if batch not in period_batches
        ]:
            # Lines also delivered in another period belong to the baseline, not to this diff.
            duplicates_df = self._archive.repeats(later_batches, period_batches)
            period_start = F.lit(period)
            incoming_df = lookup_join(
                incoming_df, duplicates_df, list(LINE_SCHEMA), "left_anti"
            )
            prices_df = union_by_name(
                [
                    prices_df,
                    _to_price_totals(duplicates_df).withColumn("period", period_start),
                ]
            )
            unpriced_df = duplicates_df.filter(cleaning.is_price_missing())
            prior_unpriced_df = union_by_name(
                [prior_unpriced_df, unpriced_df.withColumn("period", period_start)]
            )

        old, new = F.col("old_price"), F.col("new_price")
        change_type = (
            F.when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
        )
        within_tolerance = null_as_false(F.abs(new - old) <= _PRICE_TOLERANCE * old)
        changes_df = self._effect(incoming_df, prices_df, prior_unpriced_df).filter(
            ~within_tolerance
        )
        return changes_df.select(
            *LINE_SCHEMA, change_type.alias("change_type"), old, new
        )

    def read(self) -> DataFrame:
        """Read the current cleaned transactions."""
        lines = self._table.read().withColumn("price", F.col("new_price"))
        return cleaning.with_line_value(lines.select(*LINE_SCHEMA))


def _pending_batches(archive: LineArchive, table: KeyedTable) -> range:
    """Return archived batches not yet applied to the table, e.g. after an interrupted run."""
    return archive.table.batches()[len(table.changes.batches()) :]
