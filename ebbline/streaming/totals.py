"""Streams that maintain running totals per customer, per product and per day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.numbers import stable_sum
from ebbline.functions.times import days
from ebbline.operators import cleaning
from ebbline.operators.archive import LineArchive
from ebbline.operators.audits import trade_totals, with_leakage
from ebbline.operators.cleaning import is_return, is_sale, line_value
from ebbline.operators.joins import union_by_name
from ebbline.operators.products import CUSTOMER_PRODUCT_KEYS
from ebbline.rules import DEFAULT_RULES, CleaningRules
from ebbline.schemas import CUSTOMER, DELIVERED_LINE_SCHEMA
from ebbline.sources.stores import BatchTable, KeyedTable
from ebbline.sources.workspace import materialized
from ebbline.streaming.base import TableStream


class CustomerActivity(TableStream):
    """Tracks each customer's first and last purchase, invoice counts and spend.

    Lines and invoices are deduplicated under their own keys, so the state per customer has a
    fixed size regardless of purchase volume.
    """

    _INVOICE = {"invoice": "string", "customer_id": "bigint", "side": "double"}
    COLUMNS = {
        "customer_id": "bigint",
        "first_sale_ts": "timestamp_ntz",
        "last_sale_ts": "timestamp_ntz",
        "frequency": "bigint",
        "return_frequency": "bigint",
        "lifetime_spend": "double",
        "total_return_value": "double",
    }

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, base_dir)
        self.rules = rules
        self._seen = LineArchive(spark, f"{base_dir}/seen_lines")
        self.customers = KeyedTable(
            spark, f"{base_dir}/customers", self.COLUMNS, [CUSTOMER]
        )
        self._invoices = KeyedTable(
            spark, f"{base_dir}/invoices", self._INVOICE, list(self._INVOICE)
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return cleaning.clean_stateless(source_df, self.rules)

    def _new_invoices(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        signed_df = lines_df.withColumn("side", F.signum("quantity"))
        invoices_df = signed_df.select(*self._INVOICE).dropna().distinct()
        existing_df = self._invoices.look_up(invoices_df, before=batch_id)
        self._invoices.upsert(
            batch_id, invoices_df.join(existing_df, list(self._INVOICE), "left_anti")
        )
        return self._invoices.changes.read([batch_id])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = self._seen.first_arrivals(batch_id, batch_df)
        quantity_sign = F.col("side")
        sale_ts = F.when(is_sale(), F.col("invoice_ts"))
        partial_dfs = [
            self.customers.look_up(
                new_lines_df.select(CUSTOMER).distinct(), before=batch_id
            ),
            new_lines_df.select(
                CUSTOMER,
                sale_ts.alias("first_sale_ts"),
                sale_ts.alias("last_sale_ts"),
                line_value().alias("lifetime_spend"),
                F.when(is_return(), -line_value()).alias("total_return_value"),
            ),
            self._new_invoices(new_lines_df, batch_id).select(
                CUSTOMER,
                (quantity_sign > 0).cast("bigint").alias("frequency"),
                (quantity_sign < 0).cast("bigint").alias("return_frequency"),
            ),
        ]
        agg_exprs = [
            F.min("first_sale_ts"),
            F.max("last_sale_ts"),
            *(F.zeroifnull(F.sum(name)) for name in ("frequency", "return_frequency")),
            *(
                stable_sum(F.col(name))
                for name in ("lifetime_spend", "total_return_value")
            ),
        ]
        customers_df = union_by_name(partial_dfs).groupBy(CUSTOMER).agg(*agg_exprs)
        self.customers.upsert(batch_id, customers_df.toDF(*self.COLUMNS))

    def result(self) -> DataFrame:
        return self.customers.read()


class ProductProfiles(TableStream):
    """Tracks volume, mean price and buyer count per product, excluding fully returned purchases.

    For each customer-product pair a batch updates, the old totals are retracted from the product
    and the new totals added, in each case only if the pair's net quantity is positive. Prices are
    summed as decimals so that retractions introduce no floating-point error.
    """

    _TOTALS = {
        "total_quantity": "bigint",
        "prices": "decimal(38,20)",
        "line_count": "bigint",
    }

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, base_dir)
        self.rules = rules
        self._seen = LineArchive(spark, f"{base_dir}/seen_lines")
        pair_schema = {"customer_id": "bigint", "stock_code": "string"} | self._TOTALS
        product_schema = {"stock_code": "string"} | self._TOTALS | {"buyers": "bigint"}
        self.pairs = KeyedTable(
            spark, f"{base_dir}/pairs", pair_schema, CUSTOMER_PRODUCT_KEYS
        )
        self.products = KeyedTable(
            spark, f"{base_dir}/products", product_schema, ["stock_code"]
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return cleaning.clean_stateless(source_df, self.rules)

    def _as_totals(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            *CUSTOMER_PRODUCT_KEYS,
            F.zeroifnull("quantity").alias("total_quantity"),
            F.col("price").cast(self._TOTALS["prices"]).alias("prices"),
            F.lit(1).cast("bigint").alias("line_count"),
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        def sum_columns(*names: str) -> list[Column]:
            return [F.sum(name).alias(name) for name in names]

        def filter_net_buyers(pairs_df: DataFrame) -> DataFrame:
            return pairs_df.filter(F.col("total_quantity") > 0).withColumn(
                "buyers", F.lit(1)
            )

        metric_cols = [*self._TOTALS, "buyers"]
        df = self._as_totals(self._seen.first_arrivals(batch_id, df))
        affected_pairs_df = self.pairs.look_up(
            df.select(*CUSTOMER_PRODUCT_KEYS).distinct(), before=batch_id
        )
        with materialized(self.spark, affected_pairs_df) as existing_df:
            self.pairs.upsert(
                batch_id,
                union_by_name([existing_df, df])
                .groupBy(*CUSTOMER_PRODUCT_KEYS)
                .agg(*sum_columns(*self._TOTALS)),
            )
            partial_dfs = [
                self.products.look_up(
                    df.select("stock_code").distinct(), before=batch_id
                ),
                filter_net_buyers(existing_df).withColumns(
                    {name: -F.col(name) for name in metric_cols}
                ),
                filter_net_buyers(self.pairs.changes.read([batch_id])),
            ]
            products_df = (
                union_by_name(partial_dfs)
                .groupBy("stock_code")
                .agg(*sum_columns(*metric_cols))
            )
            self.products.upsert(batch_id, products_df, delete=F.col("buyers") == 0)

    def result(self) -> DataFrame:
        mean_price = F.col("prices").cast("double") / F.col("line_count")
        return self.products.read().select(
            "stock_code",
            "total_quantity",
            mean_price.alias("avg_price"),
            "line_count",
            "buyers",
        )


class DailyLeakage(TableStream):
    """Tracks daily sales, returns and their ratio, routing late-arriving lines to a separate table.

    Lateness is computed from each line's ``invoice_ts`` and ``received_ts``. A watermark would
    depend on previously seen data, making the totals sensitive to micro-batch boundaries.
    """

    COLUMNS = {
        "invoice_date": "date",
        "timely_lines": "bigint",
        "late_lines": "bigint",
        "sold": "double",
        "returned": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        grace_days: int = 7,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, base_dir)
        self.grace_days, self.rules = grace_days, rules
        self.days = KeyedTable(
            spark, f"{base_dir}/days", self.COLUMNS, ["invoice_date"], buckets=1
        )
        self.late_lines = BatchTable(
            spark, f"{base_dir}/late_lines", DELIVERED_LINE_SCHEMA
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        lines_df = cleaning.drop_anonymous(cleaning.strip_codes(source_df))
        return lines_df.filter(
            cleaning.is_standard_code(self.rules) & F.col("invoice_ts").isNotNull()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_ts") > F.col("invoice_ts") + days(self.grace_days)
        self.late_lines.append(batch_id, batch_df.filter(is_late))
        invoice_date = F.col("invoice_ts").cast("date").alias("invoice_date")
        batch_totals_df = batch_df.groupBy(invoice_date).agg(
            F.count_if(~is_late).alias("timely_lines"),
            F.count_if(is_late).alias("late_lines"),
            *trade_totals(~is_late),
        )
        existing_df = self.days.look_up(batch_totals_df, before=batch_id)
        agg_exprs = [
            F.sum(name).alias(name) for name in self.COLUMNS if name != "invoice_date"
        ]
        self.days.upsert(
            batch_id,
            union_by_name([existing_df, batch_totals_df])
            .groupBy("invoice_date")
            .agg(*agg_exprs),
        )

    def result(self) -> DataFrame:
        base_cols = ["invoice_date", "timely_lines", "late_lines"]
        return with_leakage(self.days.read()).select(
            *base_cols, "gross_sales", "returned_value", "leakage_pct"
        )
