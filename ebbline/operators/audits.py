"""Data quality audits of raw invoice lines: nulls, duplicates, returns and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numbers import null_as_false, normalize_double, stable_sum
from ebbline.functions.text import strip
from ebbline.operators import cleaning
from ebbline.operators.cleaning import is_return, is_sale, line_value
from ebbline.operators.grouping import materialize_partitioned
from ebbline.operators.joins import join_group_stats
from ebbline.operators.quantiles import (
    approx_quantiles,
    box_stats,
    melt,
    quantiles,
    summarize,
    materialize_value_counts,
)
from ebbline.rules import DEFAULT_RULES, CleaningRules
from ebbline.schemas import CUSTOMER, DELIVERED_LINE_SCHEMA, LINE_SCHEMA
from ebbline.sources.tables import create_literal_table
from ebbline.sources.workspace import materialize

DROP_REASONS = ("anonymous", "admin_code", "duplicate", "unpriced", "extreme")
OUTCOMES = (*DROP_REASONS, "kept_imputed", "kept")
# Quantile levels in basis points, from the quartiles to the long tail of wholesale orders.
TAIL_BASIS_POINTS = (2500, 5000, 7500, 9000, 9500, 9900, 9950, 9990, 9995)
OUTLIER_QUANTILE = 0.9995
_SIZE_COLUMNS = ("quantity", "monetary_value")


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its missing (null or NaN) and non-missing counts."""

    def profile_column(name: str, dtype: str) -> Column:
        filled_count = F.count(
            normalize_double(F.col(name)) if dtype in ("double", "float") else name
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            (F.count("*") - filled_count).alias("null_count"),
            filled_count.alias("filled_count"),
        )

    profiles = F.array(*(profile_column(name, dtype) for name, dtype in df.dtypes))
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def find_duplicates(df: DataFrame) -> DataFrame:
    """Return duplicated rows with their total (``copies``) and excess (``surplus``) counts."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return row_counts.filter(F.col("copies") > 1).withColumn(
        "surplus", F.col("copies") - 1
    )


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in ascending order, nulls last, numbered by ``row_no``."""
    sort_keys = [F.asc_nulls_last(name) for name in order_by]
    head = df.orderBy(*sort_keys).limit(num_rows)
    return head.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )


def nonstandard_codes(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count known customers' lines per nonstandard stock code and flag the admin codes."""
    return (
        cleaning.drop_anonymous(cleaning.normalize(raw))
        .filter(~cleaning.is_standard_code(rules))
        .groupBy("stock_code")
        .agg(F.count("*").alias("line_count"))
        .withColumn("is_admin", cleaning.is_admin_code(rules))
    )


def line_outcomes(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return every raw row unchanged, tagged with its cleaning ``outcome``.

    Deduplication keeps the earliest received copy of a line. Outcomes are joined back on a unique
    row ID, so a heavily duplicated line does not become a hot key.
    """
    indexed_rows = materialize(
        raw.select(
            *DELIVERED_LINE_SCHEMA, F.monotonically_increasing_id().alias("row_no")
        )
    )
    first_row_no = F.min(F.struct("received_ts", "row_no"))["row_no"].alias("row_no")
    lines = cleaning.normalize(indexed_rows, keep=["received_ts", "row_no"])
    product_lines = cleaning.drop_anonymous(lines).filter(
        ~cleaning.is_admin_code(rules)
    )
    deduplicated = materialize(
        product_lines.groupBy(*LINE_SCHEMA)
        .agg(first_row_no)
        .select("row_no", "stock_code", "quantity", "price")
    )
    validation_outcome = (
        F.when(~null_as_false(F.col("price") > 0), "unpriced")
        .when(cleaning.is_outlier(rules), "extreme")
        .when(F.col("borrows"), "kept_imputed")
        .otherwise("kept")
    )
    imputed = cleaning.impute_prices(
        deduplicated.withColumn("borrows", cleaning.is_price_missing())
    )
    joined = indexed_rows.join(
        imputed.select("row_no", validation_outcome.alias("verdict")), "row_no", "left"
    )
    outcome = (
        F.when(F.col(CUSTOMER).isNull(), "anonymous")
        .when(strip(F.col("stock_code")).isin(list(rules.admin_codes)), "admin_code")
        .otherwise(F.coalesce("verdict", F.lit("duplicate")))
    )
    return joined.select(*DELIVERED_LINE_SCHEMA, outcome.alias("outcome"))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Return the row count and share of each `line_outcomes` outcome, including zero counts."""

    def outcome_stats(outcome: str) -> Column:
        line_count = F.count_if(F.col("outcome") == outcome)
        return F.struct(
            F.lit(outcome).alias("outcome"),
            line_count.alias("line_count"),
            F.try_divide(line_count, F.count("*")).alias("share"),
        )

    return outcomes.agg(F.array(*map(outcome_stats, OUTCOMES)).alias("all")).select(
        F.inline("all")
    )


def outlier_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the priced lines that cleaning drops as outliers, flagging the limits they exceed."""
    lines = cleaning.impute_prices(
        materialize_partitioned(cleaning.distinct_lines(raw, rules))
    )
    outliers = lines.filter((F.col("price") > 0) & cleaning.is_outlier(rules))
    return cleaning.with_line_value(outliers).withColumns(
        {
            "over_price": cleaning.exceeds_price_limit(rules),
            "over_quantity": cleaning.exceeds_quantity_limit(rules),
        }
    )


def describe(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per group of a `melt`."""
    std = F.sqrt(F.try_divide(F.col("variance") * F.col("n"), F.col("n") - 1)).alias(
        "std"
    )
    quartiles = ["p25", F.col("median").alias("p50"), "p75"]
    summary = summarize(values, group_cols, {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return summary.select(
        *group_cols, "n", "mean", std, "min_value", *quartiles, "max_value"
    )


def describe_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Run `describe` on quantity and price for all known customers' lines and product returns."""
    group_cols = ["scope", "measure"]
    measures = ["quantity", "price"]
    is_product_return = is_return() & cleaning.is_standard_code(rules)
    scopes = F.when(is_product_return, F.lit(["all", "returns"])).otherwise(
        F.lit(["all"])
    )
    lines = cleaning.drop_anonymous(cleaning.normalize(raw)).withColumn(
        "scope", F.explode(scopes)
    )
    expected_groups = create_literal_table(
        raw.sparkSession,
        [(scope, measure) for scope in ("all", "returns") for measure in measures],
        dict.fromkeys(group_cols, "string"),
    )
    summary = describe(melt(lines, ["scope"], measures, "measure"), group_cols)
    return expected_groups.join(summary, group_cols, "left").fillna(0, ["n"])


def trade_totals(condition: Column | bool = True) -> list[Column]:
    """Build signed ``sold`` and ``returned`` value sums over the lines matching ``condition``."""
    value = F.when(F.lit(condition), normalize_double(line_value()))
    return [
        stable_sum(F.when(is_sale(), value)).alias("sold"),
        stable_sum(F.when(is_return(), value)).alias("returned"),
    ]


def with_leakage(totals: DataFrame) -> DataFrame:
    """Convert `trade_totals` to absolute values and add returns as a percentage of gross sales."""
    returned, sold = F.abs("returned"), F.abs("sold")
    return totals.withColumns(
        {
            "returned_value": returned,
            "gross_sales": sold,
            "leakage_pct": F.try_divide(100 * returned, sold),
        }
    ).drop("sold", "returned")


def return_leakage(lines: DataFrame) -> DataFrame:
    """Summarize the count and value of returns against gross sales in a single row."""
    return with_leakage(
        lines.agg(F.count_if(is_return()).alias("return_lines"), *trade_totals())
    )


def tail_percentiles(
    lines: DataFrame, levels: Sequence[int] = TAIL_BASIS_POINTS
) -> DataFrame:
    """Compute exact line value percentiles, excluding returns, at ``levels`` in basis points."""
    values = melt(
        lines.filter(F.col("quantity") >= 0), [], ["monetary_value"], "measure"
    )
    probabilities = {f"p{level}": level / 10_000 for level in levels}
    percentiles = quantiles(
        materialize_value_counts(values), ["measure"], probabilities
    )
    level_structs = [
        F.struct(
            F.lit(level).alias("basis_points"),
            F.max(f"p{level}").alias("line_value"),
            F.zeroifnull(F.max("n")).alias("n"),
        )
        for level in levels
    ]
    return percentiles.agg(F.array(*level_structs).alias("levels")).select(
        F.inline("levels")
    )


def line_sizes(lines: DataFrame) -> DataFrame:
    """Select ``side`` (sale or return), quantity and value, using absolute values for returns."""

    def size_column(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(is_sale(), value).otherwise(F.abs(value)).alias(name)

    side = F.when(is_sale(), "sale").otherwise("return").alias("side")
    return lines.filter(is_sale() | is_return()).select(
        side, *map(size_column, _SIZE_COLUMNS)
    )


def line_box_stats(lines: DataFrame) -> DataFrame:
    """Compute quantity and value box-plot stats per side, on positive values for a log axis."""
    positive_sizes = materialize_value_counts(
        line_sizes(lines).filter(F.col("monetary_value") > 0)
    )
    return box_stats(
        melt(positive_sizes, ["side", "weight"], _SIZE_COLUMNS, "measure"),
        ["side", "measure"],
    )


def outlier_fences(lines: DataFrame, level: float = OUTLIER_QUANTILE) -> DataFrame:
    """Compute upper quantile fences on quantity and value per side and count lines above either."""
    size_counts = materialize_value_counts(line_sizes(lines))
    values = melt(size_counts, ["side", "weight"], _SIZE_COLUMNS, "measure")

    def get_fence(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("fence")))

    fences = (
        quantiles(values, ["side", "measure"], {"fence": level})
        .groupBy("side")
        .agg(
            get_fence("quantity").alias("quantity_fence"),
            get_fence("monetary_value").alias("value_fence"),
        )
    )
    exceeds_fence = F.expr("quantity > quantity_fence OR monetary_value > value_fence")
    return (
        join_group_stats(size_counts, fences, ["side"])
        .groupBy("side")
        .agg(
            F.sum("weight").alias("line_count"),
            F.max("quantity_fence").alias("quantity_fence"),
            F.max("value_fence").alias("value_fence"),
            F.sum(F.when(exceeds_fence, F.col("weight")).otherwise(0)).alias(
                "lines_beyond"
            ),
        )
    )


def approx_line_percentiles(
    lines: DataFrame, levels: Sequence[int] = TAIL_BASIS_POINTS
) -> DataFrame:
    """Estimate quantity and value percentiles per side, within one basis point of rank error."""
    group_cols = ["side", "measure"]
    values = melt(line_sizes(lines), ["side"], _SIZE_COLUMNS, "measure")
    estimates = approx_quantiles(
        values, group_cols, [level / 10_000 for level in levels], 0.0001
    )
    basis_points = F.round(F.col("level") * 10_000).cast("int")
    return estimates.select(
        *group_cols, basis_points.alias("basis_points"), "n", "estimate"
    )
