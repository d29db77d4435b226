"""Clean raw invoice lines into valid transactions.

`clean` is the production pipeline. `standard_lines` is a less strict variant for audits that keeps
duplicates and outliers so they can be analyzed.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import null_as_false, normalize_double, stable_mean
from ebbline.functions.text import strip
from ebbline.functions.times import timestamp_ntz_literal
from ebbline.operators.grouping import apply_per_group, materialize_partitioned
from ebbline.operators.joins import lookup_join
from ebbline.rules import DEFAULT_RULES, CleaningRules
from ebbline.schemas import CUSTOMER, LINE_SCHEMA, require_columns
from ebbline.sources.workspace import materialize

_PRICING_COLUMNS = ("stock_code", "quantity", "price")
# Duplicates match on every column; this subset is cheap to read and nearly unique per line.
_PARTITION_KEYS = (CUSTOMER, "invoice_ts", "stock_code")


def is_sale() -> Column:
    """Check for a positive quantity. A zero or null quantity is neither a sale nor a return."""
    return F.col("quantity") > 0


def is_return() -> Column:
    """Check for a negative quantity, regardless of the invoice number."""
    return F.col("quantity") < 0


def line_value() -> Column:
    """Compute quantity times price, which is negative for returns."""
    return F.col("quantity") * F.col("price")


def is_price_missing() -> Column:
    """Check whether the price is null or zero. A negative price is invalid, but not missing."""
    return F.col("price").isNull() | (F.col("price") == 0)


def is_admin_code(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether the stock code marks an administrative entry such as postage."""
    return null_as_false(F.col("stock_code").isin(list(rules.admin_codes)))


def is_standard_code(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether the stock code matches the catalog product pattern."""
    return null_as_false(F.col("stock_code").rlike(rules.standard_code))


def exceeds_price_limit(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether the absolute price exceeds ``rules.max_price``."""
    return null_as_false(~F.col("price").between(-rules.max_price, rules.max_price))


def exceeds_quantity_limit(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether the absolute quantity exceeds ``rules.max_quantity``."""
    return null_as_false(
        ~F.col("quantity").between(-rules.max_quantity, rules.max_quantity)
    )


def is_outlier(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether the price or the quantity exceeds its limit."""
    return exceeds_price_limit(rules) | exceeds_quantity_limit(rules)


def is_valid_transaction(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether the line has a positive price and is not an outlier."""
    return (F.col("price") > 0) & ~is_outlier(rules)


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer ID, which is required to track churn."""
    return lines.filter(F.col(CUSTOMER).isNotNull())


def normalize_missing(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select line columns and ``keep``, setting missing descriptions to '' and prices to null."""
    description = F.col("description")
    lines = require_columns(raw, LINE_SCHEMA, "invoice lines").select(
        *LINE_SCHEMA, *keep
    )
    return lines.withColumns(
        {
            "description": F.when(
                description.isNull() | description.isin("NaN", "nan"), ""
            ).otherwise(description),
            "price": normalize_double(F.col("price")),
        }
    )


def strip_codes(lines: DataFrame) -> DataFrame:
    """Trim whitespace from stock codes, preserving case."""
    return lines.withColumn("stock_code", strip(F.col("stock_code")))


def normalize(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize the line columns for deduplication and pass the ``keep`` columns through."""
    return strip_codes(normalize_missing(raw, keep))


def with_line_value(lines: DataFrame) -> DataFrame:
    """Add ``monetary_value``."""
    return lines.withColumn("monetary_value", line_value())


def product_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the normalized lines of known customers, excluding admin codes."""
    return drop_anonymous(normalize(raw)).filter(~is_admin_code(rules))


def distinct_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate `product_lines`. Heavily duplicated lines are combined before the shuffle."""
    return apply_per_group(
        product_lines(raw, rules), _PARTITION_KEYS, lambda df: df.dropDuplicates()
    )


def deduplicate_with_known_ts(
    raw: DataFrame, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Materialize the rows of `distinct_lines` with pruned columns and a ``known_ts`` timestamp.

    ``known_ts`` is the later of the line's earliest ``received_ts`` and its ``invoice_ts``.
    Point-in-time queries can filter on it instead of deduplicating again for each date.
    """
    lines = drop_anonymous(normalize(raw, ["received_ts"])).filter(
        ~is_admin_code(rules)
    )
    known_ts = F.min(F.greatest("received_ts", "invoice_ts")).alias("known_ts")
    deduplicated = apply_per_group(
        lines, _PARTITION_KEYS, lambda df: df.groupBy(*LINE_SCHEMA).agg(known_ts)
    )
    return materialize_partitioned(
        deduplicated.select(*prune_columns(deduplicated, columns).columns, "known_ts")
    )


def prune_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given line columns plus the stock code, quantity and price needed for cleaning."""
    return lines.select(
        *(name for name in LINE_SCHEMA if name in columns or name in _PRICING_COLUMNS)
    )


def donor_prices(lines: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each product's positive prices as ``donor_price``."""
    priced_lines = lines.filter(F.col("price") > 0)
    return priced_lines.groupBy("stock_code").agg(
        stable_mean(F.col("price")).alias("donor_price")
    )


def imputed_lines(
    lines: DataFrame, reference_lines: DataFrame | None = None
) -> DataFrame:
    """Return the lines missing a price, imputed with the product's mean (null if it has none).

    Only these few lines are joined to the price lookup, so the join never shuffles priced lines.
    Mean prices are computed from ``reference_lines``, which defaults to ``lines``.
    """
    mean_prices = donor_prices(lines if reference_lines is None else reference_lines)
    joined = lookup_join(lines.filter(is_price_missing()), mean_prices, ["stock_code"])
    return joined.withColumn("price", F.col("donor_price")).drop("donor_price")


def impute_prices(lines: DataFrame) -> DataFrame:
    """Return all lines, filling missing prices with the product's mean price."""
    return lines.filter(~is_price_missing()).unionByName(imputed_lines(lines))


def filter_valid_transactions(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop outliers and lines without a positive price, then add ``monetary_value``."""
    return with_line_value(lines.filter(is_valid_transaction(rules)))


def finalize_prices(
    deduplicated: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    fit_until: datetime | None = None,
) -> DataFrame:
    """Materialize `distinct_lines` output for cheap rescans, impute prices and drop invalid lines.

    Outliers contribute to the mean prices before they are dropped. If ``fit_until`` is set, only
    lines dated up to then contribute, so later prices cannot leak into earlier features.
    """
    return finalize_materialized_prices(
        materialize_partitioned(deduplicated), rules, fit_until
    )


def finalize_materialized_prices(
    lines: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    fit_until: datetime | None = None,
) -> DataFrame:
    """Apply the `finalize_prices` steps to deduplicated lines that are already materialized."""
    reference_lines = (
        lines.filter(F.col("invoice_ts") <= timestamp_ntz_literal(fit_until))
        if fit_until
        else lines
    )
    imputed = materialize(imputed_lines(lines, reference_lines))
    return filter_valid_transactions(lines.unionByName(imputed), rules)


def clean(
    raw: DataFrame,
    columns: Sequence[str] = tuple(LINE_SCHEMA),
    rules: CleaningRules = DEFAULT_RULES,
    fit_until: datetime | None = None,
) -> DataFrame:
    """Deduplicate known customers' product lines, impute missing prices and drop invalid lines.

    Deduplication always compares all eight line columns. ``columns`` lists those needed downstream
    besides stock code, quantity and price, so that no others are materialized.
    """
    required_cols = [*columns, "invoice_ts"] if fit_until else columns
    return finalize_prices(
        prune_columns(distinct_lines(raw, rules), required_cols), rules, fit_until
    )


def clean_stateless(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return valid product lines without deduplicating or imputing prices.

    Each line is validated independently, which suits streaming and incremental loads.
    """
    return product_lines(raw, rules).filter(is_valid_transaction(rules))


def catalog_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return known customers' normalized lines whose stock code matches the catalog pattern."""
    return drop_anonymous(normalize(raw)).filter(is_standard_code(rules))


def standard_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Impute prices and add values to `catalog_lines`, keeping duplicates, outliers and negatives.

    Nothing is materialized, so priced lines, unpriced lines and mean prices each need a scan.
    Imputation is per stock code, so the code pattern is checked last and only once per line.
    """
    imputed = impute_prices(drop_anonymous(normalize(raw)))
    return with_line_value(
        imputed.filter(F.col("price").isNotNull() & is_standard_code(rules))
    )
