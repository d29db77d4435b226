"""Comparisons of churned and active customers in a customer dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ebbline.functions.numbers import clip, normalize_double
from ebbline.operators.audits import null_profile
from ebbline.operators.quantiles import melt, quantiles
from ebbline.schemas import CUSTOMER, LABEL


def filter_labelled(customers: DataFrame) -> DataFrame:
    """Return the customers with a churn label of 0 or 1."""
    return customers.filter(F.col(LABEL).isin(0, 1))


def column_roles(customers: DataFrame) -> dict[str, str]:
    """Map each column to its training role: 'id', 'label', 'numeric' or 'categorical'."""
    fixed_roles = {CUSTOMER: "id", LABEL: "label"}
    return {
        field.name: fixed_roles.get(
            field.name,
            "numeric" if isinstance(field.dataType, NumericType) else "categorical",
        )
        for field in customers.schema
    }


def columns_in_role(customers: DataFrame, role: str) -> list[str]:
    """Return the names of the columns that have the given role in `column_roles`."""
    return [
        name
        for name, column_role in column_roles(customers).items()
        if column_role == role
    ]


def describe_columns(customers: DataFrame) -> DataFrame:
    """Return each column's position, role, and non-missing and missing counts."""
    roles = column_roles(customers)
    position = F.array_position(F.lit(list(roles)), F.col("column_name")).cast("int")
    return null_profile(customers).select(
        "column_name",
        position.alias("column_no"),
        F.element_at(F.lit(list(roles.values())), position).alias("column_role"),
        "filled_count",
        F.col("null_count").alias("missing_count"),
    )


def feature_values(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per labelled customer and ``feature`` with a non-missing ``value``."""
    return melt(filter_labelled(customers), [LABEL], features, "feature")


def class_balance(customers: DataFrame) -> DataFrame:
    """Return each label's customer count, share and class weights for balanced training."""
    global_window = Window.partitionBy()
    class_size = F.col("customers")
    total = F.sum(class_size).over(global_window)
    counts = (
        filter_labelled(customers).groupBy(LABEL).agg(F.count("*").alias("customers"))
    )
    return counts.withColumns(
        {
            "share_pct": 100 * class_size / total,
            "balanced_weight": total / (2 * class_size),
            "boosting_weight": F.when(
                F.col(LABEL) == 1, (total - class_size) / class_size
            ).otherwise(1.0),
        }
    )


def medians_by_label(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact median of each feature per label."""
    medians = quantiles(
        feature_values(customers, features), [LABEL, "feature"], {"median": 0.5}
    )
    median_cols = [
        F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f) for f in features
    ]
    labels = filter_labelled(customers).select(LABEL).distinct()
    return (
        labels.unionByName(medians, allowMissingColumns=True)
        .groupBy(LABEL)
        .agg(*median_cols)
    )


def return_friction(customers: DataFrame) -> DataFrame:
    """Compute churn rate and lift by return frequency and return value ratio (in 10% buckets)."""

    def bucketize(value: Column, max_bucket: int) -> Column:
        return F.coalesce(
            F.floor(clip(normalize_double(value), 0, max_bucket)).cast("int"), F.lit(-1)
        )

    buckets = filter_labelled(customers).groupBy(
        bucketize(F.col("return_frequency"), 3).alias("frequency_band"),
        bucketize(10 * F.col("return_value_ratio"), 10).alias("ratio_band"),
    )
    global_window = Window.partitionBy()
    overall_churn_rate = F.sum("churned").over(global_window) / F.sum("customers").over(
        global_window
    )
    return buckets.agg(
        F.count("*").alias("customers"),
        F.sum(LABEL).alias("churned"),
        F.avg(LABEL).alias("churn_rate"),
    ).withColumn("lift", F.try_divide("churn_rate", overall_churn_rate))


def top_spend_at_risk(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` customers per country by lifetime spend times churn probability.

    Each task keeps only its local top N before the shuffle, so a dominant country causes no skew.
    """
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("spend_at_risk"), CUSTOMER
    )
    return (
        scored.withColumn(
            "spend_at_risk", F.col("probability") * F.col("lifetime_spend")
        )
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .filter(F.col("risk_rank") <= top_n)
        .select(
            "country",
            "risk_rank",
            CUSTOMER,
            "lifetime_spend",
            "probability",
            "spend_at_risk",
        )
    )
