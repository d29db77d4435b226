"""Feature drift detection between current customers and a model's training data.

Drift is measured by the population stability index (PSI) over bins fitted on the training data:
deciles for numeric features and one bin per value for categorical features. Missing values have
their own bin.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.functions.numbers import normalize_double
from ebbline.operators.cohorts import columns_in_role
from ebbline.operators.joins import lookup_join, union_by_name
from ebbline.operators.quantiles import melt, quantiles
from ebbline.sources.tables import create_literal_table, read_table, write_table

DRIFT_THRESHOLD = 0.25
_DECILES = {f"decile_{decile}": decile / 10 for decile in range(1, 10)}
_EDGE_TOLERANCE = 1e-6
_MIN_BIN_SHARE = 1e-4
_EDGES_SCHEMA = {"feature": "string", "edges": "array<double>"}
_COUNTS_SCHEMA = {
    "feature": "string",
    "bin": "string",
    "train_rows": "bigint",
    "train_share": "double",
}

Edges = dict[str, list[float] | None]


def _bin_counts(customers: DataFrame, edges: Edges, count_col: str) -> DataFrame:
    """Count rows per ``feature`` and ``bin``; ``bin`` is null for missing values."""

    def assign_bin(feature: str) -> Column:
        if edges[feature] is None:
            return F.col(feature).cast("string")
        value = normalize_double(F.col(feature))
        bin_index = sum(
            (value - edge > _EDGE_TOLERANCE).cast("int") for edge in edges[feature]
        )
        return F.when(value.isNotNull(), bin_index).cast("string").alias(feature)

    binned = customers.select(*map(assign_bin, edges)).unpivot(
        [], list(edges), "feature", "bin"
    )
    return binned.groupBy("feature", "bin").agg(F.count("*").alias(count_col))


def _bin_share(count_col: str) -> Column:
    return F.try_divide(
        F.zeroifnull(count_col), F.sum(count_col).over(Window.partitionBy("feature"))
    )


@dataclass(frozen=True)
class DriftBaseline:
    """Bin edges per feature (None if categorical) and training row counts per bin."""

    edges: Edges
    counts: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DriftBaseline":
        """Fit a baseline by binning every column except the id and the label."""
        numeric_cols = columns_in_role(train_df, "numeric")
        deciles = quantiles(
            melt(train_df, [], numeric_cols, "feature"), ["feature"], _DECILES
        ).collect()
        edges = dict.fromkeys(columns_in_role(train_df, "categorical")) | {
            f: [] for f in numeric_cols
        }
        edges |= {row.feature: [row[name] for name in _DECILES] for row in deciles}
        counts = _bin_counts(train_df, edges, "train_rows")
        return cls(edges, counts.withColumn("train_share", _bin_share("train_rows")))

    def save(self, path: str) -> None:
        """Write the baseline as the ``edges`` and ``shares`` tables."""
        edges = create_literal_table(
            self.counts.sparkSession, self.edges.items(), _EDGES_SCHEMA
        )
        write_table(edges.coalesce(1), f"{path}/edges")
        write_table(self.counts, f"{path}/shares")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DriftBaseline":
        """Load a baseline written by `save`."""
        edges = dict(read_table(spark, f"{path}/edges", _EDGES_SCHEMA).collect())
        return cls(edges, read_table(spark, f"{path}/shares", _COUNTS_SCHEMA))

    def compare(self, customers: DataFrame) -> DataFrame:
        """Return ``psi``, ``is_drifted`` and both datasets' row and missing counts per feature."""
        categorical_cols = [
            feature for feature, edges in self.edges.items() if edges is None
        ]
        count_cols = ("train_rows", "current_rows")
        sums = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
        is_missing = F.col("bin").isNull()
        is_unseen = (
            F.col("feature").isin(categorical_cols)
            & ~is_missing
            & (F.col("train_rows") == 0)
        )
        bins = (
            union_by_name(
                [self.counts, _bin_counts(customers, self.edges, "current_rows")]
            )
            .groupBy("feature", "bin")
            .agg(*sums)
            .groupBy(
                "feature", is_missing.alias("missing"), F.when(~is_unseen, F.col("bin"))
            )
            .agg(*sums)
        )
        expected, actual = (
            F.greatest(_bin_share(name), F.lit(_MIN_BIN_SHARE)) for name in count_cols
        )
        psi_terms = bins.withColumn(
            "term", (actual - expected) * F.log(actual / expected)
        )
        features = create_literal_table(
            customers.sparkSession, zip(self.edges), {"feature": "string"}
        )

        def count_missing(count_col: str) -> Column:
            return F.sum(F.when(F.col("missing"), F.col(count_col)).otherwise(0))

        is_comparable = (F.sum("train_rows") > 0) & (F.sum("current_rows") > 0)
        return (
            lookup_join(features, psi_terms, ["feature"])
            .groupBy("feature")
            .agg(
                *sums,
                count_missing("train_rows").alias("train_missing"),
                count_missing("current_rows").alias("current_missing"),
                F.when(is_comparable, F.sum("term")).alias("psi"),
            )
            .withColumn("is_drifted", F.col("psi") > DRIFT_THRESHOLD)
        )
