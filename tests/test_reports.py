"""Tests for charts, model reports and drift against hand-computed or NumPy reference values."""

import math

import numpy as np
import pandas as pd
import pytest
from ebbline.models.drift import DriftBaseline
from ebbline.operators import distributions
from ebbline.operators.quantiles import box_stats
from ebbline.plans import customers_sql, training
from ebbline.sources.tables import create_literal_table
from tests.compare import assert_same_rows, run_sql

VALUE_SCHEMA = {"kind": "string", "value": "double"}
SCORE_SCHEMA = {
    "model_name": "string",
    "customer_id": "bigint",
    "is_churned": "int",
    "probability": "double",
}


def make_values(spark, values):
    return create_literal_table(spark, [("a", value) for value in values], VALUE_SCHEMA)


def make_scores(spark, labels, **models):
    rows = [
        (name, i, labels[i], p) for name in models for i, p in enumerate(models[name])
    ]
    return create_literal_table(spark, rows, SCORE_SCHEMA)


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    values = [0.0, 1.0, 2.0, 2.0, 3.9, 8.0]
    counts, edges = (array.tolist() for array in np.histogram(values, bins=4))
    actual_df = distributions.histograms(
        make_values(spark, values).toDF("kind", "x"), {"x": 4}
    )
    assert_same_rows(actual_df, zip(["x"] * 4, range(4), edges, edges[1:], counts))


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [-4.1, -4.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 12.1]
    actual_df = box_stats(make_values(spark, values), ["kind"])
    assert_same_rows(actual_df, [("a", 9, 2.0, 4.0, 6.0, -4.0, 7.0, 2)])


def test_density_matches_gaussian_kde_with_scotts_bandwidth(spark):
    values = np.array([0.0, 1.0, 1.0, 2.5, 9.0])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(-3 * bandwidth, 9 + 3 * bandwidth, 20)
    kernel_means = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    )
    actual_df = distributions.densities(
        make_values(spark, values), ["kind"], margin=3.0, points=20
    )
    expected = zip(range(20), grid, kernel_means / bandwidth / math.sqrt(2 * math.pi))
    assert_same_rows(actual_df.select("point_no", "x", "density"), expected)


def test_correlations_use_pairwise_complete_rows(spark):
    rows = zip([1.0, 2.0, 4.0, None, 7.0], [2.0, 1.0, 9.0, 3.0, math.nan], [5.0] * 5)
    df = create_literal_table(spark, rows, dict.fromkeys("abc", "double"))
    r = np.corrcoef([1, 2, 4], [2, 1, 9])[0, 1]
    expected = [("a", "b", 3, r), ("a", "c", 4, None), ("b", "c", 4, None)]
    assert_same_rows(distributions.correlations(df, list("abc")), expected)


def test_scatter_grid_shares_axes_and_pads_constant_axis(spark):
    rows = [
        ("c", "p", 0.0, 7.0),
        ("c", "p", 0.1, 7.0),
        ("c", "q", 0.3, 7.0),
        ("c", "q", 0.2, 7.0),
    ]
    schema = {"chart": "string", "series": "string", "x": "double", "y": "double"}
    actual_df = distributions.scatter_grid(
        create_literal_table(spark, rows, schema), ["chart"], ["series"], 3
    )
    y_edges = 6.5 + 1 / 3, 6.5 + 2 / 3
    expected = [
        ("c", "p", 0, 1, 0.0, 0.1, *y_edges, 1),
        ("c", "p", 1, 1, 0.1, 0.2, *y_edges, 1),
    ]
    assert_same_rows(actual_df, [*expected, ("c", "q", 2, 1, 0.2, 0.3, *y_edges, 2)])


def reference_psi(baseline: pd.Series, current: pd.Series) -> float:
    def assign_bins(values: pd.Series) -> pd.Series:
        if baseline.name == "country":
            return values.where(values.isin(baseline) | values.isna(), "unseen").fillna(
                "missing"
            )
        edges = baseline.dropna().quantile(np.arange(1, 10) / 10).to_numpy()
        return pd.Series((values.to_numpy()[:, None] - edges > 1e-6).sum(axis=1)).mask(
            values.isna().to_numpy(), -1
        )

    shares = pd.concat(
        [
            assign_bins(sample).value_counts(normalize=True)
            for sample in (baseline, current)
        ],
        axis=1,
    )
    baseline_share, current_share = shares.fillna(0).clip(lower=1e-4).to_numpy().T
    return (
        (current_share - baseline_share) * np.log(current_share / baseline_share)
    ).sum()


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_feature_drift_matches_reference_psi(spark, request, data):
    data_dir = request.getfixturevalue(data)
    baseline = pd.read_parquet(f"{data_dir}/customer_matrix.parquet").query(
        "is_churned in (0, 1)"
    )
    current_sql = customers_sql.CUSTOMER_DATASET.replace("SELECT 269", "SELECT 0")
    current = run_sql(current_sql, data_dir).to_pandas()
    expected = []
    for feature in baseline.columns.drop(["customer_id", "is_churned"]):
        null_counts = [
            int(sample[feature].isna().sum()) for sample in (baseline, current)
        ]
        psi = reference_psi(baseline[feature], current[feature])
        expected.append(
            (feature, len(baseline), len(current), *null_counts, psi, bool(psi > 0.25))
        )
    assert_same_rows(training.feature_drift(spark, data_dir), expected)


def test_drift_is_null_when_baseline_or_current_is_empty(spark):
    df = make_values(spark, [1.0, None])
    empty_df = make_values(spark, [])
    actual_df = (
        DriftBaseline.fit(empty_df)
        .compare(df)
        .union(DriftBaseline.fit(df).compare(empty_df))
    )
    counts = [("kind", 0, 2, 0, 0), ("value", 0, 2, 0, 1)]
    counts += [("kind", 2, 0, 0, 0), ("value", 2, 0, 1, 0)]
    assert_same_rows(actual_df, [(*row, None, None) for row in counts])
