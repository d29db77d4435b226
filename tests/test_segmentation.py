"""Tests for product clustering against a reference k-means with multiple restarts."""

import numpy as np
import pytest
from ebbline.operators.products import with_log_features
from ebbline.plans import segments, segments_sql
from ebbline.plans.transactions_sql import CLEAN_STANDARD_LINES
from ebbline.sources.tables import create_literal_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql

POINT_SCHEMA = {"x": "double", "y": "double"}


def make_profiles(spark, rows):
    schema = {"total_quantity": "bigint", "avg_price": "double"}
    return with_log_features(create_literal_table(spark, rows, schema))


def assert_good_clustering(products):
    points = brute_force.standardize_points(products)
    labels = products.segment.to_numpy()
    centroids = brute_force.cluster_means(points, labels)
    assert sorted(set(labels)) == list(range(len(centroids)))
    assert (
        brute_force.pairwise_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    inertia = ((points - centroids[labels]) ** 2).sum()
    assert inertia <= 1.1 * brute_force.best_inertia(points, len(centroids))


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_each_k_converges_and_matches_reference_metrics(spark, request, data):
    data_dir = request.getfixturevalue(data)
    profiles = run_sql(segments_sql.PRODUCT_PROFILES, data_dir).to_pandas()
    points = brute_force.standardize_points(profiles)
    scores = segments.segment_count_scores(spark, data_dir).toPandas()
    assert sorted(set(scores.k)) == [3, 4, 5, 6]
    assert set(scores.k[scores.is_chosen]) == {scores.k[scores.silhouette.idxmax()]}
    for k, clusters in scores.sort_values("segment").groupby("k"):
        distances = brute_force.pairwise_distances(
            points, clusters[["centre_qty", "centre_price"]].to_numpy()
        )
        labels = distances.argmin(axis=1)
        metrics = clusters.iloc[0]
        assert list(clusters.products) == list(np.bincount(labels))
        reassigned_labels = brute_force.pairwise_distances(
            points, brute_force.cluster_means(points, labels)
        ).argmin(axis=1)
        assert list(reassigned_labels) == list(labels)
        assert metrics.inertia == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert metrics.inertia <= 1.1 * brute_force.best_inertia(points, k)
        expected_silhouette = brute_force.silhouettes(points, labels).mean()
        assert metrics.silhouette == pytest.approx(expected_silhouette, abs=0.002)
        assert metrics.davies_bouldin == pytest.approx(
            brute_force.davies_bouldin(points, labels)
        )


def test_stored_segment_silhouette_matches_pairwise_reference(spark, medium_dir):
    query = f"FROM ({segments_sql.PRODUCT_PROFILES}) JOIN product_segments USING (stock_code)"
    products = run_sql(query, medium_dir).to_pandas()
    scores = brute_force.silhouettes(
        products[["z_qty", "z_price"]].to_numpy(), products.segment
    )
    expected = (
        products.assign(score=scores).groupby("segment").score.agg(["size", "mean"])
    )
    actual_df = segments.segment_silhouette(spark, medium_dir)
    assert_same_rows(actual_df, expected.assign(overall=scores.mean()).itertuples())


def test_refine_segments_returns_no_rows_without_centroids(spark, empty_dir):
    assert segments.refine_segments(spark, empty_dir).isEmpty()
