"""Splitting, encoding, fitting and scoring, against exact solutions and held-out accuracy."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from ebbline.plans import customers_sql, training
from ebbline.plans.inputs import customer_matrix
from ebbline.session import run_in_parallel
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.shop import write_tables


def read_matrix_as_pandas(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/customer_matrix.parquet")


@pytest.fixture(scope="module")
def fitted(spark, odd_dir, medium_dir, tmp_path_factory):
    """The slow jobs' results and output folders, computed side by side."""
    jobs = {
        training.logistic_odds_ratios: odd_dir,
        training.tune_logistic: odd_dir,
        training.forest_churn_scores: medium_dir,
        training.boosted_churn_scores: medium_dir,
        training.boosted_feature_gains: odd_dir,
    }

    def run(job, data_dir, out):
        return job.__name__, (job(spark, data_dir, out).toPandas(), out)

    runs = [
        partial(run, *job, str(tmp_path_factory.mktemp("model")))
        for job in jobs.items()
    ]
    return dict(run_in_parallel(spark, runs))


def test_odds_ratios_come_from_the_exact_optimum(fitted, odd_dir):
    report, _ = fitted["logistic_odds_ratios"]
    optimum = brute_force.Logistic(read_matrix_as_pandas(odd_dir)).coefficients
    assert dict(zip(report.feature, report.coefficient)) == pytest.approx(
        dict(optimum), abs=0.002
    )
    assert list(report.odds_ratio) == pytest.approx(list(np.exp(report.coefficient)))
    assert list(report.impact_rank) == list(range(1, len(optimum) + 1))
    assert report.coefficient.abs().is_monotonic_decreasing


def test_current_customers_are_scored_on_all_their_lines(spark, small_dir):
    scores = (
        training.score_current_customers(spark, small_dir)
        .toPandas()
        .set_index("customer_id")
    )
    today = customers_sql.CUSTOMER_DATASET.replace("SELECT 269", "SELECT 0")
    customers = run_sql(today, small_dir).to_pandas()
    exact = brute_force.Logistic(read_matrix_as_pandas(small_dir)).probability(
        customers
    )
    assert dict(scores.probability) == pytest.approx(dict(exact), abs=0.005)
    assert dict(scores.recency) == dict(zip(customers.customer_id, customers.recency))


def test_the_call_list_holds_each_countrys_riskiest_open_accounts(spark, medium_dir):
    calls = (
        training.top_accounts_at_risk(spark, medium_dir)
        .toPandas()
        .sort_values("risk_rank")
    )
    matrix = read_matrix_as_pandas(medium_dir)
    accounts = matrix[matrix.is_churned.isna() & (matrix.lifetime_spend > 0)]
    chances = brute_force.Logistic(matrix).probability(accounts).to_numpy()
    accounts = accounts.assign(risk=chances * accounts.lifetime_spend)
    for country, group in accounts.groupby("country"):
        listed = calls[calls.country == country]
        assert list(listed.risk_rank) == list(range(1, min(len(group), 20) + 1))
        expected = group.nlargest(20, "risk")
        assert set(listed.customer_id) == set(expected.customer_id)
        assert listed.spend_at_risk.is_monotonic_decreasing


def test_reasons_are_the_three_largest_parts_of_the_log_odds(spark, fitted, odd_dir):
    report, out = fitted["logistic_odds_ratios"]
    reasons = training.churn_reasons(spark, odd_dir, model_path=f"{out}/model")
    matrix = read_matrix_as_pandas(odd_dir)
    coefficients = dict(zip(report.feature, report.coefficient))
    design = brute_force.encode(matrix[matrix.is_churned.isin([0, 1])], matrix)
    expected = []
    for customer, values in zip(
        matrix.customer_id, design.round(12).to_dict("records")
    ):
        present = [
            name for name, value in values.items() if value or name.startswith("num__")
        ]
        leaders = sorted(
            present, key=lambda name: (-coefficients[name] * values[name], name)
        )[:3]
        for rank, name in enumerate(leaders, start=1):
            parts = values[name], coefficients[name], values[name] * coefficients[name]
            expected.append((customer, rank, name, *parts))
    assert_same_rows(reasons, expected)
