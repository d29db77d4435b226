"""Test that sketch-based jobs match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from ebbline.plans import (
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    exploration,
)
from ebbline.plans.ingestion_sql import EXPORT_TRANSACTIONS_CSV
from ebbline.plans.transactions_sql import CLEAN_STANDARD_LINES
from tests.compare import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_is_close(estimate, values, quantile, rank_error):
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_line_percentiles(spark, data_dir):
    lines = run_sql(CLEAN_STANDARD_LINES, data_dir).to_pandas()[
        ["quantity", "monetary_value"]
    ]
    lines_by_side = {
        "sale": lines[lines.quantity > 0],
        "return": lines[lines.quantity < 0].abs(),
    }
    rows = exploration.approx_line_percentiles(spark, data_dir).collect()
    assert len(rows) == 2 * 2 * 9
    for row in rows:
        values = lines_by_side[row.side][row.measure]
        assert row.n == len(values)
        assert_rank_is_close(row.estimate, values, row.basis_points / 10_000, 0.0001)


def test_purchase_cadence(spark, data_dir):
    gaps = run_sql(customers_sql.PURCHASE_GAPS, data_dir).to_pandas()
    rows = customers.approx_purchase_cadence(spark, data_dir).collect()
    assert len(rows) == 3 * gaps.segment.nunique()
    for row in rows:
        values = gaps.gap_days[gaps.segment == row.segment]
        assert row.gap_count == len(values)
        assert_rank_is_close(row.estimate_days, values, row.level_pct / 100, 0.001)


def test_active_customers(spark, data_dir):
    sales = run_sql(
        f"""SELECT segment, unnest([strftime(invoice_ts, '%Y-%m'), 'all']) AS period,
                   customer_id, invoice
            FROM ({EXPORT_TRANSACTIONS_CSV}) WHERE quantity > 0 AND invoice_ts IS NOT NULL""",
        data_dir,
    )
    grouped_sales = sales.to_pandas().groupby(["segment", "period"])
    rows = customers.approx_active_customers(spark, data_dir).collect()
    assert len(rows) == len(grouped_sales)
    for row in rows:
        lines = grouped_sales.get_group((row.segment, row.period))
        assert row.line_count == len(lines)
        assert row.buyers == pytest.approx(lines.customer_id.nunique(), rel=0.05, abs=2)
        assert row.invoices == pytest.approx(lines.invoice.nunique(), rel=0.05, abs=2)


def test_roc_curve(spark, data_dir):
    exact_points = (
        run_sql(evaluation_sql.ROC_POINTS, data_dir)
        .to_pandas()
        .dropna(subset=["tpr", "fpr"])
    )
    approx_curves = (
        evaluation.approx_roc_curve(spark, data_dir).toPandas().sort_values("fpr_pct")
    )
    assert set(approx_curves.model_name) == set(exact_points.model_name)
    for model_name, curve in approx_curves.groupby("model_name"):
        exact = exact_points[exact_points.model_name == model_name].sort_values(
            "point_no"
        )
        assert list(curve.fpr_pct) == list(range(101))
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        assert curve.auc.to_numpy() == pytest.approx(
            np.trapezoid(exact.tpr, exact.fpr), abs=0.002
        )
        interpolated_tpr = np.interp(
            curve.fpr_pct / 100 + curve.tpr, exact.fpr + exact.tpr, exact.tpr
        )
        assert curve.tpr.to_numpy() == pytest.approx(interpolated_tpr, abs=0.005)
