"""Tests for expected months and lifetime value on a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest

from churnline.reports.retention import customer_lifetime_value
from tests.support import assert_same_rows, write_customer_folder, collect_sorted_rows

COLUMNS = ("plan_type", "tenure_months", "monthly_charges", "churn")
CUSTOMERS = [
    ("A", 0, 10, False),
    ("A", 2, 10, True),
    ("A", 2, -2, False),
    ("A", 38, 10, True),
    (None, 5, None, False),
    (None, 6, 10, True),
    ("a", 2**31 - 1, 1, False),
    ("A", -1, 10, False),
    ("A", 1, 10, None),
]


@pytest.mark.parametrize(
    "horizon, first, third", [(36, 1 + 35 * 2 / 3, 35.0), (1, 1.0, 1.0)]
)
def test_expected_months_follow_plan_survival_curve(
    spark, tmp_path, horizon, first, third
):
    folder = write_customer_folder(
        tmp_path, [dict(zip(COLUMNS, row)) for row in CUSTOMERS]
    )
    lifetime_value_df = customer_lifetime_value(spark, folder, horizon)
    full_horizon = float(horizon)
    assert_same_rows(
        collect_sorted_rows(
            lifetime_value_df, "customer_id", "expected_months", "lifetime_value"
        ),
        [
            (1, first, 10 * first),
            (3, third, -2 * third),
            (5, 0.0, None),
            (7, full_horizon, full_horizon),
        ],
    )
