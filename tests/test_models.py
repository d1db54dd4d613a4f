"""Validate the ML models against NumPy references, synthetic effects and holdout metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnline.catalog import QUERIES
from churnline.ml import kdtree
from churnline.ml.discounts import discount_retention_effect
from churnline.ml.lookalikes import SIMILARITY_COLUMNS, nearest_churned_customer
from churnline.ml.pricing import PRICE_INPUTS, expected_monthly_charges
from churnline.ml.ratios import HAZARD_INPUTS, churn_hazard_ratios, churn_odds_ratios
from churnline.ml.risk import (
    churn_model_lift,
    churn_risk_explanations,
    churn_risk_scores,
    evaluate_scores,
)
from churnline.ml.segments import USAGE_FEATURES, usage_segments
from churnline.plans.churn_view import VIEW_NUMERIC_COLUMNS
from churnline.sql_statements import load_statement
from churnline.streaming.scoring import stream_churn_scoring
from tests.support import (
    write_customer_folder,
    data_folder,
    connect_duckdb,
    make_messages,
    record,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    """Edge-case dataset: one-third identical rows, constant and collinear columns, nulls, an outlier."""
    rng = np.random.default_rng(4)

    def make_customer(base_value: int, tenure: int) -> dict:
        return dict.fromkeys([*VIEW_NUMERIC_COLUMNS, *USAGE_FEATURES], base_value) | {
            "age": 40,
            "tenure_months": tenure,
            "monthly_charges": base_value + tenure / 10,
            "roaming_usage": 0.1,
            "plan_type": ["A", "a", ""][tenure % 3],
            "multiple_lines": tenure % 3 == 0,
            "premium_support": base_value > 4,
            "churn": bool(rng.random() < 0.1 + base_value % 10 / 20),
        }

    rows = [make_customer(3, 3) for _ in range(100)]
    rows += [make_customer(*rng.integers(0, 10, 2).tolist()) for _ in range(200)]
    rows += [make_customer(9_000_000, 2_000_000) | {"churn": True}, {}, {"churn": True}]
    return write_customer_folder(tmp_path_factory.mktemp("awkward"), rows)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def load_complete_customers(folder: str, columns) -> pd.DataFrame:
    """Return the customers with no nulls in `columns`, indexed by customer ID."""
    customers = connect_duckdb(folder).sql(load_statement("current_values")).df()
    return customers.set_index("customer_id").sort_index()[list(columns)].dropna()


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def standardize(features) -> np.ndarray:
    values = np.asarray(features, dtype=float)
    has_variance = np.ptp(values, axis=0) > 0
    return (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0), np.inf
    )


def numerical_gradient(loss, weights: np.ndarray) -> np.ndarray:
    steps = np.eye(len(weights)) * 1e-5
    return np.array(
        [(loss(weights + step) - loss(weights - step)) / 2e-5 for step in steps]
    )


def auc(scores, labels) -> float:
    ranks = pd.Series(scores).astype(float).rank().to_numpy()
    is_positive = np.asarray(labels, dtype=bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_odds_ratios_minimize_regularized_loss(spark, folder):
    customers = load_complete_customers(folder, [*VIEW_NUMERIC_COLUMNS, "churn"])
    features = standardize(customers[list(VIEW_NUMERIC_COLUMNS)])
    churn = customers.churn.to_numpy(float)

    def loss(weights):
        log_odds = weights[0] + features @ weights[1:]
        return np.mean(np.logaddexp(0, log_odds) - churn * log_odds) + 0.005 * sum(
            weights[1:] ** 2
        )

    result = churn_odds_ratios(spark, folder).toPandas().set_index("term")
    weights = np.log(result.odds_ratio[["intercept", *VIEW_NUMERIC_COLUMNS]].to_numpy())
    assert np.abs(numerical_gradient(loss, weights)).max() < 1e-8
    assert set(result.customers) == {len(customers)}


def test_hazard_ratios_minimize_regularized_loss(spark, folder):
    customers = load_complete_customers(
        folder, [*HAZARD_INPUTS, "tenure_months", "churn"]
    )
    customers = customers[customers.tenure_months >= 0]
    features = standardize(customers[list(HAZARD_INPUTS)])
    tenure = customers.tenure_months.to_numpy(int)
    events = np.flatnonzero(customers.churn)

    def loss(weights):
        score = features @ weights
        log_likelihood = sum(
            score[i] - np.log(np.exp(score[tenure >= tenure[i]]).sum()) for i in events
        )
        return -log_likelihood / len(customers) + 0.005 * sum(weights**2)

    result = churn_hazard_ratios(spark, folder).toPandas().set_index("term")
    weights = np.log(result.hazard_ratio[list(HAZARD_INPUTS)].to_numpy())
    assert np.abs(numerical_gradient(loss, weights)).max() < 1e-8
    assert set(result.events) == {len(events)}


def test_expected_charges_match_least_squares(spark, folder):
    customers = load_complete_customers(
        folder, ["plan_type", "monthly_charges", *PRICE_INPUTS]
    )
    plan_dummies = pd.get_dummies(customers.plan_type).to_numpy(float)
    design_matrix = np.hstack(
        [plan_dummies, standardize(customers[list(PRICE_INPUTS)])]
    )
    fitted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, customers.monthly_charges.to_numpy(float))[0]
    )
    result = to_pandas_by_customer(expected_monthly_charges(spark, folder))
    assert list(result.index) == list(customers.index)
    np.testing.assert_allclose(result.expected_charges, fitted, rtol=1e-9, atol=1e-7)


def test_segments_converge_and_outperform_quantile_bins(spark, folder):
    customers = load_complete_customers(folder, USAGE_FEATURES).astype(float)
    customers = customers[(customers >= 0).all(axis=1)]
    points = standardize(np.log1p(customers))
    result = to_pandas_by_customer(usage_segments(spark, folder))
    assert list(result.index) == list(customers.index)
    assert set(result.segment) == {1, 2, 3, 4, 5}

    labels = result.segment.to_numpy() - 1
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[range(len(points)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    groups = np.array_split(
        points[np.argsort(customers.data_usage_gb, kind="stable")], 5
    )
    assert sum(result.distance**2) <= sum(
        len(group) * group.var(axis=0).sum() for group in groups
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_segments_handle_few_distinct_points(spark, tmp_path, distinct):
    rows = [
        dict.fromkeys(USAGE_FEATURES, 1) | {"num_sms_sent": n}
        for n in [0] * 40 + [*range(distinct)]
    ]
    result = to_pandas_by_customer(
        usage_segments(spark, write_customer_folder(tmp_path, rows))
    )
    assert result.segment.nunique() == distinct
    assert result.distance.max() < 1e-9


def test_lookalikes_are_exact_nearest_neighbors(spark, folder):
    customers = load_complete_customers(folder, [*SIMILARITY_COLUMNS, "churn"])
    points = pd.DataFrame(
        standardize(customers[list(SIMILARITY_COLUMNS)]), customers.index
    )
    is_churned = customers.churn.to_numpy(bool)
    active = points[~is_churned]
    churned = points[is_churned]
    result = to_pandas_by_customer(nearest_churned_customer(spark, folder))
    assert list(result.index) == list(active.index)
    pairwise_distances = np.linalg.norm(
        active.to_numpy()[:, None] - churned.to_numpy(), axis=2
    )
    match_distances = np.linalg.norm(
        active.to_numpy() - churned.loc[result.match_id].to_numpy(), axis=1
    )
    np.testing.assert_allclose(
        result.distance, pairwise_distances.min(axis=1), atol=1e-12
    )
    np.testing.assert_allclose(result.distance, match_distances, atol=1e-12)


@pytest.mark.parametrize("size", [1, 33, 5000])
def test_kdtree_finds_nearest_neighbors(size):
    rng = np.random.default_rng(size)
    points = rng.integers(0, 9, (size, 3)).astype(float)
    queries = rng.normal(4, 10, (1500, 3))
    indices, distances = kdtree.find_nearest(points, queries)
    np.testing.assert_allclose(
        distances, np.linalg.norm(queries[:, None] - points, axis=2).min(1)
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(queries - points[indices], axis=1)
    )


def test_risk_is_calibrated_and_outperforms_service_call_baseline(spark, sample):
    scores_df = churn_risk_scores(spark, sample)
    result = to_pandas_by_customer(scores_df).join(
        load_complete_customers(sample, ["customer_service_calls"])
    )
    assert (
        len(result) == len(load_complete_customers(sample, []))
        and result.risk.between(0, 1).all()
    )
    assert (result.held_out == (result.index % 5 == 0)).all()
    labeled = result[result.churn.notna()]
    train = labeled[~labeled.held_out]
    holdout = labeled[labeled.held_out]
    assert train.risk.mean() == pytest.approx(train.churn.mean(), abs=0.005)
    holdout_auc = auc(holdout.risk, holdout.churn)
    assert (
        holdout_auc
        > auc(holdout.customer_service_calls.fillna(0), holdout.churn) + 0.03
    )
    assert evaluate_scores(scores_df.where("held_out")).auc == pytest.approx(
        holdout_auc, abs=1e-3
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_risk_scores(holdout_label: bool) -> list[tuple]:
        rows = [
            {"customer_id": n, "age": n, "churn": n > 60 if n % 5 else holdout_label}
            for n in range(-20, 100)
        ]
        scores_df = churn_risk_scores(
            spark, write_customer_folder(tmp_path / str(holdout_label), rows)
        )
        return collect_sorted_rows(scores_df, "customer_id", "risk")

    assert compute_risk_scores(True) == compute_risk_scores(False)


def test_top_risk_deciles_capture_more_churn_than_baseline(spark, sample):
    customers = load_complete_customers(sample, ["churn"]).join(
        load_complete_customers(sample, ["customer_service_calls"])
    )
    deciles = (
        churn_model_lift(spark, sample).toPandas().set_index("decile").sort_index()
    )
    sizes = np.bincount(10 * np.arange(len(customers)) // len(customers))
    assert list(deciles.customers) == list(sizes)
    assert deciles.churned.sum() == customers.churn.sum()
    np.testing.assert_allclose(
        deciles.lift, deciles.churned / sizes / customers.churn.mean()
    )
    baseline = customers.fillna({"customer_service_calls": 0}).sort_values(
        "customer_service_calls"
    )
    assert deciles.churned.loc[1:5].sum() > baseline.churn.tail(sizes[:5].sum()).sum()


def test_message_scores_outperform_service_call_baseline(spark, sample):
    records = connect_duckdb(sample).sql(load_statement("message_records"))
    accepted = (
        records.filter("customer_id IS NOT NULL AND fits").df().set_index("message_id")
    )
    scores = (
        stream_churn_scoring(spark, sample)
        .toPandas()
        .set_index("message_id")
        .sort_index()
    )
    assert (
        list(scores.index) == sorted(accepted.index) and scores.risk.between(0, 1).all()
    )
    scores = scores.join(accepted[["churn", "customer_service_calls"]])
    assert list(scores.reported_churn) == [
        {0: False, 1: True}.get(n) for n in scores.churn
    ]
    first_labeled = scores[scores.reported_churn.notna()].drop_duplicates("customer_id")
    baseline_auc = auc(
        first_labeled.customer_service_calls.fillna(0), first_labeled.reported_churn
    )
    assert auc(first_labeled.risk, first_labeled.reported_churn) > baseline_auc + 0.03


def test_message_score_ignores_customer_id_and_reported_churn(spark, tmp_path):
    customers = [{"age": n, "churn": n > 30} for n in range(60)]
    messages = make_messages(
        [record(1, age=50, churn=0), record(999, age=50, churn=1), record(1)]
    )
    scores_df = stream_churn_scoring(
        spark, write_customer_folder(tmp_path, customers, topic_messages=messages)
    )
    first, second, without_features = (
        risk for _, risk in collect_sorted_rows(scores_df, "message_id", "risk")
    )
    assert first == second > without_features


def test_explanations_identify_synthetic_churn_drivers(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = []
    causes = ["payment_method", "family_plan", "none"]
    for cause in rng.choice(causes, 4000, p=[0.06, 0.06, 0.88]):
        rows.append(
            {
                "cause": cause,
                "payment_method": "It's cash" if cause == "payment_method" else "Card",
                "family_plan": bool(cause != "family_plan"),
                "age": int(rng.integers(18, 80)),
                "churn": bool(rng.random() < (0.05 if cause == "none" else 0.4)),
            }
        )
    result = to_pandas_by_customer(
        churn_risk_explanations(spark, write_customer_folder(tmp_path, rows))
    )
    assert (result.risk_if_average < result.risk).all()
    assert not any(rows[customer_id - 1]["churn"] for customer_id in result.index)
    top_attribute = result[result.position == 1].attribute
    for customer_id, row in enumerate(rows, start=1):
        if row["cause"] != "none" and not row["churn"]:
            assert top_attribute[customer_id] == row["cause"]


def test_explanations_identify_rare_churn_driver(spark, tmp_path):
    rng = np.random.default_rng(7)
    locations = [f"Place {i % 200}" for i in range(12_000)]
    rows = [
        {
            "location": location,
            "churn": bool(rng.random() < (0.5 if location == "Place 7" else 0.1)),
        }
        for location in locations
    ]
    result = to_pandas_by_customer(
        churn_risk_explanations(spark, write_customer_folder(tmp_path, rows))
    )
    strong_effects = result[result.effect > 1]
    assert set(strong_effects.attribute) == {"location"} and set(
        strong_effects.value
    ) == {"Place 7"}
    assert len(strong_effects) == sum(
        row == {"location": "Place 7", "churn": False} for row in rows
    )


def test_recovers_synthetic_discount_effect_despite_confounding(spark, tmp_path):
    rng, size = np.random.default_rng(6), 20_000
    dissatisfied, responsive = rng.random((2, size)) < 0.5
    discounted = rng.random(size) < np.where(dissatisfied, 0.8, 0.2)

    def true_risk(discount):
        return 1 / (1 + np.exp(2 - 2.5 * dissatisfied + 1.5 * responsive * discount))

    churn = rng.random(size) < true_risk(discounted)
    assert churn[discounted].mean() > churn[~discounted].mean()
    columns = {
        "customer_service_calls": 5 * dissatisfied,
        "plan_type": np.where(responsive, "Basic", "Business"),
        "monthly_charges": 50,
        "discount_applied": discounted,
        "churn": churn,
    }
    folder = write_customer_folder(tmp_path, pd.DataFrame(columns).to_dict("records"))
    result = to_pandas_by_customer(discount_retention_effect(spark, folder))
    assert np.abs(result.risk_reduction - (true_risk(0) - true_risk(1))).mean() < 0.03
    assert np.abs(result.propensity - np.where(dissatisfied, 0.8, 0.2)).max() < 0.03
    assert result.offer[responsive & dissatisfied & ~discounted & ~churn].all()
    assert not result.offer[(~responsive & ~dissatisfied) | discounted | churn].any()


MODEL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("churnline.ml")
]


@pytest.mark.parametrize("name", [*MODEL_QUERIES, "stream_churn_scoring"])
def test_models_return_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, data_folder(tmp_path)).collect() == []


def test_models_handle_no_churned_customers(spark, tmp_path):
    rows = [
        dict.fromkeys(VIEW_NUMERIC_COLUMNS, n) | {"churn": False} for n in range(12)
    ]
    folder = write_customer_folder(tmp_path, rows)
    for query in (churn_odds_ratios, churn_hazard_ratios, nearest_churned_customer):
        assert query(spark, folder).collect() == []
    assert (
        to_pandas_by_customer(churn_risk_scores(spark, folder))
        .risk.between(0, 0.1)
        .all()
    )
    assert set(
        collect_sorted_rows(churn_model_lift(spark, folder), "churned", "lift")
    ) == {(0, None)}
