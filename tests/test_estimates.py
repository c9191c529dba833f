"""Test that sketches stay within their error bounds and models outperform naive baselines on holdout data."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward_shop import write_edge_case_shop
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
    write_shop,
)
from tidemark.jobs import discover_jobs, get_expected_sql
from tidemark.jobs.estimates.buyers import customer_segments, predict_repeat_purchase
from tidemark.jobs.estimates.costs import estimate_missing_costs
from tidemark.jobs.estimates.recommendations import recommend_collections
from tidemark.jobs.estimates.sketches import (
    approx_distinct_buyers,
    approx_extract_lag,
    approx_heavy_keys,
    approx_key_split_points,
)
from tidemark.operators import recommend

PURCHASES_SQL = """
    shop_order_details l JOIN shop_orders USING (order_id) JOIN shop_products p ON p.id = l.product_id
    WHERE collection_id IS NOT NULL
"""


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def values(sql: str, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(sql, data_dir))


@pytest.mark.parametrize(
    "name", [name for name, job in discover_jobs().items() if not get_expected_sql(job)]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert_rows_equal(discover_jobs()[name](spark, write_shop(tmp_path)), [])


def test_approx_distinct_buyers_is_within_error_bounds(spark, data):
    sql = f"SELECT collection_id, count(*), count(DISTINCT user_id) FROM {PURCHASES_SQL} GROUP BY ROLLUP (1)"
    exact_rows = values(sql, data)
    approx_rows = collect_sorted_rows(approx_distinct_buyers(spark, data))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert all(
        abs(approx[2] - exact[2]) <= max(2, 0.05 * exact[2])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_approx_extract_lag_is_within_error_bounds(spark, data):
    lags = defaultdict(list)
    sql = "SELECT date_trunc('month', extracted_at)::DATE, (epoch_us(extracted_at) - epoch_us(updated_at)) / 1e6"
    for month, lag in values(
        f"{sql} FROM order_extracts WHERE updated_at IS NOT NULL", data
    ):
        lags[month].append(lag)
    monthly_stats = collect_sorted_rows(approx_extract_lag(spark, data))
    assert {month: count for month, count, *_ in monthly_stats} == {
        month: len(lags[month]) for month in lags
    }
    for month, _, *estimates in monthly_stats:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low, high = np.quantile(
                lags[month], [quantile - 0.005, quantile + 0.005], method="inverted_cdf"
            )
            assert low <= estimate <= high


def test_split_points_are_existing_keys_beyond_double_precision(spark, tmp_path):
    keys = sorted([*range(-5_000, 5_000), *range(2**62 + 1, 2**62 + 200_000, 2)])
    data_dir = write_shop(
        tmp_path, shop_order_details=[{"order_detail_id": key} for key in keys]
    )
    splits = collect_sorted_rows(approx_key_split_points(spark, data_dir))
    assert [(split_no, count) for split_no, _, count in splits] == [
        (n, len(keys)) for n in range(1, 10)
    ]
    for split_no, key, count in splits:
        rank = bisect_right(keys, key)
        assert keys[rank - 1] == key
        assert abs(rank - count * split_no / 10) <= 0.005 * count + 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter(
        {
            **dict.fromkeys(range(10, 59_000), 1),
            -1: 30_000,
            1: 1_000,
            2: 499,
            2**62 + 1: 9_511,
        }
    )
    products = [*counts.elements(), *[None] * 5_000]
    random.Random(1).shuffle(products)
    lines = [
        {"order_detail_id": n, "product_id": product}
        for n, product in enumerate(products)
    ]
    heavy_hitters = collect_sorted_rows(
        approx_heavy_keys(spark, write_shop(tmp_path, shop_order_details=lines))
    )
    assert [row[:2] for row in heavy_hitters] == [
        ("shop_order_details.product_id", key) for key in (-1, 1, 2**62 + 1)
    ]
    assert all(
        total == 100_000 and abs(estimate - counts[key]) <= 500
        for _, key, estimate, total in heavy_hitters
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.mark.parametrize("sale_day", [None, "2024-06-01", "2024-08-15"])
def test_repeat_purchase_outperforms_order_count_and_constant_baselines(
    spark, medium_data, tmp_path, sale_day
):
    orders = run_sql(
        "SELECT order_id, user_id, added FROM shop_orders", medium_data
    ).to_pylist()
    if sale_day:
        orders += [
            {**order, "order_id": -order["order_id"], "added": at(sale_day)}
            for order in orders[::2]
        ]
    predictions = predict_repeat_purchase(
        spark, write_shop(tmp_path, shop_orders=orders)
    ).toPandas()
    labels = predictions.ordered_again
    assert compute_roc_auc(predictions.probability, labels) > compute_roc_auc(
        predictions.earlier_orders, labels
    )
    assert ((predictions.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_purchase_order_counts_and_labels_match_sql(spark, data):
    result_df = predict_repeat_purchase(spark, data)
    expected_sql = """
        SELECT user_id, count(*) FILTER (WHERE added < '2024-10-01') AS earlier,
               bool_or(added >= '2024-10-01' AND added < '2025-01-01')
        FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id HAVING earlier > 0
    """
    assert_rows_equal(result_df.drop("probability"), values(expected_sql, data))
    assert result_df.toPandas().probability.between(0, 1).all()


def test_repeat_purchase_has_no_data_leakage_from_target_quarter(
    spark, small_data, tmp_path
):
    sql = "SELECT order_id, user_id, added FROM shop_orders WHERE added < '2024-10-01' ORDER BY added"
    prior_orders = run_sql(sql, small_data)
    actual_df = predict_repeat_purchase(
        spark, write_shop(tmp_path, shop_orders=prior_orders.to_pylist())
    )
    expected_df = predict_repeat_purchase(spark, small_data)
    assert_rows_equal(
        actual_df.drop("ordered_again"),
        collect_sorted_rows(expected_df.drop("ordered_again")),
    )


@pytest.mark.parametrize("days_ago", [[1], [100], [100, 30], [400, 400]])
def test_models_handle_buyers_with_identical_features(spark, tmp_path, days_ago):
    times = [at("2024-10-01") - timedelta(days=days) for days in days_ago]
    purchases = [(user, time) for user in range(3) for time in times]
    orders = [
        {"order_id": n, "user_id": user, "added": time}
        for n, (user, time) in enumerate(purchases)
    ]
    data_dir = write_shop(tmp_path, shop_orders=orders)
    assert (
        predict_repeat_purchase(spark, data_dir)
        .toPandas()
        .probability.between(0, 1)
        .sum()
        == 3
    )
    assert_rows_equal(customer_segments(spark, data_dir).select("segment"), [(0,)] * 3)


def test_segments_are_compact_converged_and_deterministic(spark, medium_data):
    users = (
        customer_segments(spark, medium_data)
        .toPandas()
        .sort_values("user_id", ignore_index=True)
    )
    log_features = np.log1p(
        users[["recency_days", "order_count", "spend"]].to_numpy(float)
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= 0.5 * (scaled_features**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])

    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        rerun = (
            customer_segments(spark, medium_data)
            .toPandas()
            .sort_values("user_id", ignore_index=True)
        )
    assert rerun.segment.equals(users.segment)


def test_segment_rfm_features_match_sql(spark, awkward_data):
    expected_sql = """
        SELECT user_id, max(max(added::DATE)) OVER () - max(added::DATE), count(*),
               round(coalesce(sum(total_price) FILTER (WHERE total_price > 0), 0), 4)
        FROM shop_orders WHERE user_id IS NOT NULL AND added IS NOT NULL GROUP BY user_id
    """
    result_df = customer_segments(spark, awkward_data)
    features_df = result_df.selectExpr(
        "user_id", "recency_days", "order_count", "round(spend, 4)"
    )
    assert_rows_equal(features_df, values(expected_sql, awkward_data))


def test_cost_estimate_inputs_match_sql(spark, data):
    expected_sql = """
        WITH sold AS (
            SELECT DISTINCT order_detail_id, price, collection_id, sku
            FROM shop_order_details l
            JOIN shop_products p ON p.id = l.product_id
            JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
            JOIN shop_product_collection USING (collection_id, sku)
            WHERE price > 0
        )
        SELECT collection_id, sku, avg(price) AS mean_price, any_value(known) AS known_cost,
               known_cost IS NOT NULL AND min(order_detail_id) % 5 = 0 AS held_out
        FROM sold LEFT JOIN (
            SELECT collection_id, sku, avg(cost_price) AS known
            FROM shop_product_collection WHERE cost_price > 0 GROUP BY ALL
        ) USING (collection_id, sku)
        GROUP BY collection_id, sku
    """
    result_df = estimate_missing_costs(spark, data)
    assert collect_sorted_rows(result_df.drop("estimated_cost")) == [
        pytest.approx(row) for row in values(expected_sql, data)
    ]
    assert (result_df.toPandas().estimated_cost > 0).all()


def test_cost_estimates_outperform_global_ratio_baseline(spark, medium_data):
    skus = estimate_missing_costs(spark, medium_data).toPandas()
    training = skus[skus.known_cost.notna() & ~skus.held_out]
    holdout = skus[skus.held_out]
    baseline = holdout.mean_price * (training.known_cost / training.mean_price).median()
    errors = [
        abs(predicted / holdout.known_cost - 1).mean()
        for predicted in (holdout.estimated_cost, baseline)
    ]
    assert errors[0] < 0.5 * errors[1]


@pytest.mark.parametrize(("first_line", "estimate"), [(1, 8.0), (5, None)])
def test_holdout_costs_are_excluded_from_training(
    spark, tmp_path, first_line, estimate
):
    data_dir = write_shop(
        tmp_path,
        shop_order_details=[(first_line, None, 1, 1, 10.0), (10, None, 1, 2, 20.0)],
        shop_products=[(1, 1)],
        shop_product_options=[(1, 1, "A"), (2, 1, "B")],
        shop_product_collection=[(1, "A", 4.0), (1, "B", 1000.0)],
    )
    assert estimate_missing_costs(spark, data_dir).where(
        "sku = 'B'"
    ).first().estimated_cost == pytest.approx(estimate)


def split_train_holdout(data_dir: str) -> tuple[dict[int, set], dict[int, int]]:
    purchases = defaultdict(list)
    from_clause = f"{PURCHASES_SQL} AND user_id IS NOT NULL AND added IS NOT NULL"
    for user, _, collection in values(
        f"SELECT user_id, min(added), collection_id FROM {from_clause} GROUP BY ALL",
        data_dir,
    ):
        purchases[user].append(collection)
    holdout = {
        user: collections.pop()
        for user, collections in purchases.items()
        if len(collections) > 1
    }
    return {user: set(collections) for user, collections in purchases.items()}, holdout


def collect_recommendations(spark, data_dir: str) -> dict[int, list]:
    recommendations = defaultdict(list)
    for user, rank, collection in collect_sorted_rows(
        recommend_collections(spark, data_dir)
    ):
        recommendations[user].append(collection)
        assert rank == len(recommendations[user])
    return recommendations


def test_every_buyer_gets_top_k_unpurchased_collections(spark, data):
    (training, _), recommendations = split_train_holdout(data), collect_recommendations(
        spark, data
    )
    candidates = set().union(*training.values())
    assert set(recommendations) <= set(training)
    for user, purchased in training.items():
        assert set(recommendations[user]) <= candidates - purchased
        assert (
            len(set(recommendations[user]))
            == len(recommendations[user])
            == min(10, len(candidates - purchased))
        )


def test_recommendations_outperform_popularity_baseline(spark, medium_data):
    (training, holdout), recommendations = split_train_holdout(
        medium_data
    ), collect_recommendations(spark, medium_data)
    buyer_counts = Counter(
        collection for purchased in training.values() for collection in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda collection: (-buyer_counts[collection], collection)
    )
    baseline_hits = sum(
        holdout[user] in [c for c in best_sellers if c not in training[user]][:10]
        for user in holdout
    )
    assert (
        sum(holdout[user] in recommendations[user] for user in holdout)
        > 2 * baseline_hits
    )


def recommend_for_purchases(
    spark, purchase_matrix: np.ndarray, top_k: int
) -> dict[int, list[int]]:
    rows = [
        (user << 40, list(np.flatnonzero(row) << 40))
        for user, row in enumerate(purchase_matrix)
    ]
    recommendations = defaultdict(list)
    for user, _, item in collect_sorted_rows(
        recommend.recommend_items(
            create_df(spark, "user long, items array<long>", rows), top_k
        )
    ):
        recommendations[user >> 40].append(item >> 40)
    return recommendations


def test_recommendations_are_top_scoring_items_of_model_fit_on_all_pairs(
    spark, monkeypatch
):
    purchase_matrix = (
        np.random.default_rng(1).random((40, 120)) < np.linspace(0, 0.99, 40)[:, None]
    )
    purchase_matrix[:, 0] = purchase_matrix[0] = True
    captured, fit = [], recommend.ALS.fit

    def spy_fit(estimator, pairs_df):
        model = fit(estimator, pairs_df)
        captured.extend(
            [
                pairs_df.count(),
                *(
                    sorted(df.collect())
                    for df in (model.userFactors, model.itemFactors)
                ),
            ]
        )
        return model

    monkeypatch.setattr(recommend.ALS, "fit", spy_fit)
    recommendations = recommend_for_purchases(spark, purchase_matrix, 3)
    user_factors, item_factors = (
        np.array([row.features for row in factor_rows]) for factor_rows in captured[1:]
    )
    assert captured[0] == purchase_matrix.sum()
    for user, (row, scores) in enumerate(
        zip(purchase_matrix, user_factors @ item_factors.T)
    ):
        assert list(scores[recommendations[user]]) == pytest.approx(
            sorted(scores[~row], reverse=True)[:3], abs=1e-5
        )


def test_recommendations_when_one_user_purchased_most_of_a_large_catalogue(spark):
    # Each of the ten user groups shares five items, and every member has purchased all but one of them.
    purchase_matrix = np.zeros((501, 5_000), bool)
    purchase_matrix[500, 2:] = True
    for user in range(500):
        purchase_matrix[
            user, [item for item in range(user % 10, 50, 10) if item != user % 50]
        ] = True
    recommendations = recommend_for_purchases(spark, purchase_matrix, 3)
    assert sorted(recommendations[500]) == [0, 1]
    assert all(recommendations[user][0] == user % 50 for user in range(500))
