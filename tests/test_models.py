"""Evaluate the models on held-out data and check for data leakage."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from tallyhouse import models
from tallyhouse.models import (
    account_kind,
    anomalies,
    cancellation_risk,
    forecast,
    returning,
    segments,
    uplift,
)
from tallyhouse.period import TRAINING_CUTOFF
from tallyhouse.reports import discover_queries
from tallyhouse.sources.dataset import Export
from tests.builders import utc_time, day, deliveries, real_users, write_export
from tests.compare import assert_rows, spec_rows

MODELS = discover_queries(models)


def area_under_curve(pdf, label_col, score_col):
    assert pdf[score_col].between(0, 1).all()
    ranks = pdf[score_col].rank()
    positives = pdf[label_col].sum()
    u_statistic = ranks[pdf[label_col]].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(pdf) - positives))


def assert_same_scores(left_df, right_df):
    """Assert that the scores (last column) approximately match for each key (first column)."""
    scores = [{row[0]: row[-1] for row in df.collect()} for df in (left_df, right_df)]
    assert scores[0] and scores[0] == pytest.approx(scores[1], abs=1e-6)


@pytest.fixture
def awkward(spark, awkward_export):
    return Export(spark, awkward_export)


@pytest.mark.parametrize("size", [0, 1])
@pytest.mark.parametrize("name", MODELS)
def test_models_handle_insufficient_data(spark, tmp_path, name, size):
    rows = (
        deliveries({"created_at": utc_time("05-15")}, {"created_at": utc_time("05-20")})
        * size
    )
    export = write_export(tmp_path, transactions_raw=rows, users=real_users([1]))
    for row in MODELS[name](spark, export).collect():
        assert all(value is not None and value == value for value in row)


def test_cancellation_risk_ranks_holdout_purchases_and_is_calibrated(
    spark, large_export
):
    result = cancellation_risk.cancellation_risk_model(spark, large_export)
    query = """SELECT transaction_id,
        transaction_id IN (SELECT original_transaction_id FROM cancellations_raw)
        FROM spec WHERE created_at >= '2026-05-18'"""
    assert_rows(
        result.drop("cancel_probability"),
        spec_rows(large_export, "purchase_rows", query),
    )
    scored = result.toPandas()
    assert area_under_curve(scored, "was_cancelled", "cancel_probability") >= 0.6
    assert scored.cancel_probability.mean() == pytest.approx(
        scored.was_cancelled.mean(), abs=0.03
    )


def test_cancellation_risk_ignores_cancellations_after_cutoff(awkward):
    before_cutoff_df = awkward.cancellations.where(
        col("cancelled_at") < TRAINING_CUTOFF
    )
    assert_same_scores(
        cancellation_risk.score_purchases(
            awkward.clean, awkward.cancellations, TRAINING_CUTOFF
        ),
        cancellation_risk.score_purchases(
            awkward.clean, before_cutoff_df, TRAINING_CUTOFF
        ),
    )


def test_account_classifier_detects_test_users(spark, small_export):
    result = account_kind.classify_test_users(spark, small_export)
    query = """SELECT user_id, is_test <> 0, user_id % 5
        FROM spec SEMI JOIN transactions_raw USING (user_id)"""
    assert_rows(
        result.drop("test_probability"), spec_rows(small_export, "user_flags", query)
    )
    assert area_under_curve(result.toPandas(), "is_test", "test_probability") >= 0.85


def test_fold_labels_do_not_leak_into_fold_scores(awkward):
    flipped_label = expr("if(user_id % 5 = 2, 1 - is_test_user, is_test_user)")
    user_dfs = awkward.users, awkward.users.withColumn("is_test_user", flipped_label)
    assert_same_scores(
        *[
            account_kind.score_accounts(awkward.raw, df).where("fold = 2")
            for df in user_dfs
        ]
    )


def test_return_model_predicts_returning_users(spark, small_export):
    result = returning.user_return_model(spark, small_export)
    query = """SELECT user_id, count(*) FILTER (created_at < '2026-05-18') AS past,
        bool_or(created_at >= '2026-05-18' AND created_at < '2026-05-25')
        FROM spec GROUP BY user_id HAVING past > 0"""
    assert_rows(
        result.drop("return_probability"), spec_rows(small_export, "clean_rows", query)
    )
    assert (
        area_under_curve(result.toPandas(), "did_return", "return_probability") >= 0.75
    )


def test_return_scores_and_forecast_ignore_rows_after_cutoff(awkward):
    history_dfs = awkward.clean, awkward.clean.where(
        col("created_at") < TRAINING_CUTOFF
    )
    assert_same_scores(
        *[returning.score_returns(df, TRAINING_CUTOFF) for df in history_dfs]
    )
    forecasts = [forecast.forecast_week(df, TRAINING_CUTOFF) for df in history_dfs]
    assert_same_scores(
        *[df.select(struct("dt", "currency"), "forecast_count") for df in forecasts]
    )


@pytest.mark.parametrize("fixture", ["small_export", "large_export"])
def test_forecast_outperforms_naive_baselines(spark, request, fixture):
    export = request.getfixturevalue(fixture)
    counts = {row[:2]: row[2] for row in spec_rows(export, "mart_purchases_hourly")}
    rows = forecast.hourly_volume_forecast(spark, export).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 504
    actual = [counts.get(row[:2], 0) for row in rows]
    assert [row.actual_count for row in rows] == actual
    seasonal_naive = [
        counts.get((row.dt - timedelta(days=7), row.currency), 0) for row in rows
    ]
    hourly_mean = Counter()
    for row, count in zip(rows, seasonal_naive, strict=True):
        hourly_mean[row.currency] += count / forecast.HOURS_PER_WEEK
    for baseline in (seasonal_naive, [hourly_mean[row.currency] for row in rows]):
        assert math.dist(actual, [row.forecast_count for row in rows]) < math.dist(
            actual, baseline
        )


def test_forecast_damps_fast_growth_by_half(spark, tmp_path):
    history = [{"created_at": utc_time("05-05 10:00")}] * 10 + [
        {"created_at": utc_time("05-12 10:00")}
    ] * 40
    export = write_export(
        tmp_path, transactions_raw=deliveries(*history), users=real_users([1])
    )
    forecast_df = forecast.hourly_volume_forecast(spark, export)
    assert_rows(forecast_df.agg(F.sum("forecast_count")), [(80.0,)])


def test_segments_are_compact_and_converged(spark, small_export):
    result = segments.user_segments(spark, small_export)
    query = """SELECT user_id, ln(count(*)), avg(ln(abs(amount::BIGINT))),
        count(promo_code_id) / count(*), avg((transaction_type = 'transfer')::INT)
        FROM spec GROUP BY user_id"""
    assert_rows(result.drop("segment"), spec_rows(small_export, "clean_rows", query))
    data = np.array(result.collect())
    points = data[:, 1:5] / data[:, 1:5].std(axis=0)
    labels = data[:, 5].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * points.size


def test_injected_anomalies_score_highest_with_expected_reasons(spark, tmp_path):
    rng = random.Random(0)
    normal_rows = [
        {
            "user_id": user_id,
            "amount": rng.randint(80, 120) * 10**user_id,
            "created_at": utc_time("03-01 13:00") + timedelta(days=days),
        }
        for user_id in range(1, 5)
        for days in range(60)
    ]
    usual_time = utc_time("05-10 13:00")
    anomalous_rows = [
        {"user_id": 1, "amount": 10**6, "created_at": usual_time},
        {"user_id": 2, "amount": 10**4, "created_at": utc_time("05-10 03:00")},
        {
            "user_id": 3,
            "amount": 4 * 10**5,
            "created_at": usual_time,
            "currency": "RUB",
        },
        *[{"user_id": 4, "amount": 10**6, "created_at": usual_time}] * 3,
    ]
    export = write_export(
        tmp_path,
        transactions_raw=deliveries(*anomalous_rows, *normal_rows),
        users=real_users(range(5)),
        exchange_rates_raw=[
            (
                1,
                utc_time("01-01"),
                2.0,
                4.0,
                day("01-01"),
                "batch_s3",
                utc_time("01-02"),
            )
        ],
    )
    scores = anomalies.transaction_anomaly_scores(spark, export)
    top_rows = scores.orderBy(desc("anomaly_score")).take(len(anomalous_rows))
    reasons = dict(
        enumerate(["amount", "hour", "currency", "pace", "pace", "pace"], start=1)
    )
    assert {row.transaction_id: row.main_reason for row in top_rows} == reasons


def test_every_clean_row_gets_a_finite_anomaly_score(spark, awkward_export):
    scores = anomalies.transaction_anomaly_scores(spark, awkward_export).collect()
    clean_ids = spec_rows(
        awkward_export, "clean_rows", "SELECT transaction_id FROM spec"
    )
    assert_rows([row[:1] for row in scores], clean_ids)
    assert all(0 <= row.anomaly_score < math.inf for row in scores)


def test_uplift_recovers_injected_effect_despite_confounding(spark, tmp_path):
    """Code 1 adds 20 a day for a week. Code 2 has no effect, but high spenders use it
    just before an unrelated rise in their spend."""
    rng = random.Random(0)
    purchases, noise_deltas = [], np.zeros(400)
    for user_id in range(400):
        is_high_spender = user_id >= 200
        code = {0: 1, 2: 2}.get(user_id // 100)
        for days in range(-7, 8):
            noise = rng.randint(-5, 5)
            noise_deltas[user_id] += noise * np.sign(days)
            amount = (1000 if is_high_spender else 100) + noise
            if days > 0:
                amount += 300 * is_high_spender + 20 * (code == 1)
            purchases.append(
                {
                    "user_id": user_id,
                    "amount": amount,
                    "created_at": utc_time("05-10 12:00") + timedelta(days),
                    "promo_code_id": code if days == 0 else None,
                }
            )
    export = write_export(
        tmp_path,
        transactions_raw=deliveries(*purchases),
        users=real_users(range(400)),
        promo_codes=[
            (code_id, f"CODE{code_id}", 1000, day("12-31")) for code_id in (1, 2, 3)
        ],
    )
    effective, placebo, unused = sorted(uplift.promo_uplift(spark, export).collect())
    assert (
        effective.treated_users
        == effective.matched_users
        == placebo.matched_users
        == 100
    )
    groups = noise_deltas.reshape(2, 2, 100)
    for row, effect, (treated, controls) in zip(
        [effective, placebo], [140, 0], groups, strict=True
    ):
        sampling_error = treated.mean() - controls.mean()
        standard_error = math.sqrt((treated.var(ddof=1) + controls.var(ddof=1)) / 100)
        assert row.uplift_per_user_tgrk == pytest.approx(effect + sampling_error)
        assert row.standard_error_tgrk == pytest.approx(standard_error)
    assert max(effective.standard_error_tgrk, placebo.standard_error_tgrk) < 3
    assert (unused.treated_users, unused.uplift_per_user_tgrk) == (0, None)


@pytest.mark.parametrize(
    ("first_uses", "last_day", "control_amount"),
    [((7, 14), 21, 100), ((7, 7), 9, 100), ((3, 3), 10, 100), ((7, 7), 14, 9000)],
    ids=["staggered", "short follow-up", "short past", "no close controls"],
)
def test_uplift_recovers_persistent_effect_exactly(
    spark, tmp_path, first_uses, last_day, control_amount
):
    """Two cohorts of ten spend 20 more a day after using the code. Four controls never use it."""
    purchases = []
    for user_id in range(24):
        first_use = (*first_uses, math.inf)[user_id // 10]
        for days in range(last_day + 1):
            purchases.append(
                {
                    "user_id": user_id,
                    "amount": (100 if user_id < 20 else control_amount)
                    + 20 * (days > first_use),
                    "created_at": utc_time("05-01 12:00") + timedelta(days),
                    "promo_code_id": 1 if days == first_use else None,
                }
            )
    export = write_export(
        tmp_path,
        transactions_raw=deliveries(*purchases),
        users=real_users(range(24)),
        promo_codes=[(1, "CODE", 1000, day("12-31"))],
    )
    result = uplift.promo_uplift(spark, export)
    estimate = result.select(
        "matched_users", "uplift_per_user_tgrk", "total_uplift_tgrk"
    )
    assert_rows(estimate, [(20, 140.0, 2800.0)])


def test_uplift_counts_distinct_buyers_per_known_promo_code(spark, awkward_export):
    query = """SELECT promo_code_id, count(DISTINCT user_id) FILTER (epoch_us(created_at) > 0)
        FROM promo_codes LEFT JOIN spec USING (promo_code_id) GROUP BY ALL"""
    treated = uplift.promo_uplift(spark, awkward_export).select(
        "promo_code_id", "treated_users"
    )
    assert_rows(treated, spec_rows(awkward_export, "purchase_rows", query))
