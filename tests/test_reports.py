"""Test report boundary conditions on small inputs with hand-computed expected results."""

from datetime import timedelta

import pytest

from tallyhouse.jobs import build, slots
from tallyhouse.period import CLOSING_TIME
from tallyhouse.plans import cancellations, customers, promos, quality, revenue, risk
from tests.builders import (
    EPOCH,
    utc_time,
    cancellation,
    day,
    deliveries,
    real_users,
    transaction,
    write_export,
)
from tests.compare import assert_rows

FILE, STREAM = "batch_s3", "stream_kafka"
FAILED = {"status": "failed"}


def time_at_offset(seconds):
    return utc_time("05-01 10:00") + timedelta(seconds=seconds)


def made(seconds, **overrides):
    return {"created_at": time_at_offset(seconds), **overrides}


def cancelled(transaction_id, reason="error", source=FILE, refund=5):
    return (
        None,
        transaction_id,
        reason,
        time_at_offset(3600),
        refund,
        day("05-01"),
        source,
        utc_time("05-02"),
    )


def slot_path(slot):
    return f"day=2026-05-01/slot={slot}/transactions.jsonl"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *rows, **tables):
        raw = deliveries(*rows)
        users = real_users(range(1, 7))
        return query(
            spark, write_export(tmp_path, transactions_raw=raw, users=users, **tables)
        )

    return run_query


def test_initial_revenue_uses_rows_loaded_before_1am_next_day(run):
    restated = run(
        revenue.revenue_restatement,
        {"amount": 1, "_loaded_at": utc_time("05-02 00:59:59")},
        {"amount": 20, "_loaded_at": utc_time("05-02 01:00")},
        {"amount": 300},
        {
            "transaction_id": 3,
            "amount": 400,
            "created_at": utc_time("05-03"),
            "_loaded_at": utc_time("05-09"),
        },
        {"amount": 7, "currency": "RUB", "transaction_type": "refund"},
        {"transaction_id": 5, "_loaded_at": utc_time("05-03"), **FAILED},
    )
    expected = [
        (day("05-01"), "TGRK", 2, 301, 2, 21, -280),
        (day("05-03"), "TGRK", 0, 0, 1, 400, 400),
        (day("05-01"), "RUB", 1, -7, 0, 0, 7),
    ]
    assert_rows(restated, expected)


def test_tied_users_get_equal_scores_and_spend_rounds_half_to_even(run):
    scores = run(
        customers.user_value_scores,
        made(0, user_id=1, amount=10, currency="RUB"),
        made(0, user_id=2, amount=14, currency="RUB"),
        made(1, user_id=3, amount=9, currency="PUNK"),
        *[made(seconds, user_id=4, amount=1) for seconds in (0, 2)],
        made(3, user_id=5, amount=50),
        made(9, user_id=6, amount=-1),
        exchange_rates_raw=[
            (
                1,
                utc_time("05-01 23:59"),
                0.0,
                4.0,
                day("05-01"),
                FILE,
                utc_time("05-02"),
            )
        ],
    )
    expected = [
        (1, time_at_offset(0), 1, 2.0, 1, 1, 2),
        (2, time_at_offset(0), 1, 4.0, 1, 1, 4),
        (3, time_at_offset(1), 1, 0.0, 3, 1, 1),
        (4, time_at_offset(2), 2, 2.0, 4, 5, 2),
        (5, time_at_offset(3), 1, 50.0, 5, 1, 5),
    ]
    assert_rows(scores, expected)


def test_payment_recovery_uses_inclusive_one_hour_window(run):
    recoveries = run(
        risk.failed_payment_recovery,
        *[made(seconds, **FAILED) for seconds in (-1, 0, 3600, 3601)],
        *[made(3600), made(3600), made(3602, amount=99), made(3602, user_id=2)],
        {"created_at": EPOCH, **FAILED},
    )
    expected = [(1, None, None), (2, 5, 3600), (3, 5, 0), (4, None, None)]
    assert_rows(recoveries.drop("user_id", "created_at"), expected)


def test_session_continues_after_gap_of_exactly_30_minutes(run):
    sessions = run(
        customers.user_sessions,
        *[
            made(0),
            made(0, amount=-5),
            made(1800, **FAILED),
            made(3601),
            made(2700, user_id=2),
        ],
        {"created_at": EPOCH},
    )
    expected = [
        (1, time_at_offset(0), time_at_offset(1800), 3, 1, 1),
        (1, time_at_offset(3601), time_at_offset(3601), 1, 0, 1),
        (2, time_at_offset(2700), time_at_offset(2700), 1, 0, 1),
    ]
    assert_rows(sessions, expected)


def test_fraud_risk_propagates_only_through_shared_promo_codes(run, monkeypatch):
    monkeypatch.setattr(risk, "LINKS_PER_PART", 1)
    scores = run(
        risk.fraud_risk_propagation,
        {"user_id": 1},
        *[{"user_id": user_id, "promo_code_id": 7} for user_id in (1, 2, 2)],
        {"user_id": 3, "promo_code_id": 8},
        cancellations_raw=[cancelled(1, "fraud"), cancelled(5, "Fraud")],
    )
    expected_users = [("user", 1, 1, 0.75), ("user", 2, 1, 0.25), ("user", 3, 1, 0.0)]
    assert_rows(scores, [*expected_users, ("promo", 7, 2, 0.5), ("promo", 8, 1, 0.0)])


def test_velocity_alerts_use_inclusive_ten_minute_window(run):
    rows = made(0, **FAILED), made(0), made(1), made(600), made(600), made(601)
    alerts = run(risk.velocity_alerts, *rows).drop("user_id", "created_at")
    assert_rows(alerts, [(4, 5, 1), (5, 5, 1)])


def test_detects_double_charges_within_one_minute(run):
    rows = (
        made(0),
        made(0),
        made(60),
        made(121),
        made(122, amount=99),
        made(121, transaction_id=4),
    )
    suspects = run(risk.double_charge_suspects, *rows).drop(
        "user_id", "amount", "currency"
    )
    assert_rows(suspects, [(2, 1, 0), (3, 2, 60)])


def test_promo_expiry_date_and_usage_limit_are_inclusive(run):
    times = "05-01 23:59:59", "05-02 00:00", "05-02 00:00"
    result = run(
        promos.promo_use_verdicts,
        *[{"promo_code_id": 7, "created_at": utc_time(time)} for time in times],
        {"promo_code_id": 8},
        promo_codes=[(7, "SEVEN", 2, day("05-01"))],
    )
    expected = [
        (1, 7, 1, True, False, False),
        (2, 7, 2, True, True, False),
        (3, 7, 3, True, True, True),
        (4, 8, 1, False, None, None),
    ]
    assert_rows(result.drop("user_id", "created_at"), expected)


def test_outage_starts_at_one_missed_row_and_spans_empty_slots(run):
    events = [(0, FILE), (0, STREAM), (600, FILE), (2400, FILE), (3000, STREAM)]
    outages = run(
        quality.channel_outages,
        *[made(time, _source=source) for time, source in events],
    )
    expected = [
        (STREAM, time_at_offset(600), time_at_offset(3000), 2),
        (FILE, time_at_offset(3000), time_at_offset(3600), 1),
    ]
    assert_rows(outages, expected)


def test_cancellations_are_deduplicated_across_channels(run):
    rows = [
        cancelled(1),
        cancelled(1, source=STREAM),
        cancelled(1, refund=6),
        cancelled(9),
    ]
    mart = run(
        cancellations.cancellations_counted_once, made(3599), cancellations_raw=rows
    )
    assert_rows(mart, [(day("05-01"), "error", 3, 16, 1.0)])


def test_backfill_report_lists_only_attempted_slots(run):
    # The truncated line is synthetic test data.
    lines = [
        ("10-00", transaction(1)),
        ("10-10", transaction(2)),
        ("10-10", "{"),
        ("10-20", "{}"),
    ]
    files = [(n, slot_path(slot), text) for n, (slot, text) in enumerate(lines)]
    expected = [
        ("2026-05-01_10-10", "failed", 1, 0),
        ("2026-05-01_10-20", "loaded", 0, 1),
    ]
    assert_rows(run(slots.backfill_report, {}, transaction_files=files), expected)


def test_rejected_records_include_malformed_lines_from_every_feed(run):
    # All malformed payloads are synthetic test data.
    daily_paths = [
        f"cancellations/day=2026-05-0{n}/cancellations.jsonl" for n in (1, 2)
    ]
    reference_paths = [
        f"reference/{name}.jsonl" for name in ("users", "test_users", "promo_codes")
    ]
    rates_path = "exchange_rates/day=2026-05-01/rates.jsonl"
    bad_time_line = cancellation(1, "soon")
    rejected = run(
        build.rejected_records,
        transaction_files=[
            (1, slot_path("10-00"), "{"),
            (2, slot_path("10-00"), transaction(1)),
        ],
        cancellation_files=[
            (1, daily_paths[0], "{"),
            (2, daily_paths[1], bad_time_line),
        ],
        rate_files=[(1, rates_path, "{"), (2, rates_path, "{"), (3, "notes.txt", "{")],
        reference_files=[(n, path, "{") for n, path in enumerate(reference_paths)],
        topic_messages=[(5, CLOSING_TIME, "[]")],
    )
    paths = [
        slot_path("10-00"),
        daily_paths[0],
        rates_path,
        rates_path,
        *reference_paths,
    ]
    other_rejects = [
        (daily_paths[1], "unreadable_time", bad_time_line),
        ("5", "broken_message", "[]"),
    ]
    expected = [(path, "broken_line", "{") for path in paths] + other_rejects
    assert_rows(rejected.select("origin", "reason", "payload"), expected)
