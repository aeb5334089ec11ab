"""Streaming jobs produce the same results regardless of message order, batching and restarts."""

import random
from dataclasses import replace

import pytest

from tallyhouse.jobs.cleaning import update_users
from tallyhouse.jobs.compaction import compact
from tallyhouse.jobs.directories import load_directories
from tallyhouse.jobs.importing import import_tables
from tallyhouse.jobs.slots import load_slots
from tallyhouse.sources.dataset import Export
from tallyhouse.streaming import (
    ingest,
    live_marts,
    matching,
    promo_alerts,
    streaks,
    user_refresh,
    volume,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse import tables
from tallyhouse.warehouse.tables import TIE_BREAK_COLUMNS, TRANSACTIONS_CLEAN, USERS
from tests.builders import (
    utc_time,
    cancellation,
    wait_for_stream,
    day,
    rate,
    transaction,
)
from tests.compare import assert_matches_spec, assert_rows, physical_plan

LIVE = replace(
    ingest.fan_out(), upkeep=[live_marts.refresh_purchases, live_marts.refresh_revenue]
)


@pytest.fixture
def export(spark, awkward_export):
    return Export(spark, awkward_export)


@pytest.fixture
def rough_ride(export, warehouse, topic, crash):
    """Run a job on three batches of shuffled messages, crashing once after and once before a commit."""

    def run_with_failures(job, *preloaded_tables):
        import_tables(warehouse, export, preloaded_tables)
        messages = [tuple(row) for row in export.messages.collect()]
        random.Random(0).shuffle(messages)
        topic.deliver(messages[0::3])
        with crash(f"stream_{job.name}", after=True):
            job.drain(warehouse, topic.stream)
        topic.deliver(messages[1::3])
        with crash(f"stream_{job.name}"):
            job.drain(warehouse, topic.stream)
        topic.deliver(messages[2::3])
        return job.drain(warehouse, topic.stream)

    return run_with_failures


@pytest.fixture
def one_user(warehouse, files):
    files.put_users(1)
    load_directories(warehouse, files.landing)


def test_fan_out_processes_messages_exactly_once(rough_ride, awkward_export):
    result = rough_ride(ingest.fan_out())
    for spec_name, df in {
        "stream_fan_out": ingest.summarize_daily_ingestion(result),
        "stream_route_transactions": result.read(tables.TRANSACTIONS_RAW).drop(
            *TIE_BREAK_COLUMNS
        ),
        "stream_route_cancellations": result.read(tables.CANCELLATIONS_RAW),
        "stream_route_rates": result.read(tables.EXCHANGE_RATES_RAW),
        "rejected_messages": result.read(tables.REJECTS),
    }.items():
        assert_matches_spec(df, spec_name, awkward_export)


@pytest.mark.usefixtures("forgetful_cluster")
def test_cancellation_matching_converges_to_spec(rough_ride, awkward_export):
    matches_df = rough_ride(matching.cancellation_matching()).read(
        matching.CANCELLATION_MATCHES
    )
    assert_matches_spec(matches_df, "stream_cancellation_match", awkward_export)


def test_recent_volume_converges_to_spec_without_state_store(
    rough_ride, awkward_export, tmp_path
):
    windows_df = rough_ride(volume.recent_volume()).read(volume.RECENT_VOLUME)
    assert_matches_spec(windows_df, "stream_recent_volume", awkward_export)
    assert list(tmp_path.rglob("offsets")) and not list(tmp_path.rglob("state"))


def test_clean_log_converges_to_spec(rough_ride, warehouse, export, awkward_export):
    import_tables(warehouse, export, [USERS])
    update_users(warehouse, export.user_updates)
    log_df = rough_ride(user_refresh.clean_log()).read(user_refresh.CLEAN_LOG)
    assert_matches_spec(log_df, "stream_clean_user_refresh", awkward_export)


@pytest.mark.usefixtures("one_user")
def test_live_marts_refresh_after_rate_updates_file_loads_and_compaction(
    warehouse, files, topic
):
    topic.send(transaction(1, currency="RUB"))
    revenue_df = LIVE.drain(warehouse, topic.stream).read(live_marts.LIVE_REVENUE_DAILY)
    assert_rows(revenue_df, [(day("05-01"), 1, None)])

    topic.send(rate(utc_time("04-20"), punk=2, rub=4))
    compact(warehouse, [TRANSACTIONS_CLEAN])
    revenue_df = LIVE.drain(warehouse, topic.stream).read(live_marts.LIVE_REVENUE_DAILY)
    assert_rows(revenue_df, [(day("05-01"), 1, 25.0)])

    files.put_slot("10-00", transaction(1, transaction_type="transfer"))
    load_slots(warehouse, files.landing, clock=utc_time("06-01"))
    result = LIVE.drain(warehouse, topic.stream)
    assert result.read(live_marts.LIVE_REVENUE_DAILY).isEmpty()
    assert result.read(live_marts.LIVE_PURCHASES_HOURLY).isEmpty()


def test_running_stream_picks_up_new_users(spark, warehouse, topic):
    query = user_refresh.clean_log().start(
        warehouse, topic.stream, every="100 milliseconds"
    )
    try:
        topic.send(transaction(1), received_at=utc_time("05-01 12:00"))
        wait_for_stream(query)
        new_users = [(1, "u", 0, utc_time("05-01 12:01"), 1)]
        update_users(warehouse, spark.createDataFrame(new_users, USERS.schema))
        topic.send(transaction(2), received_at=utc_time("05-01 12:04"))
        topic.send(transaction(3), received_at=utc_time("05-01 12:05"))
        wait_for_stream(query)
    finally:
        query.stop()
    assert_rows(warehouse.read(user_refresh.CLEAN_LOG).select("transaction_id"), [(3,)])


def test_cancellation_is_published_unmatched_until_transaction_arrives(
    warehouse, topic
):
    for payload, expected_match in [
        (cancellation(7), (None, None)),
        (transaction(7), (2, 3600)),
    ]:
        topic.send(payload)
        result = matching.cancellation_matching().drain(warehouse, topic.stream)
        matches_df = result.read(matching.CANCELLATION_MATCHES)
        assert_rows(
            matches_df.select("matched_message_id", "seconds_to_cancel"),
            [expected_match],
        )


@pytest.mark.usefixtures("one_user")
def test_late_arriving_success_retracts_failure_streak(warehouse, topic):
    for minute in (1, 2, 4):
        topic.send(
            transaction(minute, status="failed"),
            received_at=utc_time(f"05-01 12:0{minute}"),
        )
    streaks_df = streaks.read_streaks(
        streaks.streak_watch().drain(warehouse, topic.stream)
    )
    assert_rows(
        streaks_df, [(1, 1, utc_time("05-01 12:01"), utc_time("05-01 12:04"), 3, True)]
    )
    topic.send(transaction(3), received_at=utc_time("05-01 12:03"))
    assert streaks.read_streaks(
        streaks.streak_watch().drain(warehouse, topic.stream)
    ).isEmpty()


@pytest.mark.usefixtures("one_user")
def test_promo_alert_counts_uses_before_code_load_and_updates_on_late_data(
    warehouse, files, topic
):
    def send_and_read_alerts(minute):
        topic.send(
            transaction(minute, promo_code_id=7),
            received_at=utc_time(f"05-01 12:0{minute}"),
        )
        return promo_alerts.read_alerts(
            promo_alerts.promo_watch().drain(warehouse, topic.stream)
        )

    assert_rows(send_and_read_alerts(4), [])
    files.put(
        "reference/promo_codes.jsonl",
        '{"promo_code_id": 7, "expiry_date": "2026-12-31"}',
    )
    load_directories(warehouse, files.landing)
    assert_rows(send_and_read_alerts(5), [(7, 0, 0, 4, utc_time("05-01 12:04"), 2)])
    assert_rows(send_and_read_alerts(3), [(7, 0, 0, 3, utc_time("05-01 12:03"), 3)])


@pytest.mark.usefixtures("one_user")
def test_late_arriving_failure_completes_streak_spanning_weeks(warehouse, topic):
    for received_date in ("04-01", "05-02", "05-01"):
        topic.send(transaction(1, status="failed"), received_at=utc_time(received_date))
        streaks_df = streaks.read_streaks(
            streaks.streak_watch().drain(warehouse, topic.stream)
        )
    assert_rows(streaks_df, [(1, 1, utc_time("04-01"), utc_time("05-02"), 3, True)])


def test_consumer_cannot_resume_with_different_targets(warehouse, topic):
    topic.send(transaction(1), rate(utc_time("05-01"), punk=2, rub=4))
    ingest.fan_out([tables.TRANSACTIONS_RAW]).drain(warehouse, topic.stream)
    with pytest.raises(ValueError, match="began with the targets transactions_raw"):
        ingest.fan_out([tables.EXCHANGE_RATES_RAW]).drain(warehouse, topic.stream)


def test_volume_window_uses_configured_duration(warehouse, topic):
    topic.send(transaction(1), received_at=utc_time("05-01 12:00"))
    job = volume.recent_volume(window_minutes=10)
    windows_df = job.drain(warehouse, topic.stream).read(volume.RECENT_VOLUME)
    assert_rows(
        windows_df.select("window_start", "window_end"),
        [
            (utc_time("05-01 11:55"), utc_time("05-01 12:05")),
            (utc_time("05-01 12:00"), utc_time("05-01 12:10")),
        ],
    )


def test_adaptive_query_execution_is_enabled_in_micro_batches(warehouse, topic):
    plans = []

    def capture_plan(commit, batch_df):
        plans.append(physical_plan(batch_df.groupBy("message_id").count()))

    topic.send(transaction(1))
    StreamJob("probe", lambda messages_df: messages_df, capture_plan).drain(
        warehouse, topic.stream
    )
    assert plans[0].startswith("AdaptiveSparkPlan")
