"""Check that approximate aggregates and samples stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyhouse.plans import estimates
from tests.compare import spec_rows


@pytest.fixture(params=["awkward_export", "large_export"])
def export(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(rows):
    """Group the last column's values, using the preceding columns as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_percentiles(values, approx_quantiles):
    values = sorted(values)
    rank_error = 0.002 * len(values) + 1
    for quantile, estimate in approx_quantiles.items():
        min_rank = max(math.ceil(quantile * len(values) - rank_error), 1)
        assert (
            estimate
            in values[min_rank - 1 : math.floor(quantile * len(values) + rank_error)]
        )
    assert list(approx_quantiles.values()) == sorted(approx_quantiles.values())


def test_active_users(spark, export, tmp_path):
    rows = spec_rows(export, "clean_rows", "SELECT created_at::DATE, user_id FROM spec")
    first_day = min(rows)[0]
    periods = group_values_by_key(
        (grain, start, user)
        for date, user in rows
        for grain, start in [
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("month", date.replace(day=1)),
            ("all", first_day),
        ]
    )
    sketch_path = str(tmp_path / "sketches")
    result = estimates.approx_active_users(spark, export, keep_at=sketch_path).collect()
    assert spark.read.parquet(sketch_path).count() == len({date for date, _ in rows})
    assert sorted(row[:3] for row in result) == sorted(
        (*k, len(v)) for k, v in periods.items()
    )
    for row in result:
        assert row.active_users == pytest.approx(
            len(set(periods[row[:2]])), rel=0.05, abs=2
        )


def test_amount_percentiles(spark, export):
    query = (
        "SELECT currency, transaction_type, amount FROM spec WHERE status = 'completed'"
    )
    groups = group_values_by_key(spec_rows(export, "clean_rows", query))
    result = estimates.approx_amount_quantiles(spark, export).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        amounts = groups[row[:2]]
        assert row[2:5] == (len(amounts), min(amounts), max(amounts))
        assert_percentiles(amounts, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})


def test_load_delays(spark, export):
    query = """SELECT _source, _loaded_at::DATE, date_diff('second', created_at, _loaded_at)
        FROM spec WHERE epoch_us(created_at) > 0"""
    groups = group_values_by_key(spec_rows(export, "deliveries", query))
    result = estimates.approx_load_delay(spark, export).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        delays = groups[row[:2]]
        early = sum(delay < 0 for delay in delays)
        late = sum(delay > 3600 for delay in delays)
        assert row[2:6] == (len(delays), early, late, max(delays))
        assert_percentiles(
            delays, {0.5: row.p50_delay, 0.95: row.p95_delay, 0.99: row.p99_delay}
        )


def test_heavy_hitters(spark, export, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    result = estimates.approx_heavy_keys(spark, export).collect()
    for column in estimates.HEAVY_KEY_COLUMNS:
        query = f"SELECT {column}, count(*) FROM spec WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(spec_rows(export, "deliveries", query))
        total = sum(counts.values())
        reported_rows = [row for row in result if row.key_name == column]
        heavy_hitters = {key for key, count in counts.items() if count >= total / 1000}
        assert {row.key_value for row in reported_rows} >= heavy_hitters
        for row in reported_rows:
            assert row.total_rows == total
            assert counts[row.key_value] >= total / 2000
            assert abs(row.estimated_rows - counts[row.key_value]) <= total / 2000


def test_audit_sample_has_exact_stratum_sizes_and_is_representative(spark, export):
    query = """SELECT transaction_id, created_at::DATE, currency, user_id, amount,
        transaction_type, hour(created_at) FROM spec"""
    clean_by_id = {row[0]: row for row in spec_rows(export, "clean_rows", query)}
    stratum_sizes = Counter(row[1:3] for row in clean_by_id.values())
    sample = estimates.audit_sample(spark, export).collect()
    sample_sizes = Counter(row[1:3] for row in set(sample))
    assert sample_sizes == {
        key: math.ceil(size / 100) for key, size in stratum_sizes.items()
    }
    for row in sample:
        size = stratum_sizes[row[1:3]]
        assert row == (
            *clean_by_id[row.transaction_id][:5],
            size,
            size / sample_sizes[row[1:3]],
        )
    for column_index in (3, 5, 6):
        errors = Counter(row[column_index] for row in clean_by_id.values())
        for row in sample:
            errors[clean_by_id[row.transaction_id][column_index]] -= row.sample_weight
        assert max(map(abs, errors.values())) / len(clean_by_id) <= 3 / math.sqrt(
            len(sample)
        )
