"""Tests for column expressions on edge cases where Spark's built-ins give different results."""

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import numbers, times
from tests.builders import utc_time, day

TEN_AM = utc_time("05-26 10:00")
UNREADABLE_TIMES = [
    None,
    "",
    "soon",
    "2026-02-30 10:00:00",
    "2026-05-26 24:00:00",
    "2026-5-26 10:00:00",
    "2026-05-26 10:00",
    " 2026-05-26 10:00:00",
    "2026-05-26 10:00:00\n",
    "2026-05-26t10:00:00",
    "2026-05-26T10:00:00Z",
    "2026 Mai 26 10:00",
    "05/26/2026 10:00:00",
]
CASES = {
    numbers.to_id: {"0": 0, "007": 7, "4294967295": 2**32 - 1, "0" * 30 + "1": 1}
    | dict.fromkeys([None, "", "guest", "-1", "+1", "7.0", " 7", "7\n", "٧"])
    | dict.fromkeys(["4294967296", "9" * 30]),
    numbers.to_amount: {"-2147483648": -(2**31), "2147483647": 2**31 - 1, "-0": 0}
    | dict.fromkeys(["2147483648", "1.0", "1e3", "", "-"]),
    numbers.to_rate: {"1": 1.0, "-2.5": -2.5, "1E-2": 0.01}
    | dict.fromkeys(["NaN", "Infinity", "1e999", "1f", "0x10", ""]),
    numbers.to_flag: {"0": 0, "1": 1, "true": 1, "false": 0}
    | dict.fromkeys(["2", "True", ""]),
    times.read_day: {"2026-05-26": day("05-26")}
    | dict.fromkeys(["2026-02-29", "2026-5-26", ""]),
    times.read_time: {
        "2026-05-26 10:00:00": TEN_AM,
        "2026-05-26T10:00:00": TEN_AM,
        "2026-05-26T13:00:00+03:00": TEN_AM,
        "2026-05-25T23:30:00-10:30": TEN_AM,
        "2026 May 26 10:00": TEN_AM,
        "2026 mAY 26 10:00": TEN_AM,
        "26/05/2026 10:00:00": TEN_AM,
    }
    | dict.fromkeys(UNREADABLE_TIMES),
}


@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_strings_are_parsed_strictly(spark, read):
    df = spark.createDataFrame([(text,) for text in CASES[read]], "text string")
    assert dict(df.select("text", read(col("text"))).collect()) == CASES[read]


def test_parses_custom_timestamp_format(spark):
    compact_format = times.TimeForm("compact", r"\d{8} \d{4}", "yyyyMMdd HHmm")
    parsed = times.read_time(lit("20260526 1000"), [compact_format])
    assert spark.range(1).select(parsed).first()[0] == TEN_AM


@pytest.mark.parametrize(
    ("value", "places", "expected"),
    [(0.25, 1, 0.2), (0.75, 1, 0.8), (-0.25, 1, -0.2), (1.015, 2, 1.01)],
)
def test_scaled_ties_round_to_even(spark, value, places, expected):
    rounded = numbers.round_half_even(lit(value), places)
    assert spark.range(1).select(rounded).first()[0] == expected


@pytest.mark.parametrize(
    ("start", "end", "hours"), [("10:59", "11:01", 1), ("10:10", "10:50", 0)]
)
def test_counts_hour_boundaries_crossed(spark, start, end, hours):
    hour_diff = times.count_hour_boundaries(
        lit(utc_time(f"05-01 {start}")), lit(utc_time(f"05-01 {end}"))
    )
    assert spark.range(1).select(hour_diff).first()[0] == hours
