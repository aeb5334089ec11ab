"""Calendar buckets, time differences and strict reading of times from text."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_trunc,
    floor,
    lit,
    month,
    timestamp_diff,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000


class TimeForm(NamedTuple):
    """One way of writing a time: the exact shape of the text and the pattern that reads it."""

    name: str
    shape: str
    pattern: str

    def fits(self, text: Column) -> Column:
        return text.rlike(rf"\A{self.shape}\z")

    def read(self, text: Column) -> Column:
        """The instant that ``text`` names; null if it has another shape or does not exist."""
        return when(self.fits(text), try_to_timestamp(text, lit(self.pattern)))


DAY_FORMAT = TimeForm("day", r"\d{4}-\d\d-\d\d", "yyyy-MM-dd")
SLOT_FORMAT = TimeForm("slot", r"\d{4}-\d\d-\d\d_\d\d-\d\d", "yyyy-MM-dd_HH-mm")

# The forms in which producers write the time of a cancellation. Without an offset it is UTC.
EVENT_TIME_FORMATS = (
    TimeForm("plain", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "yyyy-MM-dd HH:mm:ss"),
    TimeForm("iso", r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "yyyy-MM-dd'T'HH:mm:ss"),
    TimeForm(
        "offset",
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d",
        "yyyy-MM-dd'T'HH:mm:ssXXX",
    ),
    TimeForm("month_name", r"\d{4} [A-Za-z]{3} \d\d \d\d:\d\d", "yyyy MMM dd HH:mm"),
    TimeForm("day_first", r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", "dd/MM/yyyy HH:mm:ss"),
)


def read_time(text: Column, forms: Sequence[TimeForm] = EVENT_TIME_FORMATS) -> Column:
    """The instant that ``text`` names in any of ``forms``; null if it is unreadable."""
    return coalesce(*[form.read(text) for form in forms])


def detect_time_format(
    text: Column, forms: Sequence[TimeForm] = EVENT_TIME_FORMATS
) -> Column:
    """The name of the form whose shape ``text`` has, whether or not that time exists."""
    return coalesce(*[when(form.fits(text), form.name) for form in forms])


def read_day(text: Column) -> Column:
    """A real ``YYYY-MM-DD`` day as a date; null for anything else."""
    return DAY_FORMAT.read(text).cast("date")


def hour_bucket(time: Column | str) -> Column:
    """The start of the calendar hour."""
    return date_trunc("hour", time)


def month_key(time: Column | str) -> Column:
    """Year and month as one number, such as 202605."""
    return year(time) * 100 + month(time)


def time_bucket_index(time: Column | str, seconds: int) -> Column:
    """The number of the fixed-width slice of Unix time that holds ``time``."""
    return floor(unix_seconds(time) / seconds)


def count_hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """How many clock hours begin between two times: 10:59 to 11:01 is 1, 10:10 to 10:50 is 0."""
    return time_bucket_index(end, 3600) - time_bucket_index(start, 3600)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """The whole seconds that pass from ``start`` to ``end``."""
    return timestamp_diff("SECOND", start, end)


def follows_within(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Whether ``end`` lies from 0 to ``seconds`` after ``start``, both included."""
    return (unix_micros(end) - unix_micros(start)).between(
        0, seconds * MICROS_PER_SECOND
    )
