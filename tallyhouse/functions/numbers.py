"""Strict numeric parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

MAX_ID = 2**32 - 1


def to_id(text: Column) -> Column:
    """Parse ASCII digits as an unsigned 32-bit integer; null if invalid, e.g. ``-1`` or ``7.0``."""
    number = text.try_cast("long")
    return when(text.rlike(r"\A[0-9]+\z") & (number <= MAX_ID), number)


def to_amount(text: Column) -> Column:
    """Parse a signed 32-bit integer; null if invalid."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def to_rate(text: Column) -> Column:
    """Parse a decimal string as a finite double; null if invalid, e.g. ``NaN`` or ``1f``."""
    number = text.try_cast("double")
    is_numeric = text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")
    return when(is_numeric & (F.abs(number) < float("inf")), number)


def to_flag(text: Column) -> Column:
    """Parse ``0``, ``1``, ``false`` or ``true`` as 0 or 1; null for anything else."""
    return when(text.isin("0", "false"), 0).when(text.isin("1", "true"), 1)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even and scaling back.

    This differs from ``bround``, which rounds the double's shortest decimal representation. For
    example, ``bround`` rounds 1.015 up to 1.02 even though the stored value is just below 1.015.
    """
    scale = 10**decimals
    return rint(value * scale) / scale
