"""JSON field definitions and decoding for landing files and topic messages."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tallyhouse.functions.json_text import with_pushdown_barrier, with_text_fields
from tallyhouse.functions.numbers import to_amount, to_flag, to_id, to_rate
from tallyhouse.functions.times import read_day


class FieldType(NamedTuple):
    """A field type. ``read`` parses raw text into a typed value, or null if the text is invalid."""

    read: Callable[[Column], Column]
    required: bool = False


Fields = Mapping[str, FieldType]

TEXT = FieldType(lambda text: text)
UNSIGNED = FieldType(to_id)
AMOUNT = FieldType(to_amount)
RATE = FieldType(to_rate)
FLAG = FieldType(to_flag)
REQUIRED_DAY = FieldType(read_day, required=True)

# Field names and types as the producers send them.
TRANSACTION_FIELDS = {
    "transaction_id": UNSIGNED,
    "user_id": TEXT,
    "user_uuid": TEXT,
    "amount": AMOUNT,
    "currency": TEXT,
    "transaction_type": TEXT,
    "promo_code_id": TEXT,
    "status": TEXT,
    "created_at": UNSIGNED,
}
CANCELLATION_FIELDS = {
    "original_transaction_id": UNSIGNED,
    "reason": TEXT,
    "cancelled_at": TEXT,
    "refund_amount": AMOUNT,
}
RATE_FIELDS = {
    "update_id": UNSIGNED,
    "timestamp": UNSIGNED,
    "rate_tgrk_punk": RATE,
    "rate_tgrk_rub": RATE,
}
USER_FIELDS = {"user_id": UNSIGNED, "user_uuid": TEXT, "is_test_user": FLAG}
TEST_USER_FIELDS = {"test_user_uuid": TEXT}
PROMO_FIELDS = {
    "promo_code_id": UNSIGNED,
    "code": TEXT,
    "max_uses": UNSIGNED,
    "expiry_date": REQUIRED_DAY,
}
CANCELLATION_FILE_FIELDS = {"cancellation_id": UNSIGNED, **CANCELLATION_FIELDS}

# In topic messages the promo id is numeric, and ``_source`` holds the event type.
MESSAGE_FIELDS = {
    "_source": TEXT,
    **TRANSACTION_FIELDS,
    "promo_code_id": UNSIGNED,
    **CANCELLATION_FIELDS,
    **RATE_FIELDS,
}


def decode(df: DataFrame, json_col: str, fields: Fields) -> DataFrame:
    """Parse the JSON in ``json_col``, adding a typed column per field and an ``is_broken`` flag.

    A row is flagged if its text is not a single JSON object or a field fails type validation; all
    its fields are then null. Missing fields are also null, and undeclared fields are ignored.
    """
    verbatim_fields = [name for name, dtype in fields.items() if dtype is TEXT]
    parsed_df = with_text_fields(df, "_text", col(json_col), fields, verbatim_fields)
    typed_df = parsed_df.withColumns(
        {n: dtype.read(col(f"_text.{n}")) for n, dtype in fields.items()}
    )
    error_conditions = [
        (
            f"{name} IS NULL"
            if dtype.required
            else f"({name} IS NULL AND _text.{name} IS NOT NULL)"
        )
        for name, dtype in fields.items()
        if dtype is not TEXT
    ]
    is_malformed = expr(" OR ".join(["_text IS NULL", *error_conditions]))
    valid_record = when(~is_malformed, struct(*fields))
    return typed_df.select(
        *df.columns, with_pushdown_barrier(valid_record).alias("_sound")
    ).selectExpr(*df.columns, "_sound IS NULL AS is_broken", "_sound.*")
