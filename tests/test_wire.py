"""Test JSON decoding against Python's parser. All malformed inputs are synthetic test data."""

import json
import random

import pytest
from pyspark.sql.functions import schema_of_variant, transform_values
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.json_text import json_type, with_variant_fields
from tallyhouse.sources import wire
from tallyhouse.sources.topic import decode_events, read_kafka
from tests.builders import utc_time
from tests.compare import assert_rows, physical_plan

VALID_JSON = [
    '{"a": 1.50, "b": "x"}',
    '{"a":-0,"b":1e3}',
    '{"a": -0}',
    '{"b": -1e999}',
    ' {"b" : 12345678901234567890123 , "a" : -0.0E+1}\t',
    '{"a": "say \\"b\\": 1.50, \\u00e9\\n\\\\", "b": 2.0}',
    '{"c": {"a": 1, "a": [1.0, {"b": null}]}, "A": "upper"}',
    '{"a": 1, "a": "last", "b": null, "corrupt": true, "end": false}',
    '{"\\u0061": "escaped name", "": 1}',
    '{"a": {"c": 1.50, "d": [-0, 2e1, "3.0"]}, "b": [0.10]}',
    "{}",
]
MALFORMED_JSON = [
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1},null',
    '{"a": 1}]',
    '{"a": 1}]}',
    '{"a": 1}],"x":[0',
    '{"a": 2}],"end":true}',
    '{"a": 3}],"body":[{"a": 4}',
    '[{"a": 1}]',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01.5}',
    '{"a": 1.}',
    '{"a": 1,}',
    "{1.5: 2.5}",
    '{"a": "raw\ttab"}',
    '{"c": "\\q"}',
    "null",
    '"text"',
    "",
]


class NumberLiteral(str):
    """The source text of an unquoted JSON number."""


def _reject_constant(constant):
    raise ValueError(constant)


def parse_json_object(text):
    try:
        value = json.loads(
            text,
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts(spark):
    """Return the cases above plus thousands of single-character mutations of the valid ones."""
    rng = random.Random(0)
    mutated = set()
    for text in rng.choices(VALID_JSON, k=6000):
        position = rng.randrange(len(text))
        inserted_char = rng.choice(["", *'{}[]":,\\ 0.e-'])
        mutated.add(
            text[:position] + inserted_char + text[position + rng.randint(0, 1) :]
        )
    large_json = json.dumps(
        {"c": 'x": 1.5, \\' * 50_000, "d": [0.5] * 50_000, "a": 2.5}
    )
    cases = [*VALID_JSON, *MALFORMED_JSON, *mutated, large_json]
    return spark.createDataFrame([(text,) for text in cases], "text string")


def test_standard_parser_accepts_valid_and_rejects_malformed_cases():
    assert all(parse_json_object(text) is not None for text in VALID_JSON)
    assert all(parse_json_object(text) is None for text in MALFORMED_JSON)


def test_text_fields_match_standard_parser(texts):
    for row in wire.decode(texts, "text", {"a": wire.TEXT, "b": wire.TEXT}).collect():
        expected = parse_json_object(row.text)
        assert row.is_broken == (expected is None), row.text
        for name in "ab":
            expected_value = (expected or {}).get(name)
            is_nested = isinstance(expected_value, dict | list)
            actual = (
                parse_json_object(f'{{"v": {row[name]}}}')["v"]
                if is_nested
                else row[name]
            )
            assert actual == expected_value, row.text


def test_numbers_nested_in_text_field_remain_unquoted(spark):
    df = spark.createDataFrame([('{"a": {"b":1.50,"c":["2.0",3e0]}}',)], "text string")
    assert (
        wire.decode(df, "text", {"a": wire.TEXT}).first().a
        == '{"b":1.50,"c":["2.0",3e0]}'
    )


def test_field_types_match_standard_parser(texts):
    type_names = {
        NumberLiteral: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    types_col = transform_values(
        "fields", lambda _, value: json_type(schema_of_variant(value))
    )
    parsed_df = with_variant_fields(texts, "fields", texts.text)
    for text, actual in parsed_df.select("text", types_col).collect():
        fields = parse_json_object(text)
        expected = fields and {
            name: type_names.get(type(v), "null") for name, v in fields.items()
        }
        assert actual == expected, text


def test_invalid_field_type_marks_entire_row_as_malformed(spark):
    expected_by_line = {
        '{"promo_code_id": "7", "expiry_date": "2026-05-01"}': (False, 7),
        '{"promo_code_id": null, "expiry_date": "2026-05-01", "code": {}}': (
            False,
            None,
        ),
        '{"promo_code_id": 7, "expiry_date": "2026-05-01", "max_uses": -1}': (
            True,
            None,
        ),
        '{"promo_code_id": 7, "expiry_date": "2026-05-01", "max_uses": ""}': (
            True,
            None,
        ),
        '{"promo_code_id": 7, "expiry_date": "2026-05-01", "max_uses": true}': (
            True,
            None,
        ),
        '{"promo_code_id": 7, "expiry_date": "2026-02-30"}': (True, None),
        '{"promo_code_id": 7}': (True, None),
    }
    df = spark.createDataFrame([(line,) for line in expected_by_line], "text string")
    decoded = wire.decode(df, "text", wire.PROMO_FIELDS).collect()
    assert {
        row.text: (row.is_broken, row.promo_code_id) for row in decoded
    } == expected_by_line


def test_filters_do_not_reparse_json(texts):
    filtered_df = wire.decode(texts, "text", wire.RATE_FIELDS).filter(
        "update_id > 1 AND timestamp > 2"
    )
    assert physical_plan(filtered_df).count("from_json") == 1


def test_kafka_records_map_to_messages_with_unique_increasing_ids(spark, monkeypatch):
    """Mock the Kafka connector and broker with synthetic records."""
    now = utc_time("05-01 10:00")
    records_df = spark.createDataFrame(
        [
            (0, 5, now, b'{"amount": 1}'),
            (1, 5, now, b"\xff"),
            (0, 6, now, b"{}"),
            (0, 7, now, None),
        ],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    captured_options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda self, **options: captured_options.update(options) or self,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda self: records_df)
    messages_df = read_kafka(spark, "broker:9092", "payments", minPartitions="64")
    assert captured_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }
    events = decode_events(messages_df).orderBy("message_id").collect()
    assert len({event.message_id for event in events}) == 3
    decoded = [(event.is_broken, event.amount) for event in events]
    assert decoded == [(False, 1), (True, None), (False, None)]
    assert_rows([(event.received_at,) for event in events], [(now,)] * 3)
