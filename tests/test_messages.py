"""Tests for reading and writing event messages. All payloads, including corrupt ones, are synthetic."""

import json
import random

import pytest

from ebbwatch import schema
from ebbwatch.sources.topic import from_kafka_records
from tests import made_up
from tests.support import create_df, records, utc

JSON_SYNTAX_CASES = [
    None,
    "",
    " \t\r\n",
    "\xa0",
    "{}",
    " {\n} ",
    "null",
    "17",
    '"ping"',
    '""',
    "[]",
    "[{}]",
    "{oops",
    "{} x",
    "{}{}",
    "{},{}",
    "{},",
    "{}]",
    '{}],"items":[{}',
    "{}]} ",
    "{'Age': 1}",
    "{Age: 1}",
    '{"Age": 1,}',
    '{"Age": 01}',
    '{"Age": NaN}',
    '{"note": Infinity}',
    '{"note": [1,,2]}',
    '{"note": "\\q"}',
    '{"Offer": "a\tb"}',
    "\ufeff{}",
    '{"Age": 1} // fine',
    '{"Age": +1}',
    '{"Age": 1.}',
    '{"Age": 0123456789012345678}',
    '{"guard": "x", "corrupt": 1}',
]
JSON_MEMBER_CASES = [
    '"age": "x"',
    '"Age": 1, "Age": 2',
    '"Age": "x", "Age": null',
    '"Source": {"Age": "x"}',
    '"Age": "42"',
    '"Age": 42.0',
    '"Age": 42.5',
    '"Age": -42.5',
    '"Age": " +4e1 "',
    '"Age": ""',
    '"Age": "4\\n"',
    '"Age": "٤"',
    '"Age": true',
    '"Age": [1]',
    '"Age": "NaN"',
    '"Age": "1d"',
    '"Age": 2147483647.49',
    '"Age": 2147483647.5',
    '"Age": -2147483648',
    '"Age": 1e400',
    '"Age": "1e999999"',
    '"Age": "1e-999999"',
    '"Age": "0e99"',
    '"Age": ".5"',
    '"Monthly Charge": 1.005',
    '"Monthly Charge" : 1.00499999999999999999',
    '"Total Charges": 99999999.994',
    '"Total Charges": 99999999.995',
    '"Total Charges": 123456789012345678901234567890123456789012345',
    '"Age": 42.49999999999999999999',
    '"Age": -1e400',
    '"Total Charges": 12345678.90499999999999999',
    '"Total Refunds": -0.00499999999999999999',
    '"Age": 2147483647.49999999999',
    '"Age": 1e-400',
    '"Married": "Maybe"',
    '"Married": "Maybe "',
    '"Married": "Yes👍👍"',
    '"Married": "\\u0059es"',
    '"Married": false',
    '"Married": 123456',
    '"Offer": {"a": [1, null]}',
    '"Offer": "None"',
    '"Offer": "\\"Age\\": 1.00499999999999999999,"',
    '"timestamp": 1, "Total Refunds": "x", "Gender": "Rather not say"',
    '"Offer":1e999',
    '"Offer":{"Age":1234567890123456}',
    '"Married":1e3',
    '"Married":1.000000',
    '"Married": -0',
    '"Monthly\\u0020Charge":1.00499999999999999999',
    '"\\u004ffer" : [1.50, "2, \\" 3,", {"4": -5E+0}]',
    '"Age": 1e1, "Offer": "1.50,"',
    '"Age": 1e1, 2: 3',
    '"Age": 1e1, "note": 01',
    '"Age": 1e1, "note": [1 2]',
]
TIMESTAMP_CASES = [
    "2025-06-06T01:02:03",
    "2025-06-06T01:02:03.5",
    "2025-06-06T01:02:03.123456",
    "2025-06-06T01:02:03.1234567",
    "2025-06-06T01:02:03Z",
    "2025-06-06T01:02:03+02:00",
    "2025-06-06T01:02:03.25-09:30",
    "2025-06-06T01:02:03+0200",
    "2025-06-06T01:02:03+99:00",
    "2025-06-06 01:02:03",
    "2025-06-06T01:02",
    "2025-06-06",
    "2024-02-29T00:00:00",
    "2025-02-29T00:00:00",
    "2025-06-06T24:00:00",
    "2025-06-06T23:59:60",
    "0000-01-01T00:00:00",
    "1969-12-31T23:59:59.9",
    "2025-06-06T01:02:03\n",
    "now",
    "",
]
EDGE_CASE_PAYLOADS = (
    JSON_SYNTAX_CASES
    + [f"{{{members}}}" for members in JSON_MEMBER_CASES]
    + [json.dumps({"timestamp": text}) for text in TIMESTAMP_CASES]
)


def test_converts_kafka_records_to_messages(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, '{"Offer": "été"}'.encode(), "events", 3, 9, made_up.NOON)],
        kafka_schema,
    )
    assert (
        from_kafka_records(kafka_df).dtypes
        == create_df(spark, [], schema.MESSAGE_SCHEMA).dtypes
    )
    assert records(from_kafka_records(kafka_df)) == [
        made_up.make_message(9, '{"Offer": "été"}', partition=3)
    ]
