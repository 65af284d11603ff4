"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import create_df, records
from tunelift.functions import csv_records, json_values, numbers, text, times

pytestmark = pytest.mark.usefixtures("as_if_large")


def evaluate(spark, expression, inputs) -> dict:
    df = create_df(spark, "value string", [(value,) for value in inputs])
    return {
        row["value"]: row["result"]
        for row in records(df.withColumn("result", expression))
    }


def test_parse_timestamp_requires_full_format_and_valid_datetime(spark):
    expected = {
        "2025-01-24T23:30:15Z": datetime(2025, 1, 24, 23, 30, 15, tzinfo=UTC),
        "2025-01-24T23:30:15.25+05:30": datetime(
            2025, 1, 24, 18, 0, 15, 250_000, tzinfo=UTC
        ),
        **dict.fromkeys(
            [
                "2025-02-30T00:00:00Z",
                "2025-01-24T23:30:15",
                "2025-01-24T23:30:60Z",
                "0000-01-01T00:00:00Z",
                None,
            ]
        ),
    }
    assert evaluate(spark, times.parse_timestamp("value"), expected) == expected


def test_calendar_fields_use_utc_including_before_epoch(spark):
    timestamp = times.parse_timestamp("value")
    fields = F.array(
        *times.utc_date_fields(timestamp).values(),
        *times.utc_time_fields(timestamp).values(),
    )
    expected = {
        "2024-12-31T19:00:05-05:00": [2025, 1, 4, 0, 0, 5],
        "1969-12-31T23:59:59.5Z": [1969, 12, 4, 23, 59, 59],
    }
    assert evaluate(spark, fields, expected) == expected
    formatted = {
        "2024-11-03T01:30:09.999-08:00": "2024-11-03T09:30:09+00:00",
        None: None,
    }
    assert evaluate(spark, times.format_timestamp(timestamp), formatted) == formatted
    week_starts = {
        "2025-01-05T23:59:59Z": date(2024, 12, 30),
        "2025-01-06T00:00:00Z": date(2025, 1, 6),
    }
    assert (
        evaluate(spark, times.week_start(times.utc_date(timestamp)), week_starts)
        == week_starts
    )


def test_parse_duration(spark):
    expected = {
        "PT45S": 45,
        "PT1M": 60,
        "PT1H2M3S": 3723,
        "P1DT2S": 86_402,
        "P0D": 0,
        "P999999999D": 86_399_999_913_600,
    }
    expected |= dict.fromkeys(
        ["P", "PT", "P1M", "PT1S1M", "0:45", "PT1234567890S", None]
    )
    assert evaluate(spark, times.parse_duration("value"), expected) == expected


def test_parse_count(spark):
    expected = {"0": 0, "007": 7, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["9" * 19, "-1", "+1", "1.0", "1\n", "٣", "", None])
    assert evaluate(spark, numbers.parse_count("value"), expected) == expected


def test_normalize_nfc_applies_only_canonical_composition(spark):
    expected = {
        "Café ": "Café ",
        "가": "가",
        "Å": "Å",
        "ﬁ 🎵": "ﬁ 🎵",
        "": "",
        None: None,
    }
    assert evaluate(spark, text.normalize_nfc("value"), expected) == expected


def test_extracts_artist_names_and_hashtags(spark):
    names = {"A,  B , , A, C,D": ["A", "B", "C,D"], "": [], None: None}
    assert evaluate(spark, text.split_artist_names("value"), names) == names
    tags = {
        "a#Éte#éTE ## #x_1-y": ["éte", "x_1"],
        "x" * 50_000 + "#end": ["end"],
        None: [],
    }
    assert evaluate(spark, text.hashtags("value"), tags) == tags


def read_csv_lines(spark, lines, *types: str) -> dict:
    parsed = csv_records.with_csv_record(
        create_df(spark, "line string", zip(lines)),
        "line",
        dict(zip("abc", types)),
        "record",
    )
    return {
        row["line"]: row["record"] and list(row["record"].values())
        for row in records(parsed)
    }


def test_csv_fields(spark):
    long_field = 'a""' * 50_000
    expected = {
        'a,"b,""c""",\\': ["a", 'b,"c"', "\\"],
        ',"",NA': [None, None, "NA"],
        f'"{long_field}",,': ['a"' * 50_000, None, None],
    }
    expected |= dict.fromkeys(["a,b", "a,b,c,d", 'a,b,"c', '"a"x,b,c'])
    assert read_csv_lines(spark, expected, "string", "string", "string") == expected


def test_typed_csv_fields(spark):
    expected = {
        '-7,"1e-3",tRUE': [-7, pytest.approx(0.001), True],
        '"",,': [None] * 3,
        "+2,.5,False": [2, 0.5, False],
    }
    expected |= dict.fromkeys(
        [
            "2147483648,1,True",
            "5.0,1,True",
            " 4,1,True",
            "1,NaN,True",
            "1,1f,True",
            "1,1,yes",
        ]
    )
    assert read_csv_lines(spark, expected, "int", "float", "boolean") == expected


def test_random_strings_round_trip_through_csv(spark):
    rng, expected = random.Random(0), {}
    for _ in range(3000):
        fields = [
            "".join(rng.choices('a"",\\ \t#é🎵\r', k=rng.randrange(5)))
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = [
            value or None for value in fields
        ]
    assert read_csv_lines(spark, expected, "string", "string", "string") == expected


def read_json_texts(spark, json_strings) -> list[dict]:
    """Parse each JSON string with both the schemaless and the schema-based parser."""
    parsed = json_values.with_json_object(
        create_df(spark, "value string", zip(json_strings)), "value", "doc"
    )
    parsed = json_values.with_json_record(
        parsed, "value", "a string, b struct<c string>, d variant", "record"
    )
    schemaless_columns = {
        "is_object": F.isnotnull("doc"),
        "a": json_values.json_text("doc", "a", "value"),
    }
    return records(
        parsed.withColumns(
            {**schemaless_columns, "record": F.col("record").dropFields("d")}
        ).drop("doc")
    )


def test_json_parsers_accept_only_a_single_complete_object(spark):
    expected = {
        ' {"a": "x"}\n': "x",
        '{"a": 1, "a": 2}': "2",
        '{"a": [1, false]}': "[1,false]",
        '{"b": [], "a": 3}': "3",
        '{"a": 2.0}': "2.0",
    }
    expected |= dict.fromkeys(
        [
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            '{"a": 1},2]',
            '[{"a": 1}]',
            "{'a': 1}",
            '{"a": NaN}',
        ]
    )
    expected |= dict.fromkeys(['{"a": 1},{"_end": 0}]}', '{"a": "x\\q}', None])
    result = read_json_texts(spark, expected)
    assert {row["value"]: row["a"] for row in result} == expected
    assert {
        row["value"]: row["record"] and row["record"]["a"] for row in result
    } == expected


def test_malformed_json_detection_matches_python_parser(spark):
    def is_object(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    valid_json = '{"a": "x", "b": {"c": 10}, "d": {"e": [null]}, "other": {"f": "y"}}'
    replacements = ["", *'{}[]",:\\ \n0x']
    mutations = {
        valid_json[:i] + replacement + valid_json[i + n_deleted :]
        for i in range(len(valid_json) + 1)
        for n_deleted in range(12)
        for replacement in replacements
    }
    for row in read_json_texts(spark, mutations):
        assert (
            row["is_object"] == (row["record"] is not None) == is_object(row["value"])
        ), row["value"]


def test_drop_json_keys_preserves_other_fields_verbatim(spark):
    preserved = r'"n": 1234567890123456789012345678901234567890123, "e": 1e400, "cut": "\ud83d", "🎵": 12.0'
    nested = r'"a": {"host": [1, {"b": "},\"host\": ["}]}, "b": "\\"'
    expected = {
        f'{{"host": 1,{preserved}}}': f"{{{preserved}}}",
        f' {{{nested},"ho\\u0073t": {{"x": [[], {{}}]}},"host":null}}\n': f"{{{nested}}}",
        '{"host": "a,b", "log": []}': "{}",
        '{"log": 0,"long": "'
        + "\\n," * 50_000
        + '"}': '{"long": "'
        + "\\n," * 50_000
        + '"}',
    }
    assert (
        evaluate(spark, json_values.drop_json_keys("value", ["host", "log"]), expected)
        == expected
    )
