from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, to_json

from mailtide.functions import bodies, text, times, values
from mailtide.operators.shapes import literal_table
from mailtide.schemas import STATS_BODY
from mailtide.sources.client import parse_json_object
from tests.support import collect_rows


def apply_column_function(spark, column_fn, inputs, data_type="string"):
    df = literal_table(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(collect_rows(df.select("value", column_fn(col("value")))))


def test_valid_timestamps_are_converted_to_utc(spark):
    expected = {
        "2022-05-01": datetime(2022, 5, 1),
        "2022-05-01T10:20": datetime(2022, 5, 1, 10, 20),
        "2022-05-01 10:20Z": datetime(2022, 5, 1, 10, 20),
        "2022-05-01T10:20:30.5": datetime(2022, 5, 1, 10, 20, 30, 500_000),
        "2022-01-01T00:30:00.000001+01:00": datetime(2021, 12, 31, 23, 30, 0, 1),
        "2022-05-01T23:45-00:30": datetime(2022, 5, 2, 0, 15),
        "2022-05-01T10:00+14:00": datetime(2022, 4, 30, 20),
        "2022-03-13T02:30:00Z": datetime(2022, 3, 13, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert apply_column_function(spark, times.parse_utc, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    dates = [
        "2022",
        "2022-05",
        "2022-5-1",
        "2022-02-29",
        "2022-13-01",
        "0000-01-01",
        "٢٠٢٢-05-01",
    ]
    suffixes = [
        "Z",
        " ",
        "\n",
        "T",
        "T10",
        "t10:00",
        "T24:00",
        "T10:60",
        "T10:00:60",
        "T10:00:00.",
        "+01:00",
    ]
    zones = [".1234567", "+0100", "+14:01", "+01:60", " Z", "z", " UTC"]
    inputs = [
        *dates,
        *[f"2022-05-01{suffix}" for suffix in suffixes],
        *[f"2022-05-01T10:00:00{zone}" for zone in zones],
    ]
    inputs += [None, "", "now", " 2022-05-01"]
    assert apply_column_function(spark, times.parse_utc, inputs) == dict.fromkeys(
        inputs
    )


def test_send_month_uses_utc(spark):
    expected = {
        "2022-01-01T00:30+01:00": date(2021, 12, 1),
        "2022-06-30T22:00-04:00": date(2022, 7, 1),
        "?": None,
    }
    assert apply_column_function(spark, times.send_month, expected) == expected


def test_as_microseconds_preserves_precision(spark):
    timestamps = [datetime(2022, 3, 13, 2, 30), datetime(2022, 3, 13, 3, 30, 0, 1)]
    start_micros, end_micros = apply_column_function(
        spark, times.as_microseconds, timestamps, "timestamp_ntz"
    ).values()
    assert end_micros - start_micros == 3_600_000_001


def test_segment_ignores_only_ascii_case(spark):
    expected = {
        "For {{ contact.VILLE }}": "VILLE",
        "a\nCONTACT.ville_2": "VILLE",
        "contact_VILLE": "ACTU",
        "contact.VİLLE": "ACTU",
        "": "ACTU",
    }
    assert apply_column_function(spark, text.segment, expected) == expected


def test_subject_words_skip_tags_and_keep_accents(spark):
    expected = {
        "Été{{ a\nb }}ÉTÉ l'an 2": ["été", "l", "an"],
        "{{ open": ["open"],
        "1 2": [],
    }
    assert apply_column_function(spark, text.subject_words, expected) == expected


def test_links_split_into_host_and_path(spark):
    links = [
        "HTTPS://É.Example:80/A//?x=/y",
        "http://a.example#/b",
        "mailto:a@b.example",
        " http://a.example",
        None,
    ]
    assert list(apply_column_function(spark, text.link_host, links).values()) == [
        "É.example:80",
        "a.example",
        None,
        None,
        None,
    ]
    assert list(apply_column_function(spark, text.link_path, links).values()) == [
        "/A",
        "",
        None,
        None,
        None,
    ]


def test_zero_counts_and_empty_links_are_treated_as_null(spark):
    assert apply_column_function(
        spark, values.count_or_null, [0, None, -1], "long"
    ) == {0: None, None: None, -1: -1}
    assert apply_column_function(spark, values.link_or_default, ["", " "]) == {
        "": None,
        " ": " ",
    }
    assert apply_column_function(
        spark, lambda link: values.link_or_default(link, "NULL"), ["", None]
    ) == {"": "NULL", None: "NULL"}


# Synthetic response bodies, many of them intentionally malformed.
VALID_JSON_BODIES = [
    "{}",
    ' \t{"a": [1, {"b": "}]"}]}\r\n',
    '{"_end_of_body": 1}',
    '{"big": 1e999}',
]
INVALID_JSON_BODIES = [
    *[None, "", " ", "null", "1", '""', "[]", "[{}]", "<html>", "﻿{}"],
    *[
        "{",
        '{"a": [1',
        '{"a": "b',
        '{"a": [{}',
        "{} x",
        "{}{}",
        "{},",
        "{},{}",
        "{}]",
        "{}}",
        "{}\x0b",
    ],
    *[
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        "{/**/}",
    ],
    '{},{"_end_of_body": 1}] and more',
]


def test_valid_body_must_be_single_complete_json_object(spark):
    expected = dict.fromkeys(VALID_JSON_BODIES, True) | dict.fromkeys(
        INVALID_JSON_BODIES, False
    )
    assert (
        apply_column_function(
            spark, lambda body: bodies.is_valid_response(lit(200), body), expected
        )
        == expected
    )
    assert (
        apply_column_function(
            spark,
            lambda body: bodies.decode(lit(200), body, STATS_BODY).isNotNull(),
            expected,
        )
        == expected
    )
    assert {body: parse_json_object(body) is not None for body in expected} == expected


def test_body_validation_is_independent_of_parser_limits(spark):
    long_name = "n" * 60_000
    nested_body = '{"a": [' * 20_000 + '"]"' + "]}" * 20_000
    valid_bodies = [f'{{"a": {"7" * 1_200}, "b": 0.{"7" * 9_000}}}']
    valid_bodies += [
        f'{{"s": "\\"", "{long_name}" : {{"{long_name}": 1}}}}',
        nested_body,
    ]
    invalid_bodies = [
        nested_body[:-1],
        nested_body + "}",
        nested_body + "{}",
        nested_body.replace('"]"', "1[]"),
        nested_body.replace('"]"]', "1}"),
    ]
    invalid_bodies += [
        f'{{"{long_name}\\q": 1}}',
        f'{{"{long_name}": }}',
        '{"a": "' + '\\"' * 60_000,
    ]
    expected = [True] * len(valid_bodies) + [False] * len(invalid_bodies)
    assert (
        list(
            apply_column_function(
                spark,
                lambda body: bodies.is_valid_response(lit(200), body),
                valid_bodies + invalid_bodies,
            ).values()
        )
        == expected
    )
    assert [
        parse_json_object(body) is not None for body in valid_bodies + invalid_bodies
    ] == expected


@pytest.mark.parametrize("status", [None, 201, 503])
def test_valid_response_requires_status_200(spark, status):
    assert apply_column_function(
        spark, lambda body: bodies.is_valid_response(lit(status), body), ["{}"]
    ) == {"{}": False}


def test_decode_keeps_only_allowlisted_fields(spark):
    # The IP address is synthetic test data.
    body = '{"opened": [{"campaignId": 3, "CampaignId": 4, "ip": "192.0.2.1"}], "other": 1}'
    decoded = apply_column_function(
        spark, lambda value: to_json(bodies.decode(lit(200), value, STATS_BODY)), [body]
    )
    assert decoded == {body: '{"opened":[{"campaignId":3}]}'}
