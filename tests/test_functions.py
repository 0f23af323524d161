"""Test the JSON, timestamp and money column expressions. All malformed input is synthetic."""

import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiffin.functions import times
from tiffin.functions.canonical import canonical_json
from tiffin.functions.money import STANDARD_TARIFF, whole_units
from tiffin.functions.payloads import (
    json_fields,
    json_type,
    parse_container,
    parse_json,
)
from tiffin.session import create_local_df

INVALID_JSON = [
    "",
    " ",
    "{",
    '{"a": [1, 2',
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    '{"a": 1}, "b": 2',
    "[1, 2]]",
    "1, 2",
    "[1,]",
    "{'a': 1}",
    "{a: 1}",
    '{"a": NaN}',
    '{"a": 01}',
    "[01e5]",
    "[1.e5]",
    '{"a": 1e5, 2e5: 1}',
    '"raw\ttab"',
    "tru",
    '{"a":1},"tiffin:end-of-text"',
]


def evaluate_expression(spark, build_expr, values, data_type="string"):
    df = create_local_df(spark, enumerate(values), f"place int, value {data_type}")
    results = df.select("place", build_expr(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row.place)]


def canonicalize_in_python(text):
    def serialize(value):
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{serialize(k)}:{serialize(value[k])}" for k in sorted(value)
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        if isinstance(value, Decimal):
            return re.sub(r"\.0*$|(\.\d*?)0+$", r"\1", f"{value:f}") if value else "0"
        escaped = json.dumps(value, ensure_ascii=False)
        return re.sub(
            r"\\u(....)|\\.", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], escaped
        )

    return serialize(json.loads(text, parse_float=Decimal, parse_int=Decimal))


text_strategy = st.text('aZ1e:,"! \\/\n\x01\x1fя\ue000～\ufdd0\uffff😀')
json_string_strategy = st.builds(json.dumps, text_strategy, ensure_ascii=st.booleans())
json_number_strategy = st.from_regex(
    r"\A-?(0|[1-9][0-9]{0,44})(\.[0-9]{1,44})?([eE][-+]?0{0,9}[0-9]{1,4})?\Z"
)
json_text_strategy = st.recursive(
    json_string_strategy
    | json_number_strategy
    | st.sampled_from(["null", "true", "false"]),
    lambda children: st.lists(children).map(
        lambda elements: f"[ {', '.join(elements)}]"
    )
    | st.lists(st.tuples(json_string_strategy, children).map(" : ".join))
    .map(",".join)
    .map("{{{}}}".format),
    max_leaves=8,
)


@hypothesis_settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_text_strategy, min_size=30, max_size=30))
def test_canonical_json_matches_python_reference(spark, texts):
    assert evaluate_expression(spark, canonical_json, texts) == [
        canonicalize_in_python(text) for text in texts
    ]


def test_canonical_json_is_exact_and_idempotent(spark):
    cases = {
        ' {"b": 1.0, "a": [2.50, null, {"я": "\\u044f"}]} ': '{"a":[2.5,null,{"я":"я"}],"b":1}',
        '{"a": 1, "a": 2}': '{"a":2}',
        '[1e2, -1.50E-7, -0.0, -0e3, "[1e2]"]': '[100,-0.00000015,0,0,"[1e2]"]',
        "12.5e1": "125",
        f"[{'9' * 45}.10]": f"[{'9' * 45}.1]",
        '{"😀": 1, "～": 2, "z": 3}': '{"z":3,"～":2,"😀":1}',
        "null": "null",
        "[1e00002, 0e99999999999999999999]": "[100,0]",
        "[1e-10000, 1e10000]": f"[0.{'0' * 9999}1,1{'0' * 10000}]",
        '["\ufdd0123", {"\ufdd01": 2}, 1e1]': '["\ufdd0123",{"\ufdd01":2},10]',
        '{"😀": 1, "\uffff\uffff": 2}': '{"\uffff\uffff":2,"😀":1}',
        f"{'[' * 1100}1e1{']' * 1100}": f"{'[' * 1100}10{']' * 1100}",
    }
    expected = list(cases.values())
    assert (
        evaluate_expression(spark, canonical_json, [*cases, *expected]) == expected * 2
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (json.dumps({"k" * 60_000: 1}), "limits of the"),
        ("1e9999999999", "CAST_INVALID_INPUT"),
    ],
    ids=["key", "exponent"],
)
def test_json_exceeding_limits_raises_instead_of_returning_null(spark, text, complaint):
    with pytest.raises(Exception, match=complaint):
        evaluate_expression(spark, canonical_json, [text])


def test_large_json_is_fully_canonicalized(spark):
    long_string = json.dumps('я "1e5" \\ ' * 200_000, ensure_ascii=False)
    values = ",".join([long_string, *map(str, range(200_000))])
    assert evaluate_expression(spark, canonical_json, [f"[{values}, 1e2]"]) == [
        f"[{values},100]"
    ]


def test_canonical_json_returns_null_for_invalid_json(spark):
    results = evaluate_expression(spark, canonical_json, [None, *INVALID_JSON])
    assert results == [None] * (len(INVALID_JSON) + 1)


def test_parse_container_rejects_non_objects_when_object_is_expected(spark):
    texts = ['\n {"a": 1}', "[{}]", '"{}"', "null"]
    is_object = evaluate_expression(
        spark, lambda json_col: parse_container(json_col, "{").isNotNull(), texts
    )
    assert is_object == [True, False, False, False]


@pytest.mark.parametrize(
    ("data_type", "readings"),
    [
        (
            "string",
            {'"x"': "x", '""': "", "null": None, "true": None, "{}": None, "[]": None},
        ),
        (
            "int",
            {
                "2": 2,
                "2.0": 2,
                "2e1": 20,
                "2.5": None,
                "3000000000": None,
                "true": None,
            },
        ),
        (
            "double",
            {"4.5": 4.5, "45e-1": 4.5, '"NaN"': None, '"1d"': None, "false": None},
        ),
        (
            "decimal(19,5)",
            {"0.1": Decimal("0.1"), "1e2": 100, "1e20": None, '"1,5"': None},
        ),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, data_type, readings):
    def extract_fields(json_col):
        return F.struct(
            *json_fields(parse_json(json_col), f"field {data_type}, other int").values()
        )

    texts = [
        f'{{"field": "overwritten", "field": {value}, "other": 7}}'
        for value in readings
    ]
    assert evaluate_expression(spark, extract_fields, texts) == [
        (value, 7) for value in readings.values()
    ]


def test_json_types(spark):
    texts = ['"1"', "1", "1.5", "1e3", "true", "[]", '{"a": [1]}', "{}", "null"]
    expected = "string number number number boolean array object object null".split()
    assert (
        evaluate_expression(
            spark, lambda json_col: json_type(parse_json(json_col)), texts
        )
        == expected
    )


def test_timestamp_parsing_preserves_wall_clock_time_and_nulls_invalid_input(spark):
    valid_cases = {
        "2024-02-29 10:00:00": datetime(2024, 2, 29, 10),
        "2024-02-29T10:00:00Z": datetime(2024, 2, 29, 10),
        "2024-02-29T10:00:00.25-11:30": datetime(2024, 2, 29, 10, 0, 0, 250_000),
    }
    invalid_inputs = [
        None,
        "",
        "2023-02-29 10:00:00",
        "2024-02-29",
        "2024-02-29 10:00",
        "2024-2-9 10:00:00",
        "2024-02-29 24:00:00",
        " 2024-02-29 10:00:00",
        "2024-02-29 10:00:00\n",
        "0000-01-01 00:00:00",
    ]
    results = evaluate_expression(
        spark, times.read_time, [*valid_cases, *invalid_inputs]
    )
    assert results == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_timestamps_are_unaffected_by_dst_gap_in_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    midnight = times.timestamp_ntz_literal(datetime(2024, 3, 10))

    def extract_time_fields(text_col):
        timestamp = times.read_time(text_col)
        return F.struct(
            *times.calendar_fields(timestamp).values(),
            times.truncate_to_seconds(timestamp),
            times.seconds_between(midnight, timestamp),
        )

    day = date(2024, 3, 10)
    assert evaluate_expression(
        spark, extract_time_fields, ["2024-03-10 02:30:00.5", "2024-03-10 04:00:00"]
    ) == [
        (
            2024,
            3,
            10,
            "02:30:00.500000",
            day,
            datetime(2024, 3, 10, 2, 30),
            Decimal("9000.5"),
        ),
        (2024, 3, 10, "04:00:00", day, datetime(2024, 3, 10, 4), 14400),
    ]


@pytest.mark.parametrize(
    ("bill", "pay"),
    [(1000, [100, 150, 175, 200, 200]), (10000, [500, 700, 800, 1000, 1000])],
)
def test_rating_on_tier_boundary_uses_higher_tier(spark, bill, pay):
    def compute_pay(rating):
        return STANDARD_TARIFF.by_tier(rating, lambda tier: tier.pay(F.lit(bill)))

    ratings = [3.99, 4.0, 4.5, 4.9, 4.899999999999999]
    assert evaluate_expression(spark, compute_pay, ratings, "double") == pay


def test_menu_prices_are_truncated_toward_zero(spark):
    prices = [Decimal("250.9"), Decimal("-3.9"), Decimal("0.5")]
    assert evaluate_expression(spark, whole_units, prices, "decimal(19,5)") == [
        250,
        -3,
        0,
    ]
