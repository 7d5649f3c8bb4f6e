"""Edge case tests for column expressions."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.functions import display, pricing, slots, text, times
from kerbflow.functions.arithmetic import floor_div
from kerbflow.functions.strict_json import is_json, parse_member
from kerbflow.sources.taxis import document_digest

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5)


def evaluate(spark, types: str, expression, *inputs) -> list:
    """Evaluate the expression for each input. Pass tuples for multi-argument expressions."""
    schema = ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(types.split()))
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(expression(*map(F.col, df.columns))).collect()]


@pytest.mark.parametrize(
    "types, expression, cases",
    [
        (
            "string",
            times.hour_key,
            {"2024-03-01T08:00:31+08:00": "2024-03-01T08", "soon": "soon"},
        ),
        (
            "string",
            times.wall_clock,
            {
                "2024-03-10T02:30:05-11:00": DST_GAP_TIMESTAMP,
                "2024-03-10T02:30:059": DST_GAP_TIMESTAMP,
                "2023-02-29T00:00:00": None,
                "2024-03-10T24:00:00": None,
                "2024-03-10 02:30:05": None,
                "2024-03-10T02:30": None,
                "0000-01-01T00:00:00": None,
            },
        ),
        (
            "string",
            times.truncate_to_minute,
            {
                "2024-03-01T08:10:31.000": "2024-03-01T08:10:00",
                "soon": "soon00",
                None: None,
            },
        ),
        (
            "string",
            times.clock_minutes,
            {"9:05": 545, "25:00": 1500, "9:60": None, "9:05\n": None},
        ),
        (
            "timestamp_ntz",
            times.month_label,
            {datetime(2024, 3, 1): "2024-03", None: "undated"},
        ),
        (
            "string timestamp_ntz",
            slots.request_time,
            {
                ("taxi", DST_GAP_TIMESTAMP): "2024-03-10T02:30:05",
                ("flights", DST_GAP_TIMESTAMP): "2024/3/10/2",
            },
        ),
        (
            "string timestamp_ntz",
            slots.file_stem,
            {
                ("taxi", DST_GAP_TIMESTAMP): "20240310_023005",
                ("rain", DST_GAP_TIMESTAMP): "20240310_0230",
            },
        ),
        (
            "long long long",
            pricing.surcharge,
            {
                (3, 536, 5): 356,
                (2, 68, 3): 34,
                (9, 8, 48): 0,
                (0, 5, 0): None,
                (1, None, 0): None,
            },
        ),
        (
            "long long long",
            pricing.fractional_surcharge,
            {(2, 68, 3): 59.5, (0, 5, 0): None},
        ),
        ("double", pricing.rain_flag, {-0.0: 0, 0.2: 1, -99.9: 1, None: None}),
        ("long", display.available_taxis, {3: 0, 4: 1, 11: 2}),
        ("string", display.flight_count, {None: 0, "": 0, "AA1": 1, "AA1|AA1": 2}),
        (
            "string",
            lambda codes: display.flight_code_preview(display.split_codes(codes)),
            {"": "", "a|b|c|d": "a,b,c,d", "a|b|c|d|e": "a,b,c, ...."},
        ),
        (
            "string",
            text.split_and_trim,
            {' a ,\t"b,c"\r': ["a", '"b', 'c"'], "a,": ["a", ""]},
        ),
        ("string", text.strip_newlines, {"{\r\n  }\n": "{\r  }"}),
        (
            "string",
            text.file_suffix,
            {"a.b/c": "", "a/b.json.TMP": "TMP", ".done": "done"},
        ),
        (
            "long",
            lambda n: floor_div(n, 10),
            {-1: -1, -10: -1, 2**62 + 5: (2**62 + 5) // 10},
        ),
    ],
)
def test_expression(spark, types, expression, cases):
    assert evaluate(spark, types, expression, *cases) == list(cases.values())


def test_digests_match_only_for_equal_documents(spark):
    coord_lists = [
        [],
        [None],
        [[]],
        [[None]],
        [[1.0, 2.0]],
        [[1.0], [2.0]],
        [[-0.05]],
        [[0.05]],
    ]
    distinct_docs = [
        (2, "t", []),
        (1, "-0.0", []),
        (1, "0.0", []),
        *[(1, "t", coords) for coords in coord_lists],
    ]
    equal_docs = [(1, "t", [[0.0]]), (1, "t", [[-0.0]])]
    types = "long string array<array<double>>"
    digests = evaluate(spark, types, document_digest, *distinct_docs, *equal_docs)
    assert digests[-1] == digests[-2]
    assert len(set(map(bytes, digests))) == len(distinct_docs) + 1


def _is_valid_json(candidate: str) -> bool:
    try:
        json.loads(candidate, parse_constant=int)
    except ValueError:
        return False
    return True


# Tokens for generating random, mostly malformed JSON.
JSON_TOKENS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"a"',
    "'a'",
    "1",
    "01",
    "NaN",
    "null",
    " ",
    '"',
    '"\t"',
]
JSON_DOCUMENT = '{"a": [1]}'


@settings(max_examples=5)
@given(
    st.lists(
        st.lists(st.sampled_from([*JSON_TOKENS, JSON_DOCUMENT]), max_size=5),
        min_size=100,
    )
)
def test_is_json_matches_python_json_parser(spark, token_lists):
    candidates = ["".join(tokens) for tokens in token_lists]
    assert evaluate(spark, "string", is_json, *candidates) == list(
        map(_is_valid_json, candidates)
    )


def test_parse_member_requires_exactly_one_json_object(spark):
    cases = {
        JSON_DOCUMENT: [1.0],
        '{"seal": [], "unparsed": 1, "pair": 2, "a": []}': [],
        '{"a": ["one"]}': None,
        '{"A": [1]}': None,
        f"[{JSON_DOCUMENT}]": None,
        JSON_DOCUMENT + ',{"seal":"0"}]}': None,
        '{"b": [1,], "a": [1]}': None,
        **{
            JSON_DOCUMENT + suffix: None
            for suffix in [*JSON_TOKENS, JSON_DOCUMENT, "]}"]
            if suffix != " "
        },
    }
    parsed = evaluate(
        spark, "string", lambda raw: parse_member(raw, "a", "array<double>"), *cases
    )
    assert parsed == list(cases.values())
