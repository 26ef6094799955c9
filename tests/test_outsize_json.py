"""Tests for response bodies at the limits of the JSON parser. All bodies are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmart.functions.outsize_json import build_placeholders
from seriesmart.operators.responses import parse_elements, with_element_count
from seriesmart.schemas import RESPONSES
from tests.support import collect_column, collect_rows, table

VALID_ELEMENT = '{"data":"01/02/2025","valor":"1,5"}'
LONG, DEEP = "7" * 1001, "[" * 1001 + "]" * 1001

# Raw JSON value -> expected value_raw string.
EXPECTED_VALUES = {
    "1e400": "1" + "0" * 400,
    "-25E-401": "-0." + "0" * 399 + "25",
    "123456789012345678901234567890123456789012": "123456789012345678901234567890123456789012",
    "1.234567890123456789010e2": "123.456789012345678901",
    LONG: LONG,
    "1e999999999": "1e999999999",
    '[1e400, "a b"]': '[1e400,"a b"]',
    DEEP: DEEP,
}

# Invalid array element -> expected rejection reason.
EXPECTED_REJECT_REASONS = {
    LONG: "not_object",
    DEEP: "not_object",
    f'{{"valor": {LONG}, "data": null}}': "no_date",
    f'{{"data": "01/02/2025", "x": {DEEP}}}': "no_value",
    f'{{"data": {LONG}, "valor": 1}}': "bad_date",
}


def make_responses_df(spark, bodies):
    rows = ((response_id, 200, body) for response_id, body in enumerate(bodies))
    return table(spark, RESPONSES, "response_id http_status body", *rows)


def exactly(text: str):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal, parse_constant=int)


def test_oversized_values_parse_losslessly_without_dropping_other_elements(spark):
    elements = [
        f'{{"data": "2\\/2\\/2025", "valor" : {value}}}' for value in EXPECTED_VALUES
    ]
    responses_df = make_responses_df(
        spark, (f"[{VALID_ELEMENT}, {element},{VALID_ELEMENT}]" for element in elements)
    )
    rows = collect_rows(
        parse_elements(responses_df), "response_id element_pos value_raw payload_json"
    )
    assert [row[2] for row in rows] == [
        t for text in EXPECTED_VALUES.values() for t in ("1,5", text, "1,5")
    ]
    expected_payloads = [
        text for element in elements for text in (VALID_ELEMENT, element, VALID_ELEMENT)
    ]
    assert [exactly(row[3]) for row in rows] == list(map(exactly, expected_payloads))
    assert set(
        collect_column(with_element_count(responses_df), "element_count", "response_id")
    ) == {3}


def test_oversized_rejects_preserve_reason_and_original_json(spark):
    bodies = [f"[{element}, {VALID_ELEMENT}]" for element in EXPECTED_REJECT_REASONS]
    malformed = [
        f'[{VALID_ELEMENT}],"end of document"',
        f"[{LONG},]",
        f"[{DEEP}",
        f"[{DEEP}]]",
        "[NaN]",
    ]
    elements_df = parse_elements(make_responses_df(spark, bodies + malformed))
    rejects = collect_rows(
        elements_df.dropna(subset="reason"), "response_id original_json reason"
    )
    assert [row[1:] for row in rejects] == [
        *EXPECTED_REJECT_REASONS.items(),
        *((b, "bad_body") for b in malformed),
    ]
    assert elements_df.filter("reason IS NULL").count() == len(EXPECTED_REJECT_REASONS)


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*'[]{},:"\\ 1', '"k"', '"k":', "[]", "{}", "1,"]), max_size=8
    )
)
def test_fallback_parser_matches_stdlib_json(tokens):
    text = f"[{''.join(tokens)}]"
    if (elements := build_placeholders(text, "exact")) is None:
        with pytest.raises(ValueError):
            json.loads(text)
    else:
        assert [
            json.loads(json.loads(e)["exact"]["element"]) for e in elements
        ] == json.loads(text)
