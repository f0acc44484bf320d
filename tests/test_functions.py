"""Unit tests for column functions. The malformed IDs and JSON strings are synthetic test data."""

from __future__ import annotations

import json
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, struct

from covisit.functions.ids import (
    unpack_item_key,
    house_number,
    is_whole_number,
    item_key,
)
from covisit.functions.store_format import parse_stored_entries, top_project
from covisit.functions.vectors import unit_vector, vector_length
from covisit.functions.words import split_words
from covisit.sources.log_folders import parse_lines
from tests.brute_force import tokenize_line
from tests.sample_site import INVALID_NUMBERS
from tests.support import create_df


def apply_column_function(spark, column_fn, texts) -> dict:
    return dict(
        create_df(spark, "text string", zip(texts))
        .select("text", column_fn(col("text")))
        .collect()
    )


def test_is_whole_number_requires_ascii_digits_within_int_range(spark):
    expected = dict.fromkeys([*INVALID_NUMBERS, None], False) | dict.fromkeys(
        ["0", "007", "0" * 40 + "2147483647"], True
    )
    assert apply_column_function(spark, is_whole_number, expected) == expected


def test_house_number_is_parsed_from_eighth_character(spark):
    expected = {
        "200007000088": "88",
        "2000070+012": "12",
        "2000070-0": "0",
        "2000070-5": "-5",
    }
    expected |= dict.fromkeys(
        ["", "2000070", "2000070 1", "20000701.5", "2000070+-1", f"2000070{2**63}"]
    )
    assert apply_column_function(spark, house_number, expected) == expected


def test_item_key_preserves_sort_order_and_round_trips(spark):
    items = sorted(product([0, 1, 2**31 - 1], repeat=2))
    keys_df = create_df(spark, "city int, project int", reversed(items)).select(
        item_key()
    )
    assert keys_df.orderBy("item").select(*unpack_item_key()).collect() == items


def test_split_words_matches_reference_tokenizer_on_short_lines(spark):
    lines = [
        "".join(characters)
        for n in range(6)
        for characters in product("a \t", repeat=n)
    ]
    assert apply_column_function(spark, split_words, lines) == {
        line: tokenize_line(line) or None for line in lines
    }
    assert [tokenize_line(line) for line in ("", "  ", " a", "a  b ")] == [
        [""],
        [],
        ["", "a"],
        ["a", "", "b"],
    ]


@pytest.mark.parametrize("scale", [1e-300, 1, 1e300])
def test_vector_norm_does_not_overflow_or_underflow(spark, scale):
    vectors_df = create_df(spark, "x array<double>", [([3 * scale, -4 * scale],)])
    norm, normalized = vectors_df.select(vector_length("x"), unit_vector("x")).first()
    assert (norm / scale, *normalized) == pytest.approx((5, 0.6, -0.8))


def test_parse_lines_extracts_last_top_level_value_as_string(spark):
    expected = {
        '{"userId":"a","userId":"b"}': "b",
        '{"userId":"a","userId":null}': None,
        '{"userId":" \\u00fc\\n"}': " ü\n",
        '{"userId":123456789012345678901234567890}': "123456789012345678901234567890",
        '{"userId":1.50}': "1.50",
        '{"userId":1e3}': "1e3",
        '{"userId":true}': "true",
        '{"userId":[1,"a"]}': '[1,"a"]',
        '{"userId":{"cityId":1.5}}': '{"cityId":1.5}',
        '{"userId": [1.50, 1e2, "],\\""] }': '[1.50, 1e2, "],\\""]',
        '{"user\\u0049d":1.50}': "1.50",
        '{"userId":2.0,"userId":1.50,"from":{"userId":3.0}}': "1.50",
        '{"userId":1.50,"userId":"\\u0031.5"}': "1.5",
        '{"userId":-0}': "-0",
        '{"userId":0,"cityId":-0}': "0",
        '{"userId":1e999}': "1e999",
        '{"userid":"a","from":{"userId":"b"}}': None,
        '{"note":"\\"cityId\\":1.5,","userId":"a"}': "a",
    }
    parsed_df = parse_lines(create_df(spark, "raw_line string", zip(expected))).filter(
        "is_record"
    )
    assert dict(parsed_df.select("raw_line", "user_id").collect()) == expected


def test_parse_lines_requires_single_complete_json_object(spark):
    lines = [
        "",
        "null",
        "[]",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
        "{'a':1}",
        '{"a":01}',
        '{"a":NaN}',
    ]
    lines += [
        '{"userId":"x","cityId":"4","projectId":"10000788"},{"userId":"covisit:end-of-text"}] junk'
    ]
    lines += ['{}],"values":[{}', '{}],"values":[{},{}']
    assert (
        parse_lines(create_df(spark, "raw_line string", zip(lines)))
        .filter("is_record")
        .collect()
        == []
    )


def test_stored_list_parsing_allows_duplicate_keys_but_rejects_malformed_lists(spark):
    entry = '{"item":{"cityid":7,"projectId":"9"},"value":1}'
    expected = {
        '[{"item":{"cityid":7,"projectId":"9"},"value":1,"value":2}]': (
            [(7, "9", 2.0)],
            "9",
        ),
        '[{"item":5,"item":{"cityid":"x","cityid":7,"projectId":"8","projectId":"9"}}]': (
            [(7, "9", None)],
            "9",
        ),
        '[{"item":{"cityid":7,"projectId":"9","projectId":9}}]': (
            [(7, None, None)],
            None,
        ),
        '[{"item":{"cityid":7,"projectId":"9"},"value":{"a":1,"a":2}}]': (
            [(7, "9", None)],
            "9",
        ),
        f'[{entry}],["covisit:end-of-text"]] junk': (None, None),
        f"[{entry},7]": (None, "9"),
        json.dumps([entry]): (None, None),
    }
    actual = apply_column_function(
        spark,
        lambda text: struct(parse_stored_entries(text), top_project(text)),
        expected,
    )
    assert {text: tuple(row) for text, row in actual.items()} == expected


def generate_corrupted_texts(text: str, n: int) -> set[str]:
    rng = Random(0)
    positions = (rng.randrange(len(text)) for _ in range(n))
    return {
        text[:pos]
        + rng.choice(["", *'{}[]",:\\x0.- '])
        + text[pos + rng.randrange(3) :]
        for pos in positions
    }


def is_json(text: str, expected_type: type) -> bool:
    try:
        return isinstance(json.loads(text), expected_type)
    except ValueError:
        return False


def test_fuzzed_input_is_accepted_only_if_valid_json(spark):
    lines = generate_corrupted_texts(
        '{"userId":"a b","cityId":[7,{"x":true}],"time":1.5,"projectId":{"y":"z"}}',
        5000,
    )
    actual = dict(
        parse_lines(create_df(spark, "raw_line string", zip(lines)))
        .select("raw_line", "is_record")
        .collect()
    )
    assert actual == {line: is_json(line, dict) for line in lines}

    values = generate_corrupted_texts(
        '[{"item":{"cityid":7,"projectId":"9"},"value":0.5},{"item":{"cityid":7,"projectId":"8"}}]',
        5000,
    )
    for value, entries in apply_column_function(
        spark, parse_stored_entries, values
    ).items():
        assert (
            is_json(value, list)
            or entries is None
            or any(None in entry[:2] for entry in entries)
        ), value
