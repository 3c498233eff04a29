"""Tests for column expressions against hand-computed values and Python's standard library."""

import zlib

import pytest
from pyspark.sql.functions import col, length, lit, parse_json

from tagloom.functions import json_values, numbers, text, urls, wire
from tagloom.functions.json_values import JsonField
from tests.builders import setex


@pytest.fixture
def check(spark):
    def assert_column_values(column_fn, expected: dict, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", column_fn(col("value"))).collect()) == expected

    return assert_column_values


def test_truncate_decimal_accepts_only_decimal_numbers(check):
    valid = {"2.7": 2, "-2.7": -2, "+3": 3, ".5": 0, "5.": 5, "1e3": 1000, "25E-1": 2}
    extreme = {
        "0.99999999999999999999": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "1e13": None,
    }
    nines = "9" * 60
    extreme |= {
        f"0.{nines}": 0,
        f"-2.{nines}": -2,
        f"{nines}e-59": 9,
        f"-.{'0' * 50}19e52": -19,
    }
    invalid = dict.fromkeys(
        ["", "x", "NaN", "Infinity", "1d", "0x10", " 1", "1\n", "1_0", None]
    )
    check(numbers.truncate_decimal, valid | extreme | invalid)


def test_parse_tag_id(check):
    valid = {"7": 7, "007": 7, " +62 ": 62, "2147483647": 2147483647, "0" * 30 + "1": 1}
    invalid = [
        "",
        "0",
        "-3",
        "2147483648",
        "1.0",
        "1e1",
        "\t4",
        "4\n",
        "+ 4",
        "٣",
        None,
    ]
    check(numbers.parse_tag_id, valid | dict.fromkeys(invalid))


def test_base62_round_trip(check):
    codes = {
        1: "1",
        10: "a",
        36: "A",
        61: "Z",
        62: "10",
        3844: "100",
        2147483647: "2lkCB1",
    }
    check(numbers.to_base62, codes, "int")
    invalid = dict.fromkeys(["", "-1", "é", "2lkCB2", "1000000"])
    check(
        numbers.from_base62, {code: number for number, code in codes.items()} | invalid
    )


def test_command_lengths_count_bytes_not_characters(check):
    def build_set_command(key):
        return wire.set_command(key, lit(3888000), lit("标签"))

    check(
        build_set_command,
        {key: setex(key, 3888000, "标签") for key in ["k", "", "é🙂"]},
    )
    check(wire.delete_command, {"é": "*2\r\n$3\r\ndel\r\n$2\r\né\r"})


def test_shard_assignment_uses_crc32_of_utf8_bytes(check):
    shards = {
        key: zlib.crc32(key.encode()) % 16 for key in ["", "ann", "é🙂", "0" * 32]
    }
    check(lambda key: wire.shard_of(key, 16), shards)


def test_text_helpers_treat_control_characters_as_whitespace_and_lowercase_only_ascii(
    check,
):
    check(text.trim_whitespace, {"\x00 a\tb \x1f": "a\tb", "\xa0a": "\xa0a", " \t": ""})
    check(text.words, {" Red\x01SHOES  É ": ["red", "shoes", "É"], "": []})


def test_unsafe_folder_names_are_hashed(check):
    lengths = {"shop.one": 8, "": 65, "..": 65, "a/b": 65, "Shop": 65, "s" * 300: 65}
    check(lambda name: length(text.to_safe_folder_name(name)), lengths)


def test_extracts_page_and_host_from_url(check):
    check(urls.extract_page, {"a?b#c": "a", "a#b?c": "a", "a": "a", "?": ""})
    check(
        urls.extract_host,
        {"HTTP://É.Example:80/x": "É.example:80", "a://b?c://d": "b", "b/c": ""},
    )


def test_search_phrases_require_valid_url_encoded_utf8(check):
    valid = {
        "?q=a+b%20c": "a b c",
        "?x&q=%e9%9E%8b&q=2": "鞋",
        "?q=%2520": "%20",
        "?q=鞋?#x": "鞋?",
    }
    missing = {"?aq=1&Q=2": "", "#?q=1": "", "q=1": ""}
    malformed = dict.fromkeys(
        ["?q=%", "?q=%+1", "?q=%FF", "?q=%C0%AF", "?q=%ED%A0%80", "?q=%E9%9E"]
    )
    check(
        urls.extract_search_phrase,
        valid | missing | malformed | {"?q=" + "%41" * 20_000: "A" * 20_000},
    )


# Deliberately corrupted JSON, made up for these tests.
MALFORMED_JSON = [
    "",
    '{"a":1} x',
    "{}{}",
    "{},{}",
    "{},1]",
    "{}]",
    '{},{"_checksum":1}]}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":{"b":"\\x,"c":"d"}}',
    '{"a":{"b":"\t,"c":"d"}}',
    '{"skipped":"\\x"}',
    '{"skipped":"\t"}',
    '{"skipped":[1 2]}',
]


def parse_json_members(spark, texts, **fields):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return json_values.with_json_fields(df, "text", fields)


def test_json_must_be_exactly_one_well_formed_value(spark, check):
    objects = [" {} ", '{"a":5}', '{"_checksum":[]}']
    other_values = ["[1]", "null", '""', "7"]
    expected = dict.fromkeys(objects + other_values, True) | dict.fromkeys(
        MALFORMED_JSON, False
    )
    check(
        lambda line: json_values.is_well_formed(json_values.parse_document(line), line),
        expected,
    )
    parsed_df = parse_json_members(spark, expected, b=JsonField("a.b", "text"))
    assert dict(parsed_df.select("text", "is_json").collect()) == expected
    assert {row.text for row in parsed_df.filter("is_object").collect()} == set(objects)


JSON_STRINGS = {
    '"5"': "5",
    '""': "",
    '"null"': "null",
    '"[]"': "[]",
    '"é\\u978b🙂"': "é鞋🙂",
}


@pytest.mark.parametrize(
    ("kind", "accepted"),
    [("text", JSON_STRINGS), ("digits", JSON_STRINGS), ("integer", {"5": 5, "-0": 0})],
)
def test_json_field_types_are_not_coerced(spark, kind, accepted):
    numeric = ["5", "-0", "5.0", "5e0", "-1e999", "1e-9", str(2**63)]
    values = [*JSON_STRINGS, *numeric, "true", "false", "null", '["5"]', '{"b":5}']
    # A non-object "c" field triggers a fallback to the full parser, which must give the same result.
    expected = {
        f'{{"c":{c_value},"A":{{"b":0}},"\\u0061":{{"b":{value}}}}}': accepted.get(
            value
        )
        for value in values
        for c_value in ("{}", "null", '""', "[{}]", "1")
    }
    parsed_df = parse_json_members(
        spark, expected, b=JsonField("a.b", kind), d=JsonField("c.d", "text")
    )
    assert dict(parsed_df.select("text", "b").collect()) == expected


def test_json_types(check):
    numeric = dict.fromkeys(["1", "1.5", "1e999", str(10**40)], "number")
    nested = dict.fromkeys(["[]", '[1,"a",{"b":[1.5]},{"b":{}}]'], "array") | {
        "{}": "object"
    }
    expected = numeric | nested | {'"1"': "string", "true": "boolean", "null": "null"}
    check(lambda line: json_values.json_type(parse_json(line)), expected)
