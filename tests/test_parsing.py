"""Fuzz log and profile parsing against Python's JSON parser on thousands of corrupted lines.

All lines are synthetic and are deliberately corrupted at random.
"""

import json
import random
import re
from decimal import Decimal

from tagloom.operators import profile_text
from tagloom.operators.actions import parse_actions
from tagloom.sources.lines import LINE_SCHEMA
from tests.builders import action, profile
from tests.comparison import collect_rows

JSON_FRAGMENTS = [
    *'{}[],:"\\ \t-.e015é',
    "null",
    "true",
    "\\n",
    "\\u00e9",
    "{}",
    "[]",
    '""',
    "",
]
DECIMAL_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def generate_corrupted_lines(originals: list[str], count: int = 8000) -> list[str]:
    rng, lines = random.Random(3), []
    for _ in range(count):
        line = rng.choice(originals)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(line) + 1)
            line = (
                line[:start]
                + rng.choice(JSON_FRAGMENTS)
                + line[start + rng.randrange(4) :]
            )
        lines.append(line)
    return lines


def create_lines_df(spark, lines: list[str]):
    return spark.createDataFrame(
        [(n, None, line) for n, line in enumerate(lines)], LINE_SCHEMA
    )


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return only(dict, value)


def only(expected_type: type, value, default=None):
    return value if type(value) is expected_type else default


def parse_entry(element) -> tuple | None:
    weight, rule_id, advs = (
        only(dict, element, {}).get(key) for key in ("w", "id", "advs")
    )
    is_valid = (
        DECIMAL_NUMBER.fullmatch(str(weight))
        and abs(float(weight)) < 10**12
        and type(rule_id) in (str, int)
        and type(advs) is list
        and all(type(adv) is str for adv in advs)
    )
    return (int(Decimal(weight)), str(rule_id), advs) if is_valid else None


def parse_line_entries(line: str) -> list[tuple] | None:
    fields = line.split("\x01")
    document = parse_json_object(fields[2]) if len(fields) > 2 else None
    elements = only(list, (document or {}).get("tax"), [None])
    entries = [parse_entry(element) for element in elements]
    return None if None in entries else entries


def test_log_parsing_matches_python_json(spark):
    valid_line = action("ann", url="p/q", title='red "shoes"', ref="a\\b")
    lines = generate_corrupted_lines(
        [valid_line, '{"uid":"5","type":41,"others":{"title":"é"},"x":[1,{"y":2}]}']
    )
    expected = [
        (
            line_no,
            only(str, record.get("uid"), ""),
            only(int, record.get("type")),
            only(str, only(dict, record.get("others"), {}).get("title"), ""),
        )
        for line_no, record in enumerate(map(parse_json_object, lines))
        if record is not None
    ]
    parsed_df = parse_actions(
        create_lines_df(spark, lines), ["line_no", "uid", "action_type", "title"]
    )
    assert 500 < len(expected) < len(lines) - 500
    assert collect_rows(parsed_df) == expected


def test_profile_parsing_matches_python_json(spark):
    valid_line = profile("ann", (120, "7", ["a", "id"]), (-3, "é", []))
    lines = generate_corrupted_lines(
        [valid_line, profile("bob", ("2.5", 31, ["b"])), profile("cy")]
    )
    valid_entries = {
        n: entries
        for n, entries in enumerate(map(parse_line_entries, lines))
        if entries is not None
    }
    assert 500 < len(valid_entries) < len(lines) - 500

    lines_df = create_lines_df(spark, lines)
    parsed_rows = profile_text.parse_valid_profiles(lines_df).collect()
    assert {
        row.line_no: list(map(tuple, row.entries)) for row in parsed_rows
    } == valid_entries
    assert collect_rows(profile_text.get_valid_fields(lines_df), "line_no") == [
        (n,) for n in valid_entries
    ]
    expected_ids = sorted(
        (n, entry[1]) for n, entries in valid_entries.items() for entry in entries
    )
    assert (
        collect_rows(profile_text.held_ids(lines_df), "line_no", "rule_id")
        == expected_ids
    )
    invalid_lines = [
        (n, line) for n, line in enumerate(lines) if n not in valid_entries
    ]
    assert (
        collect_rows(profile_text.get_invalid_lines(lines_df), "line_no", "line")
        == invalid_lines
    )


def test_preserves_long_number_precision_and_allows_duplicate_unused_keys(spark):
    digits = "9" * 60
    entry = f'{{"w":2.{digits},"id":{digits},"advs":["1"],"x":1,"x":{{"y":1,"y":2}}}}'
    line = f'ann\x01\x01{{"x":1,"tax":[{entry}],"x":2}}'
    parsed_df = profile_text.parse_valid_profiles(create_lines_df(spark, [line]))
    assert parsed_df.first().entries == [(2, digits, ["1"])]
