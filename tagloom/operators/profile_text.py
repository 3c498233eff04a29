"""Parse, validate and serialize the profile text format.

A profile line is ``uid``, an id list and JSON such as ``{"tax":[{"w":2,"id":"7","advs":["a"]}]}``.
Each element of ``tax`` is an entry: a rule or group id, its weight, and the advertiser sites on
which the user matched it. Profiles have three representations:

* lines: a single ``line`` column;
* fields: the line split into the string columns ``uid``, ``ids`` and ``tax``;
* typed: ``uid``, ``ids`` as an array, and ``entries`` as an array of ``(w, id, advs)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
    zip_with,
)

from tagloom.functions import json_values
from tagloom.functions.columns import cache_column, evaluate_once, bind_once
from tagloom.functions.numbers import truncate_decimal

# Delimiters between the fields of a line, the items of a tag list, and ids or the parts of an item.
FIELD_SEPARATOR = "\x01"
ITEM_SEPARATOR = "\x02"
PART_SEPARATOR = "\x03"

WEIGHT_LIMIT = 10**12

_TAX_SCHEMA = "tax array<struct<w: bigint, id: string, advs: array<string>>>"
_TAX_VARIANT_SCHEMA = "tax array<struct<id: variant, advs: variant>>"
_TAX_STRING_SCHEMA = "tax array<struct<w: string, id: string, advs: array<string>>>"


def _build_compact_tax_pattern(string_pattern: str, weight_digits: int) -> str:
    weight = f"(?:0|-?[1-9][0-9]{{0,{weight_digits - 1}}})"
    entry = rf'\{{"w":{weight},"id":{string_pattern},"advs":\[(?:{string_pattern}(?:,{string_pattern})*+)?\]\}}'
    return rf'^\{{"tax":\[(?:{entry}(?:,{entry})*+)?\]\}}\z'


# Match the canonical JSON this library writes. A match guarantees every type, so the typed JSON
# parser can be used, which is much faster than validating each value. The second pattern is for
# merge output, whose summed weights may be of any size.
_PLAIN_TAX_PATTERN = _build_compact_tax_pattern(r'"[^"\\\x00-\x1f]*+"', 12)
_SUMMED_TAX_PATTERN = _build_compact_tax_pattern(
    r'"(?:[^"\\\x00-\x1f]++|\\["\\bfnrt]|\\u\p{XDigit}{4})*+"', 19
)


def extract_line_uid() -> Column:
    """Extract the uid (the text before the first separator) without validating the line."""
    return substring_index("line", FIELD_SEPARATOR, 1)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``uid``, ``ids`` and ``tax`` to lines. Missing fields are null; extras are ignored."""
    fields = split("line", FIELD_SEPARATOR, 4)
    names = ("uid", "ids", "tax")
    return lines.withColumns(
        {name: get(fields, index) for index, name in enumerate(names)}
    )


def uid_expr() -> Column:
    """Return the expression that ``split_fields`` uses for ``uid``.

    If lines are partitioned by this exact expression, Spark treats the resulting fields as
    partitioned by ``uid``.
    """
    return get(split("line", FIELD_SEPARATOR, 4), 0)


def parse_fields(fields: DataFrame) -> DataFrame:
    """Parse fields into typed profiles, with null ``entries`` for invalid ones.

    ``tax`` is retained for ``fault``. ``WEIGHT_LIMIT`` does not apply to rows where the optional
    ``is_summed`` column is true.
    """
    entries = when(_can_skip_validation(fields), _parse_entries()).otherwise(
        _parse_validated_entries()
    )
    parsed = fields.withColumns({"ids": split_ids(), "entries": entries})
    return parsed.withColumn("entries", evaluate_once(col("entries")))


def parse_lines(lines: DataFrame) -> DataFrame:
    return parse_fields(split_fields(lines))


def filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter("entries IS NOT NULL").drop("line", "tax")


def parse_valid_profiles(lines: DataFrame) -> DataFrame:
    """Parse the valid lines into typed profiles. Weights are truncated toward zero."""
    return filter_valid(parse_lines(lines))


def get_valid_fields(lines: DataFrame) -> DataFrame:
    """Return the fields of valid lines, for callers that do not need parsed entries."""
    return split_fields(lines).filter(_is_valid(lines)).drop("line")


def held_ids(lines: DataFrame) -> DataFrame:
    """Explode valid lines to one row per entry, extracting only ``uid`` and ``rule_id``."""
    canonical_ids = regexp_extract_all("tax", lit('"id":"([^"]*+)'))
    entry_ids = when(_is_canonical_tax(), canonical_ids).otherwise(
        _parse_validated_entries()["id"]
    )
    exploded = split_fields(lines).withColumn("rule_id", explode(entry_ids))
    return exploded.drop("line", "ids", "tax")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    return filter_invalid(split_fields(lines))


def filter_invalid(fields: DataFrame) -> DataFrame:
    """Return the invalid lines, replacing their split fields with a rejection ``reason``.

    Canonical lines pass validation without parsing, so rescanning the input is cheaper than
    persisting all of it in parsed form.
    """
    rejected = fields.filter(~_is_valid(fields)).withColumn("reason", fault())
    return rejected.drop("uid", "ids", "tax", "is_summed")


def fault() -> Column:
    """Return the rejection reason for an invalid profile's ``tax`` field.

    The reasons are ``few_fields``, ``bad_json`` (not an object with a ``tax`` array) and
    ``bad_entry``: the id is not a string or integer, advs is not an array of strings, or the
    weight is not a decimal number below 10^12.
    """
    return (
        when(isnull("tax"), "few_fields")
        .when(isnull(_parse_tax("tax array<string>")), "bad_json")
        .otherwise("bad_entry")
    )


def split_ids() -> Column:
    """Split the ``ids`` field into an array of non-empty ids."""
    return array_remove(split("ids", PART_SEPARATOR), "")


def to_fields(profiles: DataFrame) -> DataFrame:
    """Serialize typed profiles to text fields, preserving other columns."""
    return profiles.withColumns(
        {
            "ids": array_join("ids", PART_SEPARATOR),
            "entries": to_json(struct(col("entries").alias("tax"))),
        }
    ).withColumnRenamed("entries", "tax")


def from_fields(fields: DataFrame) -> DataFrame:
    """Deserialize the output of ``to_fields`` into typed profiles, without validation."""
    ids = sort_array(array_distinct(split_ids()))
    return fields.withColumns({"ids": ids, "entries": _parse_entries()}).drop("tax")


def to_lines(fields: DataFrame) -> DataFrame:
    """Serialize fields to lines, preserving other columns and dropping ``is_line_unsafe`` rows."""
    line = concat_ws(FIELD_SEPARATOR, "uid", "ids", "tax")
    return (
        fields.filter(~is_line_unsafe())
        .withColumn("line", line)
        .drop("uid", "ids", "tax")
    )


def is_line_unsafe() -> Column:
    """Check whether a profile is unsafe to write as a line and must be stored separately.

    A uid comes from a visitor's cookie. With a separator or line break it could forge another
    user's line, and a leading U+FEFF would be read as the file's byte order mark.
    """
    return concat("uid", "ids").rlike(rf"[{FIELD_SEPARATOR}\r\n]|^\x{{FEFF}}")


def _is_canonical_tax() -> Column:
    return rlike("tax", lit(_PLAIN_TAX_PATTERN))


def _can_skip_validation(fields: DataFrame) -> Column:
    if "is_summed" not in fields.columns:
        return _is_canonical_tax()
    return _is_canonical_tax() | col("is_summed") & rlike(
        "tax", lit(_SUMMED_TAX_PATTERN)
    )


def _is_valid(fields: DataFrame) -> Column:
    return when(_can_skip_validation(fields), True).otherwise(
        isnotnull(_parse_validated_entries())
    )


def _parse_entries() -> Column:
    return from_json("tax", _TAX_SCHEMA)["tax"]


@cache_column
def _parse_validated_entries() -> Column:
    texts = from_json(json_values.quote_numbers(col("tax")), _TAX_STRING_SCHEMA)["tax"]
    return bind_once(
        zip_with(_parse_tax(_TAX_VARIANT_SCHEMA), texts, _parse_validated_entry),
        lambda entries: when(forall(entries, isnotnull), entries),
    )


@cache_column
def _parse_tax(schema: str) -> Column:
    return json_values.parse_object(col("tax"), schema)["tax"]


def _parse_validated_entry(types: Column, texts: Column) -> Column:
    """Build an entry from raw ``texts`` and separately parsed JSON ``types``, or null if invalid."""
    is_integer = texts["id"].rlike(r"^-?[0-9]++\z")
    integer_id = when(is_integer, regexp_replace(texts["id"], "-0", "0"))
    rule_id = when(json_values.is_string(types["id"]), texts["id"]).otherwise(
        integer_id
    )
    advs_are_strings = forall(types["advs"].try_cast("array<binary>"), isnotnull)
    return bind_once(
        truncate_decimal(texts["w"]),
        lambda weight: when(
            (F.abs(weight) < WEIGHT_LIMIT) & isnotnull(rule_id) & advs_are_strings,
            struct(weight.alias("w"), rule_id.alias("id"), texts["advs"].alias("advs")),
        ),
    )
