"""Strictly typed JSON parsing: 5 is not coerced to a string, nor "5" to an integer.

This module works around two Spark behaviours:

* Spark ignores trailing content after the first JSON value. The input is therefore wrapped in a
  ``values`` array and followed by its checksum, which is the second element only if the input was
  exactly one value.
* Spark decodes variant strings with the JVM's default charset, which is often ASCII on Java 17.
  Variants are therefore used only for types, numbers and ASCII text.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    equal_null,
    expr,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tagloom.functions.columns import cache_column, bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}

# Spark type passed to the streaming parser for each field kind.
_STREAMED_TYPES = {"integer": "bigint", "text": "string", "digits": "variant"}

# A JSON number as serialized by the streaming parser, which quotes values that overflow a double.
_SERIALIZED_NUMBER_PATTERN = (
    r'^(?:"-?Infinity"|-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)\z'
)

# Maps Spark type name prefixes to JSON types. Any other prefix is a number.
_JSON_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "AR": "array",
    "OB": "object",
}


class JsonField(NamedTuple):
    """A dotted ``path`` into a JSON object and the expected ``kind`` of its value.

    Like ``text``, ``digits`` accepts any string, but it is faster when most values look numeric.
    """

    path: str
    kind: Literal["integer", "text", "digits"]


def with_json_fields(
    df: DataFrame, json_col: str, members: Mapping[str, JsonField]
) -> DataFrame:
    """Extract the fields in ``members`` from the JSON object in ``json_col`` as new columns.

    Also adds ``is_json`` and ``is_object``. Extracted values are valid only when ``is_object`` is
    true. Missing fields and type mismatches yield null. The streaming parser skips all other
    fields, which is cheaper than building the document. A full parse is used as a fallback only
    when that parser fails or returns an ambiguous value.
    """
    struct_ddl = _build_struct_ddl(
        [*members.values(), JsonField("_checksum", "integer")]
    )
    schema = f"values array<{struct_ddl}>, irregular string"
    parsed = from_json(_wrap_in_envelope(col(json_col)), schema, _STRICT_JSON_OPTIONS)
    field_sql = {name: _streamed_value_sql(field) for name, field in members.items()}
    fallback_checks = [
        "_read.irregular IS NOT NULL",
        "get(_read.values, 0) IS NULL",
        f"get(_read.values, 1)._checksum IS DISTINCT FROM xxhash64({json_col})",
        *[
            _is_ambiguous_sql(field_sql[name], field.kind)
            for name, field in members.items()
        ],
    ]
    fallback = when(
        expr(" OR ".join(fallback_checks)),
        _parse_full_document(json_col, *members.items()),
    )
    output_exprs = [
        "coalesce(_full.is_json, true) AS is_json",
        "coalesce(_full.is_json AND _full.is_object, true) AS is_object",
        *[
            f"if(_full IS NULL, {field_sql[name]}, _full.{name}) AS {name}"
            for name in members
        ],
    ]
    # Emit the columns through a generator to prevent predicate pushdown into the parsing step.
    return (
        df.withColumn("_read", parsed)
        .withColumn("_full", fallback)
        .selectExpr(*df.columns, f"inline(array(struct({', '.join(output_exprs)})))")
    )


def parse_document(text: Column) -> Column:
    """Parse ``text`` into a variant for use with ``is_well_formed`` and ``get_value_at_path``."""
    return try_parse_json(_wrap_in_envelope(text))


def is_well_formed(document: Column, text: Column) -> Column:
    """Return whether ``text``, from which ``document`` was parsed, is exactly one JSON value."""
    checksum = try_variant_get(document, "$.values[1]._checksum", "bigint")
    return equal_null(checksum, xxhash64(text))


def get_value_at_path(document: Column, path: str, data_type: str) -> Column:
    """Return the value at a dotted ``path`` ('' for the root) as ``data_type``, or null."""
    return try_variant_get(document, f"$.values[0].{path}".rstrip("."), data_type)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` using ``fields_ddl``, or return null if it is not exactly one JSON object.

    Other keys are ignored, even if duplicated. A type mismatch in any field makes the result null.
    """
    schema = f"values array<struct<{fields_ddl}, _checksum bigint>>, irregular string"

    def unwrap_if_valid(parsed: Column) -> Column:
        checksum_matches = get(parsed["values"], 1)["_checksum"] == xxhash64(text)
        return when(
            isnull(parsed["irregular"]) & checksum_matches, get(parsed["values"], 0)
        )

    return bind_once(
        from_json(_wrap_in_envelope(text), schema, _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def quote_numbers(text: Column) -> Column:
    """Convert every JSON number to a string to avoid losing precision during parsing."""
    return regexp_replace(
        text, r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"'
    )


def is_string(value: Column) -> Column:
    """Return whether a variant is a JSON string, the only JSON type that casts to binary."""
    return isnotnull(value.try_cast("binary"))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = create_map(*[lit(text) for pair in _JSON_TYPES.items() for text in pair])
    type_prefix = coalesce(substring(schema_of_variant(value), 1, 2), lit("VO"))
    return coalesce(try_element_at(type_map, type_prefix), lit("number"))


def _streamed_value_sql(field: JsonField) -> str:
    value = f"get(_read.values, 0).{field.path}"
    # Strings are the only JSON values that can be cast to binary.
    return f"string(try_cast({value} AS binary))" if field.kind == "digits" else value


def _is_ambiguous_sql(value: str, kind: str) -> str:
    if kind == "integer":
        return "false"
    if kind == "digits":
        return f"octet_length({value}) > length({value})"
    # For string fields, the parser also returns non-string values as their JSON text.
    return (
        f"{value} IN ('true', 'false') OR startswith({value}, '[') OR startswith({value}, '{{')"
        f" OR ({value} < ':' AND {value} RLIKE r'{_SERIALIZED_NUMBER_PATTERN}')"
    )


@cache_column
def _parse_full_document(column: str, *members: tuple[str, JsonField]) -> Column:
    text = col(column)

    def extract_field(document: Column, field: JsonField) -> Column:
        value = get_value_at_path(document, field.path, "variant")
        if field.kind == "integer":
            return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))
        return when(is_string(value), get_json_object(text, f"$.{field.path}"))

    def build_struct(document: Column) -> Column:
        return struct(
            is_well_formed(document, text).alias("is_json"),
            isnotnull(get_value_at_path(document, "", "struct<>")).alias("is_object"),
            *[extract_field(document, field).alias(name) for name, field in members],
        )

    return bind_once(parse_document(text), build_struct)


def _wrap_in_envelope(text: Column) -> Column:
    checksum = xxhash64(text).cast("string")
    return concat(lit('{"values":['), text, lit(',{"_checksum":'), checksum, lit("}]}"))


def _build_struct_ddl(members: Iterable[JsonField]) -> str:
    types, nested = {}, defaultdict(list)
    for path, kind in members:
        name, _, subpath = path.partition(".")
        if subpath:
            nested[name].append(JsonField(subpath, kind))
        else:
            types[name] = _STREAMED_TYPES[kind]
    types |= {name: _build_struct_ddl(subfields) for name, subfields in nested.items()}
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in types.items()
    )
    return f"struct<{fields_ddl}>"
