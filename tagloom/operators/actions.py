"""Parse raw log lines into typed actions. A valid line contains exactly one JSON object."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, expr

from tagloom.functions.json_values import JsonField, with_json_fields
from tagloom.functions.numbers import integer_divide
from tagloom.functions.text import fingerprint
from tagloom.functions.urls import extract_page
from tagloom.settings import SECONDS_PER_DAY

# The values of action_type.
PAGE_VIEW = 1
PRODUCT_VIEW = 2
CART_ADDITION = 3
ORDER = 4
OPT_OUT = 9

# Maps each column name to its JSON path and type in a tracker log line.
TRACKER_FIELDS = {
    "version": JsonField("version", "text"),
    "action_type": JsonField("type", "integer"),
    "uid": JsonField("uid", "text"),
    "is_new": JsonField("isNew", "integer"),
    "sid": JsonField("sid", "text"),
    "session_id": JsonField("sessionid", "digits"),
    "server_time": JsonField("serverTime", "integer"),
    "url": JsonField("url", "text"),
    "user_agent": JsonField("userAgent", "text"),
    "ip": JsonField("ip", "text"),
    "tid": JsonField("others.tid", "digits"),
    "ms": JsonField("others.ms", "digits"),
    "ref": JsonField("others.ref", "text"),
    "title": JsonField("others.title", "text"),
    "bfs": JsonField("others.bfs", "text"),
}

# Maps each derived column to its source tracker field.
_DERIVED_COLUMN_SOURCES = {
    "page": "url",
    "event_time": "server_time",
    "event_day": "server_time",
}

# Valid epoch seconds have ten digits; other values indicate milliseconds or a faulty clock.
_FIRST_SECOND, _LAST_SECOND = 10**9, 10**10 - 1

_REJECT_REASON_EXPR = """CASE WHEN line = '' THEN 'empty'
    WHEN NOT is_json THEN 'malformed_json'
    WHEN NOT is_object THEN 'not_an_object' END AS reason"""


def parse_log(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the requested ``columns`` from every line; see ``select_accepted`` and ``select_rejected``.

    In addition to the tracker fields, ``columns`` may include ``page``, ``event_time``
    (``server_time`` if in range), ``event_day`` (its UTC date) and ``fingerprint`` (of the raw line).
    Invalid strings become '' and invalid integers become null. Rejected lines have a ``reason``
    and retain the raw ``line``; their action columns are undefined.
    """
    passthrough_columns = [name for name in lines.columns if name != "line"]
    source_columns = {_DERIVED_COLUMN_SOURCES.get(name, name) for name in columns}
    fields = {
        name: field for name, field in TRACKER_FIELDS.items() if name in source_columns
    }
    parsed = with_json_fields(lines, "line", fields).select(
        *passthrough_columns,
        *[
            name if field.kind == "integer" else expr(f"coalesce({name}, '') AS {name}")
            for name, field in fields.items()
        ],
        fingerprint("line").alias("fingerprint"),
        expr(_REJECT_REASON_EXPR),
        expr("if(is_object, NULL, line) AS line"),
    )
    return select_columns(
        parsed, [*dict.fromkeys([*passthrough_columns, *columns]), "reason", "line"]
    )


def select_columns(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from parsed actions, computing derived columns from the tracker fields."""
    return parsed.select(
        *[
            (
                _derived_column(name).alias(name)
                if name in _DERIVED_COLUMN_SOURCES
                else name
            )
            for name in columns
        ]
    )


def select_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid actions."""
    return parsed.filter("reason IS NULL").drop("reason", "line")


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Return the non-empty rejected lines with their raw text and rejection reason."""
    return parsed.filter("reason <> 'empty'").select(
        "line_no", "day_id", "reason", "line"
    )


def parse_actions(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``lines`` and return the requested ``columns`` of every valid action."""
    return select_accepted(parse_log(lines, columns)).select(*columns)


def filter_timeline_actions(actions: DataFrame) -> DataFrame:
    """Keep actions that have the user, site and event time required for a timeline."""
    return actions.filter("uid <> '' AND sid <> '' AND event_time IS NOT NULL")


def _derived_column(name: str) -> Column:
    if name == "page":
        return extract_page("url")
    event_time = expr(
        f"if(server_time BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}, server_time, NULL)"
    )
    if name == "event_time":
        return event_time
    return date_from_unix_date(integer_divide(event_time, SECONDS_PER_DAY).cast("int"))
