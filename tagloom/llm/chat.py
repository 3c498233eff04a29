"""Format conversations and compute the loss mask, treating the chat template as a black box.

The template is a function from turns to text. It is called on successively longer prefixes of a
conversation, and the text each call appends is the span of the new turn. Rendering that turn with
two probe strings separates its content from the template's framing.
"""

from collections.abc import Callable, Collection, Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    explode,
    expr,
    sort_array,
    struct,
)

from tagloom.llm import chat_template
from tagloom.llm.batches import Rows, flat_map
from tagloom.llm.corpus import to_valid_unicode
from tagloom.operators.ranking import rank_within_groups

Turns = Sequence[tuple[str, str]]
Template = Callable[[Turns], str]

TURNS_PER_PART = 64
CONTEXT_TURNS = 4
REWRITES_HISTORY = "rewrites_history"
UNSTABLE_FRAMING = "unstable_framing"
NEEDS_FULL_HISTORY = "needs_full_history"

_PARTS_SCHEMA = (
    "conv_id long, part long, text string, turns array<struct<role string, start int, end int, "
    "text_start int, text_end int, loss boolean>>, fault string"
)


class TemplateSpanError(Exception):
    """Raised when turn spans cannot be inferred from the template's output."""


def format_chats(
    turns: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
    context_turns: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role``, ``text`` as training texts.

    Returns ``conv_id``, a zero-based ``part``, ``text``, ``turns`` and ``fault``. Each turn has its
    ``role``, code point offsets for the whole turn and for its content, and a ``loss`` flag marking
    whether that content counts toward the loss. A conversation is the concatenation of its parts,
    which hold up to ``part_turns`` turns each.

    By default each turn is rendered with its full history. One task then holds the whole
    conversation, and its runtime is quadratic in the number of turns. Setting ``context_turns``
    assumes that the template never rewrites earlier turns and looks back at most that many, which
    holds for the built-in template. Each part is then rendered independently, with that many turns
    of context; keep both numbers even for templates that alternate roles. A violation of this
    assumption is detected only if it occurs within one part and its context.

    A part with a ``fault`` has null ``turns``. The template either changed earlier output
    (``rewrites_history``), used content-dependent framing (``unstable_framing``), or needs more
    than ``context_turns`` for the next part (``needs_full_history``). In full-history mode, a
    conversation with a fault is returned as a single part containing the entire rendered text.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept.
    A null role or text is treated as empty. Rows with a null id form one conversation.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    if context_turns is None and template is chat_template.render:
        context_turns = min(CONTEXT_TURNS, part_turns)
    if context_turns is None:
        return _format_with_full_history(turns, template, loss_roles, part_turns)
    if not 0 < context_turns <= part_turns:
        raise ValueError("context_turns must be between 1 and part_turns")

    def render_part(
        conv_id: int | None, part: int, has_next_part: bool, rows: list[dict]
    ) -> Rows:
        messages = [(row["role"], row["text"]) for row in rows]
        n_context = context_turns if part else 0
        context_text = template(messages[:n_context]) if n_context else ""
        try:
            spans, fault = (
                _find_turn_spans(
                    template, messages, n_context, context_text, loss_roles
                ),
                None,
            )
            if has_next_part:
                _check_context(template, messages, context_turns)
        except TemplateSpanError as error:
            spans, fault = None, str(error)
        yield conv_id, part, template(messages).removeprefix(context_text), spans, fault

    return flat_map(
        _split_into_parts(turns, part_turns, context_turns), render_part, _PARTS_SCHEMA
    )


def _format_with_full_history(
    turns: DataFrame, template: Template, loss_roles: Collection[str], part_turns: int
) -> DataFrame:
    """Render each conversation with its full history, then split it into parts."""

    def render_conversation(conv_id: int | None, rows: list[dict]) -> Rows:
        messages = [(row["role"], row["text"]) for row in rows]
        text = template(messages)
        try:
            spans = _find_turn_spans(template, messages, 0, "", loss_roles)
        except TemplateSpanError as error:
            yield conv_id, 0, text, None, str(error)
            return
        for part, first_turn in enumerate(range(0, len(spans), part_turns)):
            part_spans = spans[first_turn : first_turn + part_turns]
            start, end = part_spans[0][1], part_spans[-1][2]
            relative_spans = [
                (role, *(pos - start for pos in bounds), loss)
                for role, *bounds, loss in part_spans
            ]
            yield conv_id, part, text[start:end], relative_spans, None

    conversations = (
        _number_turns(turns)
        .groupBy("conversation.id")
        .agg(sort_array(collect_list(struct("place", "role", "text"))))
    )
    return flat_map(conversations, render_conversation, _PARTS_SCHEMA)


def _number_turns(turns: DataFrame) -> DataFrame:
    # Wrap the id in a struct for null-safe equality.
    cleaned = turns.select(
        expr("struct(bigint(conv_id) AS id) AS conversation"),
        "turn",
        to_valid_unicode("role").alias("role"),
        to_valid_unicode().alias("text"),
    )
    return rank_within_groups(
        cleaned, ["conversation"], [asc_nulls_last("turn"), "role", "text"]
    )


def _split_into_parts(
    turns: DataFrame, part_turns: int, context_turns: int
) -> DataFrame:
    numbered = _number_turns(turns)
    first_part = f"(place - 1) div {part_turns}"
    last_dependent_turn = f"place + {context_turns}"
    target_parts = f"sequence({first_part}, (least({last_dependent_turn}, group_size) - 1) div {part_turns})"
    return (
        numbered.withColumn("part", explode(expr(target_parts)))
        .groupBy("conversation.id", "part")
        .agg(
            expr(f"max(group_size) > (part + 1) * {part_turns}"),
            sort_array(collect_list(struct("place", "role", "text"))),
        )
    )


def _find_turn_spans(
    template: Template,
    messages: Turns,
    n_context: int,
    context_text: str,
    loss_roles: Collection[str],
) -> list[tuple]:
    spans, previous = [], context_text
    for i in range(n_context, len(messages)):
        role, current = messages[i][0], template(messages[: i + 1])
        if not current.startswith(previous):
            raise TemplateSpanError(REWRITES_HISTORY)
        probe_a, probe_b = (
            template([*messages[:i], (role, probe)])[len(previous) :] for probe in "ab"
        )
        prefix = commonprefix([probe_a, probe_b])
        suffix = commonprefix(
            [probe_a[len(prefix) :][::-1], probe_b[len(prefix) :][::-1]]
        )[::-1]
        turn_text = current[len(previous) :]
        if not (
            turn_text.startswith(prefix) and turn_text[len(prefix) :].endswith(suffix)
        ):
            raise TemplateSpanError(UNSTABLE_FRAMING)
        start = len(previous) - len(context_text)
        end = len(current) - len(context_text)
        text_span = start + len(prefix), end - len(suffix)
        spans.append((role, start, end, *text_span, role in loss_roles))
        previous = current
    return spans


def _check_context(template: Template, messages: Turns, context_turns: int) -> None:
    """Check that an extra turn renders the same after the context alone as after the whole part."""
    probe_turn = messages[-context_turns]
    renderings = {
        template([*history, probe_turn]).removeprefix(template(history))
        for history in (messages, messages[-context_turns:])
    }
    if len(renderings) > 1:
        raise TemplateSpanError(NEEDS_FULL_HISTORY)
