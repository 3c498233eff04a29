"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

A notice is a sentence or a line, a header is a paragraph and a licence file is a whole text, so all
four kinds of *passage* are compared with the templates. Licence text that makes up only a small
part of a sentence does not match. Passages and templates are first normalised by lowercasing,
stripping punctuation and comment markers, and standardising the spelling of "license".

For bigram sets A and B, the coefficient is ``2 |A & B| / (|A| + |B|)``. To reach a threshold t, the
overlap, and therefore the size of each set, must be at least ``t / (2 - t)`` times the size of the
other set. This bound prunes most passages and templates before scoring.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    expr,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    xxhash64,
)

from tagloom.functions.columns import evaluate_once
from tagloom.llm.corpus import KEY_COLUMNS, select_keyed_docs
from tagloom.llm.license_templates import COMMON_TEMPLATES
from tagloom.operators.lookup import Lookup
from tagloom.workspace import materialize

MIN_DICE = 0.8

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_LINE_BREAK = "\n"
# A line containing only whitespace and comment markers ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;%-]*\n"
# Matches whitespace after sentence-ending punctuation and an optional closing quote or bracket.
# "v. 3" is not split, since a notice separated from its version would match other versions too.
_SENTENCE_BREAK_PATTERN = r"""\s(?<=[.!?]["'’”)\]]?\s)(?<!\b(?i:v|ver)\.\s)\s*"""
# Floating-point tolerance, so that passages exactly on a bound are not filtered out.
_EPSILON = 1e-9


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``license``, ``dice`` and ``passage`` for each matching passage.

    ``templates`` holds (licence id, template text) pairs. Each passage is assigned the licence of
    its highest-scoring template, with ties broken by licence id. Passages and templates with fewer
    than two words never match.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    min_overlap_ratio = min_dice / (2 - min_dice) - _EPSILON
    # Collecting the bigrams is safe: they are no larger than the templates already on the driver.
    postings = Lookup(
        _build_template_bigrams(docs.sparkSession, templates),
        ["bigram"],
        known=collect_set("bigram"),
        largest=expr("coalesce(max(template_size), 0)"),
    )
    bigram_literals = (
        ", ".join(f"{bigram}L" for bigram in postings.figures["known"]) or "NULL"
    )
    candidates = (
        _with_bigrams(_split_passages(docs))
        .filter(
            f"size(bigrams) BETWEEN 1 AND {postings.figures['largest'] / min_overlap_ratio}D"
        )
        .filter(
            f"size(filter(bigrams, b -> b IN ({bigram_literals}))) >= {min_overlap_ratio}D * size(bigrams)"
        )
    )
    passages = materialize(candidates.withColumn("wording", xxhash64("bigrams")))
    # Deduplicate by bigram hash so that repeated boilerplate is scored only once.
    passage_bigrams = passages.dropDuplicates(["wording"]).selectExpr(
        "wording", "size(bigrams) AS size", "explode(bigrams) AS bigram"
    )
    best_matches = (
        postings.join(passage_bigrams)
        .filter(
            f"least(size, template_size) >= {min_overlap_ratio}D * greatest(size, template_size)"
        )
        .groupBy("wording", "template", "license")
        .agg(expr("2 * count(*) / max(size + template_size) AS dice"))
        .filter(col("dice") >= min_dice)
        .groupBy("wording")
        .agg(
            expr("min_by(license, (-dice, license)) AS license"),
            F.max("dice").alias("dice"),
        )
    )
    matched_passages = Lookup(best_matches, ["wording"]).join(passages, stored=True)
    return matched_passages.select(*KEY_COLUMNS, "license", "dice", "passage")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``doc_id``, a sorted ``licenses`` array and the best match for each row.

    The best match is reported as ``license``, ``dice`` and ``passage``, with ties broken by licence
    and then by passage. Rows with no match, including null and empty texts, get an empty array and
    null match columns. ``doc_id`` is passed through, so it may be null or duplicated.
    """
    doc_matches = (
        find_license_matches(docs, templates, min_dice)
        .groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            expr("min(struct(-dice AS misfit, license, passage)) AS best"),
        )
        .selectExpr(
            *KEY_COLUMNS,
            "licenses",
            "best.license",
            "-best.misfit AS dice",
            "best.passage",
        )
    )
    return (
        Lookup(doc_matches, KEY_COLUMNS)
        .join(select_keyed_docs(docs).drop("text"), "left")
        .selectExpr(
            "doc_id", "nvl(licenses, array()) AS licenses", "license", "dice", "passage"
        )
    )


def _split_passages(docs: DataFrame) -> DataFrame:
    text = col("text")
    delimiters = [_PARAGRAPH_BREAK_PATTERN, _LINE_BREAK]
    # A sentence may wrap across several lines, or end at a line break without punctuation.
    delimiters += [f"{delimiter}|{_SENTENCE_BREAK_PATTERN}" for delimiter in delimiters]
    passages = concat(array(text), *[split(text, pattern) for pattern in delimiters])
    return select_keyed_docs(docs).select(
        *KEY_COLUMNS, explode(array_distinct(passages)).alias("passage")
    )


def _with_bigrams(passages: DataFrame) -> DataFrame:
    normalised = replace(lower("passage"), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalised, lit(_WORD_PATTERN), 0)
    bigrams_sql = "transform(sequence(1, size(words) - 1), at -> xxhash64(words[at - 1], words[at]))"
    return (
        passages.withColumn("words", evaluate_once(words))
        .filter("size(words) > 1")
        .withColumn("bigrams", evaluate_once(array_distinct(expr(bigrams_sql))))
        .drop("words")
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    template_passages = (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "pair"))
        .selectExpr("template", "pair[0] AS license", "pair[1] AS passage")
    )
    return _with_bigrams(template_passages).selectExpr(
        "template",
        "license",
        "size(bigrams) AS template_size",
        "explode(bigrams) AS bigram",
    )
