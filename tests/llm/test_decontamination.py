"""Tests for phrase and proximity search, and for contamination against a brute-force reference."""

import re
from collections import Counter

import pytest

from tagloom.llm.decontamination import measure_contamination, drop_contaminated
from tagloom.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    ascii_lower,
    collect_multiset,
    build_corpus,
    assign_doc_ids,
    edge_case_rows,
    generate_words,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        is_contaminated = 0 < len(words) <= 20 * len(matched_positions)
        yield doc_id, len(words), len(matched_positions), is_contaminated, *sorted(
            map(str, matched_item_ids - {None})
        )


def assert_matches_brute_force(spark, rows, items, ngram_size=13):
    index = PositionalIndex.build(build_corpus(spark, rows))
    report = measure_contamination(
        index, spark.createDataFrame(items, ITEM_SCHEMA), ngram_size
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.contaminated, *r["items"]) for r in report
    ]
    assert Counter(actual) == Counter(
        brute_force_contamination(rows, items, ngram_size)
    )


def test_handles_excerpts_short_items_and_edge_case_rows(spark):
    question = generate_words(1, 30)
    items = [
        (2, " ".join(question)),
        (10, ", ".join(question[5:20])),
        (10, "One!"),
        (3, None),
    ]
    items += [
        (4, "..."),
        (5, "ÜNï"),
        (6, "ünï"),
        (None, " ".join(generate_words("shared", 20))),
    ]
    texts = [
        generate_words(seed, 9) + question[seed : 2 * seed] + generate_words(-seed, 9)
        for seed in range(2, 20)
    ]
    rows = [
        *assign_doc_ids(texts),
        (50, "-\n".join(question * 2).upper()),
        *edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_handles_phrases_with_only_frequent_words(spark, without_broadcasts):
    items = assign_doc_ids(
        [generate_words(-seed, seed % 9, 4) for seed in range(2, 25)]
    )
    assert_matches_brute_force(
        spark,
        assign_doc_ids([generate_words(seed, 40, 5) for seed in range(50)]),
        items,
        5,
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_saved_index_supports_exact_and_proximity_search(spark, out):
    texts = [f"the old {gap} red fox" for gap in ("", "and", "and very")] + [
        "the red the old"
    ]
    PositionalIndex.build(build_corpus(spark, list(enumerate(texts))), str(out))
    index = PositionalIndex.load(spark, str(out))
    phrases_df = spark.sql("SELECT 1 AS phrase_id, array('old', 'red', 'fox') AS terms")
    assert set(
        collect_multiset(index.search(phrases_df), "id_key", "start", "end")
    ) == {(0, 1, 4)}
    assert set(
        collect_multiset(index.search(phrases_df, 1), "id_key", "start", "end")
    ) == {(0, 1, 4), (1, 1, 5)}


def test_drops_documents_at_least_five_percent_contaminated(spark):
    docs_df = build_corpus(
        spark, [(n, " ".join(["answer", *generate_words(n, n - 1)])) for n in (20, 21)]
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, "answer")], ITEM_SCHEMA)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, "doc_id") == {(21,): 1}
