"""Tests for substring deduplication against a brute-force comparison of all word windows."""

import random
from collections import Counter

import pytest

from tagloom.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpora import (
    collect_multiset,
    build_corpus,
    apply_random_edits,
    expected_kept_words,
    assign_doc_ids,
    edge_case_rows,
    generate_words,
    split_words,
)


def assert_matches_brute_force(spark, rows, min_words=50, **tuning_params):
    docs = build_corpus(spark, rows)
    deduped_rows = remove_repeats(
        docs, find_repeats(docs, min_words, **tuning_params)
    ).collect()
    actual = [
        (row.doc.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in deduped_rows
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            *kept_words,
        )
        for (doc_id, text), kept_words in zip(
            rows, expected_kept_words(rows, min_words), strict=True
        )
    ]
    assert Counter(actual) == Counter(expected)
    assert all(row.text == row.doc.text for row in deduped_rows if not row.n_removed)


def test_near_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    original = generate_words(1, 300)
    passage = generate_words(2, 57)
    texts = [apply_random_edits(original, seed, seed % 5) for seed in range(30)]
    texts += [
        generate_words(seed, 20, 2) + passage + generate_words(-seed, 20, 2)
        for seed in range(100, 200)
    ]
    texts += [
        ["ha"] * 49,
        ["ha"] * 80,
        ["ha"] * 200,
        ["a", "b", "c"] * 40,
        ["b", "c", "a"] * 17,
    ]
    assert_matches_brute_force(spark, assign_doc_ids(texts) + edge_case_rows())


@pytest.mark.parametrize(("anchor_words", "crowd"), [(2, 10_000), (5, 12), (9, 1)])
def test_random_text_dedup_is_independent_of_tuning(
    spark, without_broadcasts, anchor_words, crowd
):
    texts = [
        generate_words(seed, random.Random(seed).randrange(90), 3) for seed in range(70)
    ]
    assert_matches_brute_force(
        spark, assign_doc_ids(texts), 9, anchor_words=anchor_words, crowd=crowd
    )


def test_spans_are_maximal_and_whitespace_is_preserved(spark):
    words = generate_words(1, 130)
    rows = [
        (1, " ".join(words)),
        (2, "head\n" + "\t".join(words[10:120]) + "\nfirst  second\n"),
        (3, " ".join([*words[:49], "gap", *words[60:110]])),
        (4, " ".join(generate_words(2, 60) * 2)),
    ]
    docs = build_corpus(spark, rows)
    repeats = find_repeats(docs)
    spans = collect_multiset(repeats, "id_key", "start", "end", "source_id")
    assert spans == {(2, 1, 111, 1): 1, (3, 50, 100, 1): 1}
    assert (2, "head\nfirst  second") in collect_multiset(
        remove_repeats(docs, repeats), "doc.doc_id", "text"
    )


def test_downstream_filter_does_not_evaluate_udf_twice(spark, capsys):
    spans = spark.createDataFrame([], "id_key long, text_key long, start int, end int")
    remove_repeats(build_corpus(spark, [(1, "a")]), spans).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_corpus(spark):
    assert_matches_brute_force(spark, [])
