"""Tests for PartEnum signature recall and similarity groups against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import jaccard_join
from tagloom.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from tagloom.llm.partenum import PartEnum
from tests.llm.corpora import (
    collect_multiset,
    build_corpus,
    apply_random_edits,
    assign_doc_ids,
    edge_case_rows,
    generate_words,
    expected_similarity_clusters,
)


def assert_matches_brute_force(spark, rows, *similarity_args):
    groups = find_similarity_groups(build_corpus(spark, rows), *similarity_args)
    expected = Counter(expected_similarity_clusters(rows, *similarity_args))
    assert collect_multiset(groups, "doc_id", "n_shingles", "component_id") == expected


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(20, 100), st.integers(1, 300), st.floats(0, 1), st.integers(0, 2**32)
)
def test_cheapest_cover_matches_at_threshold_with_worst_case_costs(
    percent, overlap, split, seed
):
    scheme = PartEnum(percent)
    n_differences = scheme.differences(overlap)
    elements = np.random.default_rng(seed).integers(
        -(2**63), 2**63, overlap + n_differences
    )
    n_left_only = int(split * n_differences)
    left = elements[: n_left_only + overlap]
    right = elements[n_left_only:]
    band = min(len(left), len(right)).bit_length()
    assert band in scheme.bands(len(left)) and band in scheme.bands(len(right))
    matches = scheme.signatures(left, band) == scheme.signatures(right, band)
    assert matches[scheme.cheapest_cover(matches.astype(int), band, overlap)].any()


def test_groups_near_duplicates_chains_boilerplate_and_edge_cases(spark):
    original = generate_words(1, 130)
    boilerplate = generate_words(2, 60)
    texts = [apply_random_edits(original, seed, seed % 9) for seed in range(120)]
    texts += [boilerplate + generate_words(seed, seed % 25) for seed in range(200, 260)]
    texts += [
        generate_words(3, 400)[start : start + 100] for start in range(0, 300, 13)
    ]
    texts += [
        ["a"],
        ["A"],
        ["a", "b"],
        ["É"],
        ["é"],
        ["ha"] * 5,
        ["ha"] * 9,
        ["ha"] * 4,
    ]
    assert_matches_brute_force(spark, assign_doc_ids(texts) + edge_case_rows())


@pytest.mark.parametrize("percent", [60, 75])
def test_groups_random_texts_across_many_blocks(
    spark, without_broadcasts, monkeypatch, percent
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 256)
    monkeypatch.setattr(jaccard_join, "_TILE_SHINGLES", 256)
    texts = [
        generate_words(seed, 3 + seed % 14, 30 if percent < 70 else 18)
        for seed in range(300)
    ]
    assert_matches_brute_force(spark, assign_doc_ids(texts), 1, percent)


def test_dedup_keeps_one_row_per_group_with_inclusive_threshold(spark):
    similar = generate_words(1, 104)
    dissimilar = generate_words(2, 105)
    rows = [
        (2, " ".join(similar)),
        (1, " ".join(similar[:79])),
        (None, " ".join(similar)),
    ]
    rows += [
        (3, " ".join(dissimilar)),
        (3, " ".join(dissimilar)),
        (4, " ".join(dissimilar[:79])),
    ]
    docs = build_corpus(spark, [*rows, (5, ""), (6, ""), (7, None), (None, "alone")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id", "doc") == {
        (n, "extra"): 1 for n in (1, 3, 4, 5, 6, 7, None)
    }


def test_empty_corpus(spark):
    assert_matches_brute_force(spark, [])
