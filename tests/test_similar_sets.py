"""Tests for set similarity search when many sets share even their least frequent IDs."""

from collections import Counter
from itertools import permutations

import pytest

from tagloom.operators import neighbours
from tagloom.operators.neighbours import find_similar_sets
from tests.comparison import collect_rows
from tests.shuffles import measure_shuffle_bytes
from tests.test_operators import create_baskets_df, generate_random_baskets


def test_shuffle_size_grows_at_most_linearly_with_set_count(spark):
    def measure_search_shuffle(num_users: int) -> int:
        baskets_df = create_baskets_df(
            spark, generate_random_baskets(num_users, 120, (14, 15))
        )
        return measure_shuffle_bytes(
            spark, lambda: find_similar_sets(baskets_df, 0.5, 5)
        )

    assert 0 < measure_search_shuffle(12_000) < 4.2 * measure_search_shuffle(3000)


@pytest.mark.parametrize(("threshold", "wanted"), [(0.5, 5), (1 / 3, 900), (0.7, 2)])
def test_searches_all_blocks_of_large_buckets(spark, monkeypatch, threshold, wanted):
    monkeypatch.setattr(neighbours, "_BLOCK_IDS", 400)
    baskets = generate_random_baskets(500, 24, (1, 14))
    expected_scores = {}
    for (uid, ids), (other_uid, other_ids) in permutations(baskets.items(), 2):
        if (jaccard := len(ids & other_ids) / len(ids | other_ids)) >= threshold:
            expected_scores[uid, other_uid] = jaccard
    matches = collect_rows(
        find_similar_sets(create_baskets_df(spark, baskets), threshold, wanted)
    )
    assert all(
        jaccard == expected_scores[uid, other_uid]
        for uid, other_uid, jaccard in matches
    )
    assert len(set(matches)) == len(matches)
    expected_counts = {
        uid: min(count, wanted)
        for uid, count in Counter(uid for uid, _ in expected_scores).items()
    }
    assert Counter(row[0] for row in matches) == expected_counts
