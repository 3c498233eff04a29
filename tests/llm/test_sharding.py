"""Tests for shard balance, contiguous row positions and data movement during rebalancing."""

from collections import Counter, defaultdict

import pytest

from tagloom.folders import Folder
from tagloom.llm.sharding import (
    SlotMap,
    assign_shards,
    plan_shards,
    compute_doc_stats,
    write_shards,
)
from tests.llm.corpora import collect_multiset, build_corpus, edge_case_rows

ROWS = [(n, "é" * (n % 700 % 90) + str(n % 700)) for n in range(2000)]
DUPLICATE_ROWS = [(n, "the same text " * 6) for n in range(2000, 3000)]


def collect_shard_assignments(doc_stats, slot_map) -> list:
    rows = assign_shards(doc_stats, slot_map).collect()
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.position for row in rows if row.shard == shard) == list(
            range(count)
        )
    return rows


def compute_shard_size_skew(rows: list, n_shards: int) -> float:
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(n_shards)
    ]
    return (
        (max(shard_sizes) - min(shard_sizes)) * n_shards / sum(row.size for row in rows)
    )


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_size(spark):
    doc_stats = compute_doc_stats(build_corpus(spark, ROWS + DUPLICATE_ROWS))
    rows = collect_shard_assignments(doc_stats, plan_shards(doc_stats, 10))
    shards_by_hash = defaultdict(set)
    for row in rows:
        shards_by_hash[row.text_crc32].add(row.shard)
    assert Counter(map(len, shards_by_hash.values())) == {1: 700, 10: 1}
    assert compute_shard_size_skew(rows, 10) < 0.01


@pytest.mark.parametrize(("shards", "most_moved"), [(10, 0), (11, 0.1), (9, 0.11)])
def test_rebalancing_minimizes_data_movement(spark, out, shards, most_moved):
    doc_stats = compute_doc_stats(build_corpus(spark, ROWS + DUPLICATE_ROWS))
    map_dir = Folder(spark, out)
    plan_shards(doc_stats, 10).save(map_dir)
    plan_shards(doc_stats, shards, SlotMap.load(map_dir)).save(map_dir)
    before, after = (
        collect_shard_assignments(doc_stats, SlotMap.load(map_dir, version))
        for version in (1, 2)
    )
    old_shard_by_doc = {row.doc_id: row.shard for row in before}
    moved_bytes = sum(
        row.size for row in after if row.shard != old_shard_by_doc[row.doc_id]
    )
    assert moved_bytes <= most_moved * sum(row.size for row in after)
    assert compute_shard_size_skew(after, shards) < 0.01
    with pytest.raises(FileExistsError):
        SlotMap.load(map_dir).save(map_dir)


def test_writes_edge_case_rows_to_assigned_shards(spark, out):
    docs = build_corpus(spark, edge_case_rows())
    doc_stats = compute_doc_stats(docs)
    slot_map = plan_shards(doc_stats, 3)
    rows = collect_shard_assignments(doc_stats, slot_map)
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected_sizes
    write_shards(docs, slot_map, Folder(spark, out))
    output_df = spark.read.parquet(str(out))
    assert collect_multiset(output_df, "doc.doc_id", "shard") == Counter(
        (row.doc_id, row.shard) for row in rows
    )
    assert collect_multiset(output_df, "doc.*") == collect_multiset(docs, "*")


def test_empty_corpus_produces_balanced_slot_map(spark):
    doc_stats = compute_doc_stats(build_corpus(spark, []))
    slot_map = plan_shards(doc_stats, 4)
    assert collect_shard_assignments(doc_stats, slot_map) == []
    assert set(Counter(slot_map.owners).values()) == {2048}
