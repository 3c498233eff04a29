"""Partition documents into shards of nearly equal byte size using fixed virtual slots.

A document's slot is a stable hash of its text, so identical texts are co-located. A small
versioned map assigns each slot to a shard. Rebalancing updates that map, and only documents in
reassigned slots have to be copied.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    from_json,
    get,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tagloom.folders import Folder
from tagloom.llm.corpus import to_utf8_bytes
from tagloom.operators.ranking import rank_within_groups
from tagloom.sinks.publish import staged_overwrite
from tagloom.workspace import materialize, unique_name

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD = 16
BALANCE_TOLERANCE = 0.002

_CONTENT_HASH_EXPR = "xxhash64(coalesce(text, ''))"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``owners[slot]`` is the slot's shard.

    ``scattered`` lists hot slots that exceed the target shard size on their own, e.g. due to many
    duplicates. Their documents are rehashed across all slots, salted with the document id.
    """

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def save(self, map_dir: Folder) -> None:
        """Write this version to ``map_dir``. Stored versions are immutable."""
        temp_name = f"_{unique_name()}"
        map_dir.write_note(temp_name, json.dumps(asdict(self)))
        (map_dir / temp_name).move_to(map_dir / f"{self.version:08}.json")

    @classmethod
    def load(cls, map_dir: Folder, version: int | None = None) -> SlotMap | None:
        """Load the given or latest version from ``map_dir``, or None if it has no map yet."""
        names = [name for name in map_dir.children() if name.endswith(".json")]
        if version is not None:
            names = [f"{version:08}.json"]
        return cls(**json.loads(map_dir.read_note(names[-1]))) if names else None

    def shard_of(self, slot: Column) -> Column:
        return get(from_json(lit(json.dumps(self.owners)), "array<int>"), slot)


def compute_doc_stats(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``size``, ``text_crc32`` and ``content_hash`` for every row.

    ``size`` is the UTF-8 byte length plus ``RECORD_OVERHEAD``. Null text is treated as empty.
    """
    return materialize(
        docs.select(
            col("doc_id").cast("long"),
            (length(to_utf8_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
            crc32(to_utf8_bytes()).alias("text_crc32"),
            expr(_CONTENT_HASH_EXPR).alias("content_hash"),
        )
    )


def plan_shards(
    doc_stats: DataFrame,
    n_shards: int,
    previous: SlotMap | None = None,
    n_slots: int = VIRTUAL_SLOTS,
    tolerance: float = BALANCE_TOLERANCE,
) -> SlotMap:
    """Build a slot map that balances bytes across shards, starting from ``previous`` if given.

    Later versions keep the slot count and reassign slots only while the largest and smallest
    shards differ by more than ``tolerance`` times the mean shard size. Rows with the same id and
    text are always co-located. For empty input, slots are assigned round-robin.
    """
    n_slots = len(previous.owners) if previous else n_slots
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"the number of shards must be between 1 and {n_slots}")
    loads = _compute_slot_loads(doc_stats, n_slots, [])
    oversized_slots = np.flatnonzero(loads > loads.sum() / n_shards).tolist()
    hot_slots = sorted({*oversized_slots, *(previous.scattered if previous else [])})
    if hot_slots:
        loads = _compute_slot_loads(doc_stats, n_slots, hot_slots)
    owners = np.array(previous.owners) if previous else np.full(n_slots, n_shards)
    _assign_unowned_slots(owners, loads, n_shards)
    _rebalance_slots(owners, loads, n_shards, tolerance * loads.sum() / n_shards)
    return SlotMap(
        previous.version + 1 if previous else 1, n_shards, owners.tolist(), hot_slots
    )


def assign_shards(doc_stats: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` to each row.

    Each shard is ordered by slot, then id, nulls first. Duplicate rows get consecutive positions.
    """
    slot = _hash_to_slot(col("content_hash"), len(slot_map.owners), slot_map.scattered)
    sharded = doc_stats.withColumn("virtual_slot", slot).withColumn(
        "shard", slot_map.shard_of(col("virtual_slot"))
    )
    ranked = rank_within_groups(
        sharded, ["shard"], ["virtual_slot", "doc_id", "content_hash"]
    )
    return ranked.select(*sharded.columns, expr("place - 1 AS position"))


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: Folder) -> None:
    """Overwrite ``output_dir`` with Parquet files partitioned by ``shard``.

    Rows contain ``virtual_slot`` and the original row as the struct ``doc``. Each file holds a
    sorted range of slots, so a reassigned slot can be read without scanning its whole shard.
    """
    slot = _hash_to_slot(
        expr(_CONTENT_HASH_EXPR), len(slot_map.owners), slot_map.scattered
    )
    sharded = docs.select(
        slot.alias("virtual_slot"), struct("*").alias("doc")
    ).withColumn("shard", slot_map.shard_of(col("virtual_slot")))
    with staged_overwrite(output_dir) as staging:
        ordered = sharded.orderBy("shard", "virtual_slot", "doc.doc_id")
        ordered.write.partitionBy("shard").parquet(staging.path)
        slot_map.save(staging / "_slot_map")


def _hash_to_slot(content_hash: Column, n_slots: int, hot_slots: list[int]) -> Column:
    base_slot = pmod(content_hash, n_slots)
    salted_slot = pmod(xxhash64(content_hash, col("doc_id").cast("long")), n_slots)
    return when(base_slot.isin(hot_slots), salted_slot).otherwise(base_slot).cast("int")


def _compute_slot_loads(
    doc_stats: DataFrame, n_slots: int, hot_slots: list[int]
) -> np.ndarray:
    loads = np.zeros(n_slots, np.int64)
    slot_sizes = doc_stats.groupBy(
        _hash_to_slot(col("content_hash"), n_slots, hot_slots)
    ).sum("size")
    for slot, size in slot_sizes.collect():
        loads[slot] = size
    return loads


def _assign_unowned_slots(owners: np.ndarray, loads: np.ndarray, n_shards: int) -> None:
    """Assign each unowned slot, largest first, to the least-loaded shard."""
    shard_loads = np.bincount(owners, loads, n_shards)[:n_shards]
    unowned_slots = np.flatnonzero(owners >= n_shards)
    for slot in unowned_slots[np.argsort(-loads[unowned_slots], kind="stable")]:
        owners[slot] = shard_loads.argmin() if loads[slot] else slot % n_shards
        shard_loads[owners[slot]] += loads[slot]


def _rebalance_slots(
    owners: np.ndarray, loads: np.ndarray, n_shards: int, max_imbalance: float
) -> None:
    """Greedily move slots to the least-loaded shard, maximising the variance reduction each time."""
    shard_loads = np.bincount(owners, loads, n_shards)
    while np.ptp(shard_loads) > max_imbalance:
        target_shard = shard_loads.argmin()
        gains = loads * (shard_loads[owners] - shard_loads[target_shard] - loads)
        slot = gains.argmax()
        if gains[slot] <= 0:
            return
        shard_loads[owners[slot]] -= loads[slot]
        shard_loads[target_shard] += loads[slot]
        owners[slot] = target_shard
