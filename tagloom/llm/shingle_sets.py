"""Build the distinct shingle sets of a corpus and select the near-duplicate candidates."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, monotonically_increasing_id

from tagloom.llm.batches import Rows, flat_map
from tagloom.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_docs,
    to_utf8_bytes,
    join_results,
)
from tagloom.llm.hashing import hash_ngrams, sorted_distinct
from tagloom.operators.lookup import Lookup
from tagloom.workspace import materialize, materialized

# The fraction of the hash space counted in the first pass is this multiple of the maximum
# fraction of unshared shingles that a candidate set may have.
_SAFETY_FACTOR = 4 / 3


@dataclass(frozen=True)
class ShingleSets:
    """The document-to-set mapping and the candidate sets for near-duplicate matching.

    ``members`` has ``KEY_COLUMNS``, ``doc_id`` and the set's ``size`` and ``digest`` for every row.

    ``linkable`` has one row per candidate set: ``set_id``, ``digest``, ``size``, sorted
    ``shingles`` and the number of them that are ``shareable``. Sets with the lowest fraction of
    unshared shingles get the smallest ids, so an original sorts before its edited copies.
    """

    members: DataFrame
    linkable: DataFrame


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Hash the distinct shingles of ``width`` words. A shorter text forms a single shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    return sorted_distinct(hash_ngrams(words, min(width, len(words))))


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> ShingleSets:
    """Deduplicate shingle sets and prune those sharing less than ``percent`` with all other sets.

    Most texts can be ruled out using the shingles in one slice of the hash space, so the first
    pass counts only that slice across the corpus. A second pass counts the remaining sets in full.
    """
    slice_end = (
        int(min(2**64 * _SAFETY_FACTOR * (100 - percent) / 100, 2**64 - 1)) - 2**63
    )

    def build_sketch(
        id_key: int, text_key: int, doc_id: int | None, text: bytes
    ) -> Rows:
        shingles = hash_shingles(text, width)
        digest = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        yield id_key, text_key, doc_id, len(shingles), digest, shingles[
            shingles < slice_end
        ]

    def build_full_set(digest: bytes, text: bytes) -> Rows:
        shingles = hash_shingles(text, width)
        yield digest, len(shingles), shingles

    sketches = flat_map(
        select_keyed_docs(docs).select(*KEY_COLUMNS, "doc_id", to_utf8_bytes()),
        build_sketch,
        f"{KEY_SCHEMA}, doc_id long, size long, digest binary, shingles array<long>",
    )
    with materialized(sketches) as stored_sketches, _prune_isolated_sets(
        stored_sketches, percent
    ) as candidates:
        members = materialize(stored_sketches.drop("shingles"))
        texts = join_results(docs, candidates.select(*KEY_COLUMNS, "digest"), "inner")
    full_sets = flat_map(
        texts.select("found.digest", to_utf8_bytes("doc.text")),
        build_full_set,
        "digest binary, size long, shingles array<long>",
    )
    with _prune_isolated_sets(full_sets, percent) as sets:
        by_priority = sets.orderBy(expr("-shareable / size"), desc("size"), "digest")
        linkable = materialize(
            by_priority.withColumn("set_id", monotonically_increasing_id())
        )
    return ShingleSets(members, linkable)


@contextmanager
def _prune_isolated_sets(sets: DataFrame, percent: int) -> Iterator[DataFrame]:
    """Deduplicate ``sets`` and drop those with too many ``shingles`` that occur in no other set."""
    deduplicated = sets.filter("size > 0").dropDuplicates(["digest"])
    with materialized(
        deduplicated.withColumn("set_id", monotonically_increasing_id())
    ) as distinct_sets:
        unshared_counts = (
            distinct_sets.selectExpr("set_id", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("set_id")
            .agg(count("*").alias("own"))
        )
        yield (
            Lookup(unshared_counts, ["set_id"])
            .join(distinct_sets, "left", stored=True)
            .withColumn("shareable", expr("size - coalesce(own, 0)"))
            .filter(f"100 * shareable >= {percent} * size")
            .drop("own", "set_id")
        )
