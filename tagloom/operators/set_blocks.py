"""Set similarity join over the id sets shuffled into one block of a bucket."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Prevents floating-point error from rounding an integer-valued product to an adjacent integer.
FLOAT_TOLERANCE = 1e-9

_FIRST_STEP, _LONGEST_STEP = 32, 256
# Maximum number of masks or ids compared per batch.
_BATCH_SIZE = 1 << 17


class _Postings(NamedTuple):
    """Inverted index entries mapping an id pair (``key``) to the ``row`` of a set containing it.

    A set is indexed under every pair that could be the two rarest ids it shares with a similar
    set. If they are, the other set's size is between ``least`` and ``most``. Each subsequent id
    flips one bit of ``mask``, and the Hamming distance between the two sets' masks is at most the
    sum of their ``slack`` values.
    """

    row: np.ndarray
    key: np.ndarray
    least: np.ndarray
    most: np.ndarray
    mask: np.ndarray
    slack: np.ndarray


def find_links_in_block(block: pa.Table, min_jaccard: float, top_k: int) -> pa.Table:
    """Link each ``seeking`` set to up to ``top_k`` similar ``offered`` sets.

    Returns ``uid``, ``neighbour_uid`` and the exact ``jaccard`` similarity. A set gets fewer than
    ``top_k`` links only if they include every similar set whose rarest shared id falls in this
    ``bucket`` out of ``buckets``.
    """
    block = block.sort_by("uid")
    sets = block["ids"].combine_chunks()
    ids = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    starts = sizes.cumsum() - sizes
    packed_ids = np.arange(len(sizes)).repeat(sizes) << 32 | ids
    in_bucket = np.flatnonzero(
        ids % block["buckets"][0].as_py() == block["bucket"][0].as_py()
    )
    postings = _build_postings(ids, starts, sizes, in_bucket, min_jaccard)
    is_active = block["seeking"].to_numpy().copy()
    pending = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    completed = []
    for batches in _generate_candidates(
        postings, sizes, is_active, block["offered"].to_numpy()
    ):
        links = [pending]
        for src, dst in batches:
            overlap = _count_shared_ids(packed_ids, starts[dst], sizes[dst], src - dst)
            jaccard = overlap / (sizes[src] + sizes[dst] - overlap)
            similar = jaccard >= min_jaccard
            links.append(
                _top_k_links([(src[similar], dst[similar], jaccard[similar])], top_k)
            )
        pending = _top_k_links(links, top_k)
        is_active &= np.bincount(pending[0], minlength=len(sizes)) < top_k
        completed.append([column[~is_active[pending[0]]] for column in pending])
        pending = [column[is_active[pending[0]]] for column in pending]
    src, dst, jaccard = map(np.concatenate, zip(pending, *completed, strict=True))
    columns = [block["uid"].take(src), block["uid"].take(dst), jaccard]
    return pa.table(columns, names=["uid", "neighbour_uid", "jaccard"])


def _build_postings(
    ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    first: np.ndarray,
    min_jaccard: float,
) -> _Postings:
    """Build postings, ordered by row, for id pairs whose rarer id is at an index in ``first``."""
    min_size = np.maximum(np.ceil(sizes * min_jaccard - FLOAT_TOLERANCE), 1).astype(
        np.int64
    )
    ends = starts + sizes
    row = starts.searchsorted(first, "right") - 1
    # If a set is small enough to match on a single shared id, also pair that id with itself.
    begin = first + (min_size[row] > 1)
    counts = np.maximum(np.minimum(ends, ends - min_size + 2)[row] - begin, 0)
    row = row.repeat(counts)
    first = first.repeat(counts)
    second = _expand_spans(begin, counts)
    key = np.unique(
        ids[first].astype(np.int64) << 32 | ids[second], return_inverse=True
    )[1]
    prefix_xor = np.bitwise_xor.accumulate(np.uint64(1) << (ids % 64).astype(np.uint8))
    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    ratio = min_jaccard / (1 + min_jaccard)
    max_overlap = ends[row] - second + (first != second)
    max_size = np.minimum(
        max_overlap / ratio * (1 + FLOAT_TOLERANCE) - sizes[row], sizes.max()
    ).astype(np.int64)
    slack = (max_overlap - 2 * ratio * (1 - FLOAT_TOLERANCE) * sizes[row]).astype(
        np.float32
    )
    mask = prefix_xor[ends[row] - 1] ^ prefix_xor[second]
    return _Postings(
        row, key, min_size[row], max_size, mask, np.nextafter(slack, np.float32("inf"))
    )


def _generate_candidates(
    postings: _Postings,
    sizes: np.ndarray,
    is_active: np.ndarray,
    is_indexed: np.ndarray,
) -> Iterator[Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Scan the index in steps, yielding batches of candidate pairs for rows still ``is_active``."""
    row, key, min_size, max_size, mask, slack = postings
    sort_keys = key << 32 | sizes[row]
    indexed = np.flatnonzero(is_indexed[row])
    indexed = indexed[sort_keys[indexed].argsort(kind="stable")]
    sort_keys = sort_keys[indexed]
    indexed_rows = row[indexed]
    begin = sort_keys.searchsorted(key << 32 | min_size)
    end = sort_keys.searchsorted((key << 32) + max_size + 1)
    mask_windows, slack_windows = (
        sliding_window_view(np.pad(values[indexed], (0, _LONGEST_STEP)), _LONGEST_STEP)
        for values in (mask, slack)
    )

    def find_pairs(
        probes: np.ndarray, scanned: int, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = begin[probes] + scanned
        diff_bits = mask_windows[starts, :step]
        max_distance = slack_windows[starts, :step]
        diff_bits ^= mask[probes, None]
        max_distance += slack[probes, None]
        probe, offset = np.divmod(
            np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance), step
        )
        probe, candidate = probes[probe], starts[probe] + offset
        in_range = candidate < end[probe]
        src = row[probe[in_range]]
        dst = indexed_rows[candidate[in_range]]
        packed_pairs = np.sort((src << 32 | dst)[src != dst])
        return np.divmod(packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], 1 << 32)

    probes, scanned, step = np.arange(len(row)), 0, _FIRST_STEP
    while len(
        probes := probes[
            is_active[row[probes]] & (begin[probes] + scanned < end[probes])
        ]
    ):
        batches = np.array_split(probes, len(probes) * step // _BATCH_SIZE + 1)
        yield (find_pairs(batch, scanned, step) for batch in batches)
        scanned, step = scanned + step, min(scanned + step, _LONGEST_STEP)


def _count_shared_ids(
    packed_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    row_offsets: np.ndarray,
) -> np.ndarray:
    """Count the ids each span of ``packed_ids`` shares with the set ``row_offsets`` rows ahead."""
    split_points = np.flatnonzero(np.diff(sizes.cumsum() // _BATCH_SIZE)) + 1
    counts = []
    for batch in np.split(np.arange(len(sizes)), split_points):
        lengths = sizes[batch]
        lookup_keys = packed_ids[_expand_spans(starts[batch], lengths)] + (
            row_offsets[batch] << 32
        ).repeat(lengths)
        present = (
            packed_ids.take(packed_ids.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        counts.append(
            np.add.reduceat(present, lengths.cumsum() - lengths, dtype=np.int64)
        )
    return np.concatenate(counts)


def _top_k_links(links: list, top_k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge and deduplicate batches of links, keeping the ``top_k`` most similar per row."""
    src, dst, jaccard = map(np.concatenate, zip(*links, strict=True))
    order = np.unique(src << 32 | dst, return_index=True)[1]
    order = order[np.lexsort((-jaccard[order], src[order]))]
    top_indexes = order[
        np.arange(len(order)) - src[order].searchsorted(src[order]) < top_k
    ]
    return src[top_indexes], dst[top_indexes], jaccard[top_indexes]


def _expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of all spans."""
    return np.arange(lengths.sum()) + (starts + lengths - lengths.cumsum()).repeat(
        lengths
    )
