"""Remove passages duplicated from an earlier document using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an *anchor* for every window of
``min_words`` words: the n-gram of ``anchor_words`` words with the minimum hash. Identical windows
have identical anchors, so joining documents on anchors finds every repeat. A *seed* is one
occurrence of an anchor, and its *context* is the span covered by the windows that selected it
(fingerprinted in the ``stretch`` column). Seeds are extended in three ways:

* If a seed's context has the same fingerprint as an earlier one, the whole context matches. This
  resolves duplicates and the interior of shared passages, however frequent, without shuffling text.
* For the anchor's remaining contexts, the words are fetched and each seed is extended left and
  right against the earlier seeds until the first mismatch.
* A hot anchor would overload a single task. Its seeds are first expanded to full windows, which
  spreads the load, and each window is matched only to the earliest document that contains it.

Matches of at least ``min_words`` words are then merged into maximal repeats.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    sort_array,
    struct,
)

from tagloom.llm.batches import Rows, flat_map, batch_to_rows
from tagloom.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_docs,
    to_utf8_bytes,
    join_results,
)
from tagloom.llm.hashing import hash_ngrams, find_run_starts
from tagloom.operators.lookup import salted_join
from tagloom.operators.membership import bloom_prefilter
from tagloom.workspace import materialize, materialize_with_metrics

MIN_WORDS = 50
ANCHOR_WORDS = 20
HOT_ANCHOR_THRESHOLD = 64

_MATCH_COLUMNS = [*KEY_COLUMNS, "start", "end", "source_id"]
_MATCH_SCHEMA = f"{KEY_SCHEMA}, start int, end int, source_id long"
_REMOVAL_SCHEMA = "kept binary, n_words long, n_removed long"
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find maximal spans that repeat at least ``min_words`` words from a smaller ``doc_id``.

    Returns the document's ``KEY_COLUMNS``, the word offsets ``start`` and ``end`` (exclusive), and
    ``source_id``, an earlier document containing at least ``min_words`` words of the span. Words
    are split on ASCII whitespace and compared exactly. ``anchor_words`` and ``crowd`` (the maximum
    number of seeds per anchor compared in one task) affect performance but never the spans.

    Repeats within one ``doc_id`` are ignored, even across its duplicate rows. Null and short
    texts produce no spans. Rows with a null ``doc_id`` are excluded from matching.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    seeds = _find_shared_seeds(docs, min_words, anchor_words, crowd)
    join_keys = ["anchor", "stretch"]
    duplicate_contexts = (
        seeds.groupBy(*join_keys)
        .agg(F.min("id_key").alias("source_id"), F.max("id_key").alias("last_id"))
        .filter("source_id < last_id")
        .drop("last_id")
    )
    seeds_with_source = materialize(
        salted_join(seeds, duplicate_contexts, join_keys, "left")
    )
    full_matches = seeds_with_source.filter("source_id < id_key").select(
        *_MATCH_COLUMNS
    )
    unmatched_seeds = seeds_with_source.filter(
        "varied AND coalesce(source_id, id_key) = id_key"
    )
    contexts = _extract_seed_contexts(docs, unmatched_seeds, min_words)
    extended_matches = _extend_seeds(contexts.filter("NOT crowded"), min_words)
    window_matches = _find_repeated_windows(contexts.filter("crowded"), min_words)
    return _merge_overlapping_matches(
        full_matches.union(extended_matches).union(window_matches)
    )


def remove_repeats(docs: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Remove the spans in ``repeats`` (default: ``find_repeats(docs)``) from the texts.

    Returns each original row as the struct ``doc``, with the remaining ``text``, ``n_words`` and
    ``n_removed``. Retained words keep their trailing whitespace. Texts without repeats, including
    null texts, are unchanged.
    """
    repeats = find_repeats(docs) if repeats is None else repeats
    bounds = repeats.groupBy(*KEY_COLUMNS).agg(
        sort_array(flatten(collect_list(array("start", "end")))).alias("bounds")
    )
    # Mark as nondeterministic so a downstream filter doesn't rerun the UDF in a second Python worker.
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, _REMOVAL_SCHEMA
    ).asNondeterministic()
    removal_result = remove_spans_udf(to_utf8_bytes("doc.text"), "found.bounds")
    return (
        join_results(docs, bounds)
        .select(struct("doc.*").alias("doc"), removal_result.alias("cut"))
        .selectExpr(
            "doc",
            "coalesce(cast(cut.kept AS string), doc.text) AS text",
            "cut.n_words",
            "cut.n_removed",
        )
    )


def _find_shared_seeds(
    docs: DataFrame, min_words: int, anchor_words: int, crowd: int
) -> DataFrame:
    """Return the seeds whose anchor occurs in more than one document."""
    texts = (
        select_keyed_docs(docs)
        .filter("doc_id IS NOT NULL")
        .select(*KEY_COLUMNS, to_utf8_bytes())
    )
    seeds_by_doc = flat_map(
        texts,
        partial(_winnow, min_words=min_words, anchor_words=anchor_words),
        f"{KEY_SCHEMA}, anchor array<long>, stretch array<long>, "
        "start array<int>, position array<int>, end array<int>",
    )
    seeds = materialize(seeds_by_doc).selectExpr(
        *KEY_COLUMNS, "inline(arrays_zip(anchor, stretch, start, position, end))"
    )
    shared_anchors = (
        seeds.groupBy("anchor")
        .agg(
            expr("min(id_key) < max(id_key) AS shared"),
            expr("min(stretch) < max(stretch) AS varied"),
            expr(f"count(*) > {crowd} AS crowded"),
        )
        .filter("shared")
        .drop("shared")
    )
    return materialize(salted_join(seeds, shared_anchors, ["anchor"], "inner"))


def _winnow(
    id_key: int, text_key: int, text: bytes, min_words: int, anchor_words: int
) -> Rows:
    words = text.split()
    if len(words) < min_words:
        return
    hashes = hash_ngrams(words, anchor_words)
    # Pack the position into the low 32 bits so the min also gives the argmin (leftmost on ties).
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = find_run_starts(minima)
    positions = minima[starts] & 0xFFFFFFFF
    ends = np.append(starts[1:], len(minima)) + (min_words - 1)
    hash_bytes = hashes.tobytes()
    spans = zip(
        (8 * starts).tolist(), (8 * (ends - anchor_words + 1)).tolist(), strict=True
    )
    context_hashes = np.array(
        [xxhash.xxh3_64_intdigest(hash_bytes[a:b]) for a, b in spans], np.uint64
    )
    offsets = np.array([starts, positions, ends], np.int32)
    yield id_key, text_key, hashes[positions], context_hashes.view(np.int64), *offsets


def _extract_seed_contexts(
    docs: DataFrame, seeds: DataFrame, min_words: int
) -> DataFrame:
    """Extract each seed's context as ``words``, or as hashed ``windows`` for hot anchors."""
    seed = array("anchor", "start", "position", "end", col("crowded").cast("int"))
    seeds_by_doc, metrics = materialize_with_metrics(
        seeds.groupBy(*KEY_COLUMNS).agg(flatten(collect_set(seed)).alias("seeds")),
        rows=count("*"),
    )

    def extract_contexts(
        id_key: int, text_key: int, doc_seeds: np.ndarray, text: bytes
    ) -> Rows:
        words = text.split()
        for anchor, start, position, end, is_hot in doc_seeds.reshape(-1, 5).tolist():
            if is_hot:
                content = None, hash_ngrams(words[start:end], min_words)
            else:
                content = b" ".join(words[start:end]), None
            yield id_key, text_key, anchor, start, position, bool(is_hot), *content

    candidates = bloom_prefilter(
        select_keyed_docs(docs),
        col("id_key"),
        seeds_by_doc.select("id_key"),
        metrics["rows"],
    )
    texts = candidates.join(seeds_by_doc.hint("shuffle_hash"), KEY_COLUMNS)
    schema = (
        f"{KEY_SCHEMA}, anchor long, start int, position int, crowded boolean, "
        "words binary, windows array<long>"
    )
    return materialize(
        flat_map(
            texts.select(*KEY_COLUMNS, "seeds", to_utf8_bytes()),
            extract_contexts,
            schema,
        )
    )


def _extend_seeds(contexts: DataFrame, min_words: int) -> DataFrame:
    sorted_seeds = sort_array(
        collect_list(struct(*KEY_COLUMNS, "start", "position", "words"))
    )
    groups = contexts.groupBy("anchor").agg(sorted_seeds).drop("anchor")
    return flat_map(
        groups, partial(_extend_anchor_matches, min_words=min_words), _MATCH_SCHEMA
    )


def _extend_anchor_matches(seeds: list[dict], min_words: int) -> Rows:
    """Yield the span covered by each seed's matches of ``min_words`` or more in earlier documents."""
    previous_seeds = []
    for seed in seeds:
        id_key, text_key, position = seed["id_key"], seed["text_key"], seed["position"]
        words = seed["words"].split()
        offset = position - seed["start"]
        left, right = words[:offset][::-1], words[offset:]
        extensions = [
            (
                _common_prefix_length(left, source_left),
                _common_prefix_length(right, source_right),
                source_id,
            )
            for source_id, source_left, source_right in previous_seeds
            if source_id < id_key
        ]
        if matches := [ext for ext in extensions if ext[0] + ext[1] >= min_words]:
            left_lengths, right_lengths, source_ids = zip(*matches, strict=True)
            yield id_key, text_key, position - max(left_lengths), position + max(
                right_lengths
            ), min(source_ids)
        previous_seeds.append((id_key, left, right))


def _common_prefix_length(words: list[bytes], other_words: list[bytes]) -> int:
    for index, (word, other_word) in enumerate(zip(words, other_words, strict=False)):
        if word != other_word:
            return index
    return min(len(words), len(other_words))


def _find_repeated_windows(contexts: DataFrame, min_words: int) -> DataFrame:
    join_keys = ["anchor", "content"]
    windows = contexts.selectExpr(
        *KEY_COLUMNS, "anchor", "start", "posexplode(windows) AS (step, content)"
    )
    duplicate_windows = (
        windows.groupBy(*join_keys)
        .agg(F.min("id_key").alias("source_id"), F.max("id_key").alias("last_id"))
        .filter("source_id < last_id")
        .drop("last_id")
    )
    matches = salted_join(windows, duplicate_windows, join_keys, "inner").filter(
        "source_id < id_key"
    )
    return matches.selectExpr(
        *KEY_COLUMNS, "start + step", f"start + step + {min_words}", "source_id"
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy(*KEY_COLUMNS, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("span")
    )


def _remove_spans_batch(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"kept": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    rows = batch_to_rows(pa.table({"text": texts, "bounds": bounds}))
    return pa.array([_remove_spans(*row) for row in rows], result_type)


def _remove_spans(
    text: bytes, bounds: np.ndarray | None
) -> tuple[bytes | None, int, int]:
    if bounds is None:
        return None, len(text.split()), 0
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    retained_words = list(_iter_words_outside_spans(words, bounds.tolist()))
    return (
        b"".join(retained_words).rstrip(),
        len(words),
        len(words) - len(retained_words),
    )


def _iter_words_outside_spans(words: list[bytes], bounds: list[int]) -> Iterator[bytes]:
    offsets = [0, *bounds, len(words)]
    for start, end in zip(offsets[::2], offsets[1::2], strict=True):
        yield from words[start:end]
