"""Identify languages using rank-order character n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's top n-grams by descending frequency, with ties broken by code point order.
The out-of-place distance between a document and a language is the sum of the rank differences of
the document's n-grams. An n-gram missing from the language profile gets the maximum penalty.
N-grams are one to three characters long and are extracted after lowercasing the text and collapsing
each run of non-letter characters into a single space.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, sort_array, struct

from tagloom.llm.batches import Rows, flat_map, map_partitions
from tagloom.llm.corpus import select_keyed_docs, to_valid_unicode
from tagloom.llm.hashing import to_code_points, find_run_starts
from tagloom.operators.ranking import top_n_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 500

# Each n-gram is packed into one integer, with its first character in the most significant bits.
_CHARACTER_BITS = 21
_SPACE = ord(" ")
_NGRAMS_PER_FLUSH = 1 << 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` packed n-grams per language, ordered by rank."""

    grams: dict[str, list[int]]
    size: int = PROFILE_SIZE


def train_language_profiles(
    labelled_docs: DataFrame,
    size: int = PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Count the n-grams in ``text`` for each ``lang`` and keep the ``size`` most frequent.

    Rows with a null ``lang`` or no letters are ignored, and rows are not deduplicated. Raises
    ``ValueError`` for more than ``max_languages`` labels, since every task holds all profiles.
    """
    texts = labelled_docs.filter("lang IS NOT NULL").select(
        to_valid_unicode("lang"), to_valid_unicode()
    )
    partial_counts = map_partitions(
        texts,
        _count_partition_ngrams,
        "lang string, gram array<long>, seen array<long>",
    )
    counts = (
        partial_counts.selectExpr("lang", "inline(arrays_zip(gram, seen))")
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
    )
    ranked = top_n_per_group(counts, ["lang"], [desc("seen"), "gram"], size)
    ngrams_by_rank = sort_array(collect_list(struct("place", "gram")))["gram"]
    profiles = ranked.groupBy("lang").agg(ngrams_by_rank).take(max_languages + 1)
    if len(profiles) > max_languages:
        raise ValueError(f"the lang column holds more than {max_languages} languages")
    return LanguageProfiles(dict(profiles), size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and a ``score`` for each row.

    The score is 1 if the ranks match the language profile exactly and 0 if no n-gram is shared.
    Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null
    or has no letters, or if there are no profiles. ``doc_id`` is passed through, so it may be null
    or duplicated.
    """
    languages = sorted(profiles.grams)
    size = profiles.size
    vocabulary = np.array(
        sorted({ngram for ngrams in profiles.grams.values() for ngram in ngrams}), int
    )
    ranks = np.full((len(vocabulary), len(languages)), 2 * size, np.int32)
    for language_idx, language in enumerate(languages):
        ngrams = profiles.grams[language]
        ranks[vocabulary.searchsorted(ngrams), language_idx] = np.arange(len(ngrams))

    def predict_language(doc_id: int | None, text: str) -> Rows:
        ngrams, counts = _count_ngrams(text)
        if not (len(ngrams) and languages):
            yield doc_id, UNDETERMINED, 0.0
            return
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        vocab_indices = np.minimum(
            vocabulary.searchsorted(profile), len(vocabulary) - 1
        )
        (matched_ranks,) = (vocabulary[vocab_indices] == profile).nonzero()
        out_of_place = np.minimum(
            abs(ranks[vocab_indices[matched_ranks]] - matched_ranks[:, None]), size
        )
        distances = out_of_place.sum(axis=0) + size * (
            len(profile) - len(matched_ranks)
        )
        nearest = distances.argmin()
        yield doc_id, languages[nearest], 1 - distances[nearest] / (size * len(profile))

    texts = select_keyed_docs(docs).select("doc_id", to_valid_unicode())
    return flat_map(
        texts, predict_language, "doc_id long, lang_pred string, score double"
    )


def _extract_ngrams(text: str) -> np.ndarray:
    code_points = to_code_points(f" {text.lower()} ")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    characters = np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.int64)
    unigrams = characters << 2 * _CHARACTER_BITS
    bigrams = unigrams[:-1] | characters[1:] << _CHARACTER_BITS
    return np.concatenate(
        [unigrams[is_letter[keep_mask]], bigrams, bigrams[:-1] | characters[2:]]
    )


def _count_unique(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngrams.sort()
    run_starts = find_run_starts(ngrams)
    return ngrams[run_starts], np.append(run_starts[1:], len(ngrams)) - run_starts


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    return _count_unique(_extract_ngrams(text))


def _count_partition_ngrams(rows: Rows) -> Rows:
    """Yield partial n-gram counts per language, flushing whenever the buffer fills up."""
    buffer, buffered_count = defaultdict(list), 0

    def flush() -> Rows:
        while buffer:
            language, ngrams = buffer.popitem()
            yield language, *_count_unique(np.concatenate(ngrams))

    for language, text in rows:
        buffer[language].append(ngrams := _extract_ngrams(text))
        buffered_count += len(ngrams) + 1
        if buffered_count >= _NGRAMS_PER_FLUSH:
            yield from flush()
            buffered_count = 0
    yield from flush()
