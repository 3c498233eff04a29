"""Tests for BPE encoding and decoding against the tokenizers library, using synthetic text."""

import os
import random
import struct
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tagloom.llm import bpe
from tests.llm.corpora import collect_multiset, build_corpus, edge_case_rows

TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0'.,-07²aéß漢😀", "  ", "'s", "'LL", "the", "aaa"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "_", "\u0301", "\u3000", "\u2167"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_encode_matches_reference_tokenizer_and_round_trips(spark, vocabulary, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(1500)]
    texts.append("".join(f"{chr(n)}'s " for n in range(1, 0x40000, 7) if n >> 11 != 27))
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = Counter()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, len(ids), pack_ids(ids), text or ""] += 1
    docs_df = build_corpus(spark, rows)
    assert collect_multiset(bpe.round_trip(docs_df, vocabulary), "*") == expected
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert collect_multiset(decoded_df, "*") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = random.Random(2)
    sequences = [
        [rng.randrange(limit) for _ in range(20)]
        for limit in (256, 50_257, 60_000) * 30
    ]
    rows = [(n, pack_ids(ids)) for n, ids in enumerate(sequences)]
    tokens_df = spark.createDataFrame(
        [*rows, (-1, None)], "doc_id long, token_ids binary"
    )
    expected = dict(
        enumerate(library.decode_batch(sequences, skip_special_tokens=False))
    )
    assert dict(bpe.decode(tokens_df, vocabulary).collect()) == expected | {-1: ""}


def test_merge_skips_stale_pairs_and_breaks_ties_leftmost_first():
    rules = bpe.MergeRules([(2, 3, 23), (1, 2, 12), (1, 1, 11), (11, 23, 99)])
    assert rules.apply([1, 2, 3]) == [1, 23]
    assert rules.apply([1, 1, 1]) == [11, 1]
    assert rules.apply([1, 1, 2, 3]) == [99]
    assert rules.apply([]) == []


def test_word_cache_is_isolated_per_vocabulary(spark, vocabulary):
    docs_df = build_corpus(spark, [(n, "the other") for n in range(16)])
    vocab_without_merges = replace(vocabulary, merges=vocabulary.merges[:0])
    for vocab, n_tokens in [(vocabulary, 2), (vocab_without_merges, 9)]:
        assert collect_multiset(bpe.encode(docs_df, vocab), "n_tokens") == {
            (n_tokens,): 16
        }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_handles_empty_corpus(spark, vocabulary):
    assert bpe.round_trip(build_corpus(spark, []), vocabulary).collect() == []
