"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Token ids are stored as one binary value of little-endian unsigned 32-bit integers per document,
the format that training data loaders memory-map.
"""

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tagloom.llm.batches import Rows, map_partitions
from tagloom.llm.corpus import select_keyed_docs, to_valid_unicode

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Splits text into pre-tokens. BPE merges never cross a pre-token boundary.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unicode whitespace.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Fast initial split that never breaks a pre-token: at whitespace, and between letters or digits
# and other ASCII characters. Most resulting words are a single pre-token.
_WORD_PATTERN = re.compile(
    rf" ?[^\W_]++(?![^\x00-\x7f])| ?[^{_WHITESPACE_CHARS}]++|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]"
)
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64
_ID_BYTES = 4
_TOKENS_SCHEMA = "doc_id long, n_tokens long, token_ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """Token ``strings`` by id, ``merges`` as (left, right, merged) by rank, and special tokens."""

    strings: pa.BinaryArray
    byte_ids: list[int]
    merges: np.ndarray
    special_ids: dict[str, int]


def load_vocabulary(path: str | os.PathLike | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` unless it is plain byte-level BPE.
    Truncation, padding and post-processing are not applied.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    config = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path.name} is not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    to_bytes = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
    regular_tokens = ids.keys() - special_ids.keys()
    strings = {
        ids[token]: token.translate(to_bytes).encode("latin-1")
        for token in regular_tokens
    }
    strings |= {token_id: token.encode() for token, token_id in special_ids.items()}
    pairs = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    return Vocabulary(
        pa.array(
            [strings.get(token_id, b"") for token_id in range(max(strings) + 1)],
            pa.binary(),
        ),
        [ids[char] for char in alphabet],
        np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        ),
        special_ids,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Null text is treated as empty. Special tokens in the text are recognized, but none are added.
    ``doc_id`` is only passed through, so it may be null or duplicated.
    """
    texts = select_keyed_docs(docs).select("doc_id", to_valid_unicode())
    return map_partitions(
        texts, _build_encoder(docs.sparkSession, vocabulary), _TOKENS_SCHEMA
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, returning ``doc_id`` and ``text``.

    Null ids decode to empty text, unknown ids are skipped, and truncated characters become U+FFFD.
    """
    return map_partitions(
        tokens.select(col("doc_id").cast("long"), "token_ids"),
        lambda rows: (
            (doc_id, _decode_token_ids(ids or b"", vocabulary)) for doc_id, ids in rows
        ),
        "doc_id long, text string",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning the ``encode`` columns plus the ``decoded`` text."""
    encode_rows = _build_encoder(docs.sparkSession, vocabulary)
    return map_partitions(
        select_keyed_docs(docs).select("doc_id", to_valid_unicode()),
        lambda rows: (
            (*row, _decode_token_ids(row[-1], vocabulary)) for row in encode_rows(rows)
        ),
        f"{_TOKENS_SCHEMA}, decoded string",
    )


class MergeRules:
    """BPE merge rules (left, right, merged), given in priority order."""

    def __init__(self, merges: Iterable[Sequence[int]]):
        self.ranks = defaultdict(dict)
        self.results = [None]
        for rank, (left, right, merged) in enumerate(merges, 1):
            self.ranks[left][right] = rank
            self.results.append(merged)

    def apply(self, symbols: Iterable[int]) -> list[int]:
        """Merge adjacent symbols until no rule applies, lowest rank and leftmost first.

        The symbols form a doubly linked list, and a priority queue holds the candidate pairs, with
        rank and position packed into one integer. Entries invalidated by an adjacent merge are
        deleted lazily: a popped entry is skipped if its rank no longer matches ``pair_ranks``.
        """
        ranks, results = self.ranks, self.results
        symbols = [*symbols, None]
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size))
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
        queue = [rank * size + pos for pos, rank in enumerate(pair_ranks) if rank]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, pos = entry // size, entry % size
            if pair_ranks[pos] != rank:
                continue
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[removed]
            prev_pos[right] = pos
            merged = symbols[pos] = results[rank]
            symbols[removed] = pair_ranks[removed] = None
            if pos:
                rank = pair_ranks[left] = ranks[symbols[left]].get(merged)
                if rank:
                    heappush(queue, rank * size + left)
            rank = pair_ranks[pos] = ranks[merged].get(symbols[right])
            if rank:
                heappush(queue, rank * size + pos)
        return [symbol for symbol in symbols if symbol is not None]


class _TokenIdCache(dict):
    """Cache of packed token ids for words and pre-tokens, computed on first access."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.id_of_byte = vocabulary.byte_ids.__getitem__
        self.merged = MergeRules(vocabulary.merges.tolist()).apply
        # Use the tokenizers regex engine so Unicode letter classes match the reference tokenizer.
        self.split = Split(Regex(_PRETOKENIZER_PATTERN), "isolated").pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        if word.removeprefix(" ").isalpha() or len(pretokens := self.split(word)) == 1:
            ids = self.merged(map(self.id_of_byte, word.encode()))
            packed = pack(f"<{len(ids)}I", *ids)
        else:
            packed = b"".join([self[pretoken] for pretoken, _ in pretokens])
        if len(self) >= _MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            for key in list(islice(self, _MAX_CACHED_WORDS // 2, None)):
                del self[key]
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


def _build_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Rows], Rows]:
    special_ids = {
        token: pack("<I", token_id)
        for token, token_id in vocabulary.special_ids.items()
    }
    longest_first = sorted(special_ids, key=len, reverse=True)
    special_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    # Python workers reuse broadcast values across tasks, so only the first task has a cold cache.
    worker_cache = spark.sparkContext.broadcast({})

    def encode_rows(rows: Rows) -> Rows:
        if not worker_cache.value:
            worker_cache.value["words"] = _TokenIdCache(vocabulary)
        encode_word = worker_cache.value["words"].__getitem__
        for doc_id, text in rows:
            ids = b"".join(
                special_ids.get(part)
                or b"".join(map(encode_word, _WORD_PATTERN.findall(part)))
                for part in special_token_pattern.split(text)
            )
            yield doc_id, len(ids) // _ID_BYTES, ids

    return encode_rows


def _decode_token_ids(token_ids: bytes, vocabulary: Vocabulary) -> str:
    ids = np.frombuffer(token_ids, "<u4")
    strings = vocabulary.strings.take(ids[ids < len(vocabulary.strings)])
    # Arrow stores array values contiguously, so the data buffer is already their concatenation.
    return str(strings.buffers()[2][: strings.total_values_length], "utf-8", "replace")


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, otherwise a substitute from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
