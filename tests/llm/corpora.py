"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id_key text_key doc found start end size term position digest score anchor toxic shard "
    "virtual_slot n_words cut bounds copies passage _0 `a.b`"
).split()


def generate_words(seed, length: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(words: list[str], seed, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(50)}"] * rng.randrange(
            2
        )
    return words


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, non-ASCII and very long texts; null, duplicate and extreme ids."""
    shared_text = " ".join(generate_words("shared", 60))
    return [
        (9001, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "Ünï cödé\xa0İ 漢字 😀\x00 <|endoftext|>"),
        (9005, " ".join(generate_words("long", 60_000))),
        (9006, "x" * 100_000),
        (9007, shared_text),
        (9007, shared_text),
        (9007, " ".join(generate_words("other", 60))),
        (2**63 - 1, f"  {shared_text}\n"),
        (None, shared_text),
        (None, None),
        (-5, "one"),
    ]


def build_corpus(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs_df.selectExpr(
        "*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    ).checkpoint()


def assign_doc_ids(texts: list[list[str]]) -> list[tuple]:
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts, strict=True)]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def expected_kept_words(rows: list[tuple], window_size: int) -> list[list[str]]:
    """Return each row's words after removing windows that also occur under a smaller doc id."""
    min_id_by_window, windowed_docs = {}, []
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        windowed_docs.append(
            (doc_id, words, [" ".join(words[i : i + window_size]) for i in starts])
        )
        for window in windowed_docs[-1][2]:
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    retained_words = []
    for doc_id, words, windows in windowed_docs:
        duplicate_starts = [
            i for i, window in enumerate(windows) if min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            pos for i in duplicate_starts for pos in range(i, i + window_size)
        }
        retained_words.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return retained_words


def expected_similarity_clusters(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Cluster rows by Jaccard similarity; return (doc id, shingle count, min id in cluster)."""
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({rows[member][0] for member in cluster} - {None}, default=None),
        )
        for (doc_id, _), shingles, cluster in zip(
            rows, shingle_sets, clusters, strict=True
        )
    ]
