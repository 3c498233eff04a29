"""Tests for language and toxicity models on held-out text. All words, toxic or not, are made up."""

import math
import random
import re
from collections import Counter

import pytest

from tagloom.llm.language import identify_languages, train_language_profiles
from tagloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import collect_multiset, build_corpus, edge_case_rows

SYLLABLES = {
    "north": "th er an ing sh",
    "south": "ción ar os ll ña",
    "east": "ко на ст ов ий",
}
TOXIC_WORDS = ("blorp", "znarf", "gwibbet", "fuzzock")
LABEL_SCHEMA = "doc_id long, toxic int, text string"


def generate_text(language: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def rank_ngrams(texts: list[str], profile_size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        normalized = re.sub(
            " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        )
        counts.update(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :profile_size
    ]


def nearest_language(
    text: str | None, rankings: dict, profile_size: int
) -> tuple[str, float]:
    if not (doc_ngrams := rank_ngrams([text or ""], profile_size)):
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(rank - profile.index(g)) if g in profile else profile_size
                for rank, g in enumerate(doc_ngrams)
            ),
            lang,
        )
        for lang, profile in rankings.items()
    )
    return language, 1 - distance / (profile_size * len(doc_ngrams))


def test_predicts_language_with_min_out_of_place_distance(spark):
    training_texts = {
        lang: [generate_text(lang, seed) for seed in range(20)] for lang in SYLLABLES
    }
    training_texts["west"] = training_texts["north"]
    training_rows = [
        (lang, text) for lang, texts in training_texts.items() for text in texts
    ]
    training_rows += [(None, "zzz"), ("mute", None), ("mute", "123")]
    profiles = train_language_profiles(
        spark.createDataFrame(training_rows, "lang string, text string"), 60
    )
    held_out_rows = [
        (n, generate_text(lang, 99, 8).upper()) for n, lang in enumerate(SYLLABLES)
    ]
    rows = [*held_out_rows, (7, "12 + 3"), *edge_case_rows()]
    actual = collect_multiset(
        identify_languages(build_corpus(spark, rows), profiles),
        "doc_id",
        "lang_pred",
        "score",
    )
    rankings = {lang: rank_ngrams(texts, 60) for lang, texts in training_texts.items()}
    assert actual == Counter(
        (n, *nearest_language(text, rankings, 60)) for n, text in rows
    )
    assert {*enumerate(SYLLABLES), (7, "und")} <= {row[:2] for row in actual}


def test_language_identification_handles_empty_inputs(spark):
    profiles = train_language_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    assert identify_languages(
        build_corpus(spark, [(1, "word")]), profiles
    ).collect() == [(1, "und", 0)]
    assert identify_languages(build_corpus(spark, []), profiles).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_profiles(
            spark.range(3).selectExpr("string(id) AS lang", "'a' AS text"), 9, 2
        )


def test_classifies_toxicity_regardless_of_text_length(spark):
    def make_text(doc_id: int) -> str:
        toxic_words = (
            random.Random(doc_id).sample(TOXIC_WORDS, 2) if doc_id % 5 == 0 else []
        )
        return " ".join(
            [
                generate_text(list(SYLLABLES)[doc_id % 3], doc_id, 5 + doc_id % 90),
                *toxic_words,
            ]
        )

    rows = [
        *[(n, make_text(n)) for n in range(400)],
        (401, generate_text("north", 1, 20_000)),
        *edge_case_rows(),
    ]
    labels = [(n, int(n % 5 == 0), "extra") for n in range(300)]
    labels += [
        (0, 0, None),
        (1, None, None),
        (None, 1, None),
        (9001, 0, None),
        (777, 1, None),
    ]
    docs_df = build_corpus(spark, rows)
    model = train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == list(
        range(0, 400, 5)
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        r for r in rows if r[0] not in range(0, 400, 5)
    )


def test_drop_toxic_uses_single_scan_without_shuffle(spark, without_broadcasts, capsys):
    drop_toxic(
        build_corpus(spark, [(1, "fine")]), ToxicityModel([1], [1.0], -3.0)
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Scan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    ("bound", "fewest", "most"), [(100, 75, 125), (1000, 1000, 1000)]
)
def test_samples_labels_only_above_max_labels(spark, bound, fewest, most):
    clean_df = spark.range(1000, numPartitions=2).selectExpr(
        "id AS doc_id", "'a' text", "0 toxic"
    )
    # Without toxic examples the model is just the smoothed prior odds, which give the sample size.
    odds = math.exp(train_toxicity(clean_df, clean_df, max_labels=bound).intercept)
    assert fewest <= round(0.05 / odds - 0.95) <= most


@pytest.mark.parametrize("labels", [[], [(1, 0, None)]])
def test_keeps_all_documents_without_toxic_examples(spark, labels):
    docs_df = build_corpus(spark, [(1, "fine"), (2, None)])
    model = train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert drop_toxic(docs_df, model).count() == 2
    assert score_toxicity(build_corpus(spark, []), model).collect() == []
