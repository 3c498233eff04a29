"""Tests that license scans detect notices, headers and full texts, and that pruning is lossless."""

import textwrap
from collections import Counter

from tagloom.llm.license_templates import COMMON_TEMPLATES
from tagloom.llm.licenses import scan_licenses
from tests.llm.corpora import (
    collect_multiset,
    build_corpus,
    apply_random_edits,
    assign_doc_ids,
    edge_case_rows,
    generate_words,
)


def get_longest_template(license_id: str) -> str:
    return max(
        (text for spdx_id, text in COMMON_TEMPLATES if spdx_id == license_id), key=len
    )


def test_detects_notices_headers_and_license_files(spark):
    filler = " ".join(generate_words(1, 200))
    header = textwrap.indent(textwrap.fill(get_longest_template("GPL-2.0"), 50), "# ")
    notices = "RELEASED under the MIT licence!\nLicensed under CC BY-NC 4.0."
    # The copyright holder is made up for this test.
    rows = [
        (1, f"{filler}\n{notices}\n{filler}"),
        (2, f"# A tool\n#\n{header}\n\n{filler}"),
        (
            3,
            "Copyright 2020 Nobody\n\n"
            + get_longest_template("MIT").replace("\n", "\n\n"),
        ),
        (4, "The MIT students were released under the bridge.\nLicensed"),
    ]
    results = scan_licenses(build_corpus(spark, rows + edge_case_rows())).collect()
    expected = [(1, "CC-BY-NC-4.0", "MIT"), (2, "GPL-2.0"), (3, "MIT"), (4,)]
    expected += [(doc_id,) for doc_id, _ in edge_case_rows()]
    assert Counter((row.doc_id, *row.licenses) for row in results) == Counter(expected)
    best_matches = {row.doc_id: (row.license, row.dice, row.passage) for row in results}
    assert best_matches[1] == ("CC-BY-NC-4.0", 1, "Licensed under CC BY-NC 4.0.")
    assert 0.95 < best_matches[3][1] < 1 and best_matches[4] == (None, None, None)


def test_detects_inline_notices(spark):
    filler = " ".join(generate_words(1, 40))
    notice = "Released under the MIT License."
    wrapped = notice.replace(" MIT", "\nMIT")
    # The copyright holder is made up for this test.
    rows = [
        (1, "Copyright (c) 2020 Acme Inc. All rights reserved."),
        (2, f"{filler}. {notice}"),
        (3, f'"{filler}?"  {notice} {filler}'),
        (4, f"{filler}\n{notice} {filler}"),
        (5, f"{filler}! {wrapped} {filler}"),
        (6, f"{filler}. Licensed under CC BY 4.0. {filler}"),
        (7, f"{filler}. Licensed under the GNU General Public License, v. 1. {filler}"),
    ]
    results = sorted(scan_licenses(build_corpus(spark, rows)).collect())
    assert [(row.licenses, row.dice, row.passage) for row in results] == [
        (["LicenseRef-All-Rights-Reserved"], 1, "All rights reserved."),
        *[(["MIT"], 1, notice)] * 3,
        (["MIT"], 1, wrapped),
        (["CC-BY-4.0"], 1, "Licensed under CC BY 4.0."),
        ([], None, None),
    ]


def test_distinguishes_licenses_that_differ_by_one_clause(spark):
    spdx_ids = ["BSD-2-Clause", "BSD-3-Clause"]
    # The copyright holder is made up for this test.
    texts = [
        get_longest_template(spdx_id).replace("the copyright holder", "Nobody")
        for spdx_id in spdx_ids
    ]
    files = [f"Copyright 2020 Nobody. {text}".replace(". ", ".\n\n") for text in texts]
    results = scan_licenses(build_corpus(spark, list(enumerate(files)))).collect()
    assert [row.licenses for row in sorted(results)] == [
        [spdx_id] for spdx_id in spdx_ids
    ]


def test_scores_match_brute_force(spark, without_broadcasts):
    def compute_dice(*texts: str) -> float:
        left, right = (
            set(zip(text.split(), text.split()[1:], strict=False)) for text in texts
        )
        return 2 * len(left & right) / (len(left) + len(right))

    template_words = [generate_words(seed, 6 + 3 * seed, 9) for seed in range(12)]
    templates = [
        (f"L{index:02}", " ".join(words)) for index, words in enumerate(template_words)
    ]
    rows = assign_doc_ids(
        [
            apply_random_edits(template_words[seed % 12], seed, 5)[seed % 7 :]
            for seed in range(300)
        ]
    )
    expected = Counter()
    for doc_id, text in rows:
        neg_dice, name = min(
            (-compute_dice(text, template), name) for name, template in templates
        )
        expected[
            (doc_id, name, -neg_dice) if -neg_dice >= 0.6 else (doc_id, None, None)
        ] += 1
    result_df = scan_licenses(build_corpus(spark, rows), templates, 0.6)
    assert collect_multiset(result_df, "doc_id", "license", "dice") == expected


def test_empty_corpus_and_empty_templates(spark):
    assert scan_licenses(build_corpus(spark, [])).collect() == []
    assert (
        scan_licenses(build_corpus(spark, [(1, "All rights reserved")]), [])
        .first()
        .licenses
        == []
    )
