"""Tests for the license scan against a brute-force comparison of all passages and templates."""

import random
import re
import textwrap

import pytest

from reeltally.llm import queries
from reeltally.llm.license_scan import find_license_passages, scan_licenses
from reeltally.llm.license_templates import standard_templates
from tests.llm.brute_force import clean_rows, shingles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_generated_rows,
)
from tests.llm.support import only_native_plans
from tests.support import assert_same_rows, tuples

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def get_full_license_text(license_id):
    return max(
        (text for spdx_id, text in standard_templates() if spdx_id == license_id),
        key=len,
    )


def test_detects_notices_without_false_positives(spark, small_dir):
    expected = [
        (
            doc_id,
            sorted(
                {
                    spdx_id
                    for notice, spdx_id in LICENSE_NOTICES.items()
                    if notice in text
                }
            ),
        )
        for doc_id, text in read_generated_rows(
            small_dir, "documents", "doc_id", "text"
        )
    ]
    result = queries.document_licenses(spark, small_dir).collect()
    assert_same_rows([(row.doc_id, sorted(row.licenses)) for row in result], expected)


def test_handles_full_licenses_short_notices_and_edge_cases(
    spark_at_scale, monkeypatch
):
    spdx_ids = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "LGPL-2.1"]
    rows = [
        (
            doc_id,
            f"{generate_text(1, 500)}\n\n{get_full_license_text(spdx_id)}\n\n{generate_text(2, 500)}",
        )
        for doc_id, spdx_id in enumerate(spdx_ids, 100)
    ]
    rows.append(
        (
            200,
            f"{generate_text(3, 20_000)} RELEASED under the MIT licence! {generate_text(4)}",
        )
    )
    with only_native_plans(monkeypatch):
        result = scan_licenses(
            create_documents_df(spark_at_scale, EDGE_CASE_ROWS + rows)
        )
    expected = [
        (doc_id, spdx_id, 1.0)
        for doc_id, spdx_id in [*enumerate(spdx_ids, 100), (200, "MIT")]
    ]
    expected += [(doc_id, None, None) for doc_id, _ in clean_rows(EDGE_CASE_ROWS)]
    assert_same_rows(result.drop("licenses"), expected)


def test_detects_licenses_wrapped_in_source_comments(spark):
    def embed_as_comment(text, prefix):
        paragraphs = [textwrap.fill(part, 36) for part in text.split("\n\n")]
        header = textwrap.indent("\n\n".join(paragraphs), prefix, lambda line: True)
        return f"{generate_text(1, 300)}\n{prefix}\n{header}\n{prefix}\n{generate_text(2, 300)}"

    notice = f"{generate_text(3, 20)} This project is licensed under the terms of the ISC License."
    cases = [
        ("MIT", get_full_license_text("MIT"), "# "),
        ("GPL-3.0", get_full_license_text("GPL-3.0"), " * "),
    ]
    cases.append(("ISC", notice, "// "))
    rows = [
        (doc_id, embed_as_comment(text, prefix))
        for doc_id, (_, text, prefix) in enumerate(cases)
    ]
    result = scan_licenses(create_documents_df(spark, rows)).drop("licenses")
    assert_same_rows(
        result, [(doc_id, spdx_id, 1.0) for doc_id, (spdx_id, *_) in enumerate(cases)]
    )


def test_detects_notices_inside_longer_sentences(spark):
    # All notices are synthetic test data.
    filler = " ".join(["and so on"] * 100)
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    gpl = "work is licensed under the GNU General Public License, version"
    cases = [
        ("This library is released under the MIT License.", 1.0, ["MIT"]),
        ("Copyright 2020 Acme, all rights reserved.", 1.0, [all_rights_reserved]),
        (f"{filler} this {gpl} 2 {filler}", 1.0, ["GPL-2.0"]),
        (
            f"This {gpl} 3.\n{filler} an older {gpl} 2 {filler}",
            1.0,
            ["GPL-3.0", "GPL-2.0"],
        ),
        (
            f"Released under the ISC License, all rights reserved {filler}",
            1.0,
            ["ISC", all_rights_reserved],
        ),
        (
            f"{filler} {get_full_license_text('MPL-2.0')[:-1]} {filler}",
            1.0,
            ["MPL-2.0"],
        ),
        (
            f"{filler} {get_full_license_text('Unlicense').replace('software', 'code')}",
            0.8,
            ["Unlicense"],
        ),
        (f"This work is licensed under the terms agreed with Acme {filler}", None, []),
        (f"All rights {filler} rights reserved", None, []),
    ]
    result = scan_licenses(
        create_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert sorted(tuples(result.drop("license"))) == expected


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_candidate_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)
    templates = [
        (spdx_id, re.findall(r"\w+", text.lower()))
        for spdx_id, text in standard_templates()
    ]
    template_bigrams = [(spdx_id, shingles(words, 2)) for spdx_id, words in templates]
    rows, expected = [], set()
    for doc_id, (_, words) in enumerate(templates):
        doc_words = words[rng.randrange(1 + len(words) // 2) :] + [
            f"extra{n}" for n in range(doc_id % 5)
        ]
        rows.append((doc_id, " ".join(doc_words)))
        doc_bigrams = shingles(doc_words, 2)
        dice_scores = [
            (
                spdx_id,
                2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams)),
            )
            for spdx_id, bigrams in template_bigrams
        ]
        best_score = max(min_dice, *(score for _, score in dice_scores))
        expected |= {
            (doc_id, spdx_id, score)
            for spdx_id, score in dice_scores
            if score == best_score
        }
    result = find_license_passages(create_documents_df(spark, rows), min_dice=min_dice)
    assert_same_rows(result.select("doc_id", "license", "dice"), expected)


def test_handles_empty_corpus_and_unusable_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    result = scan_licenses(
        create_documents_df(spark, [(1, "word")]), [("A", "word"), ("B", None)]
    )
    assert tuples(result) == [(1, None, None, [])]
