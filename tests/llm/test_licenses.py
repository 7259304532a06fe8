"""Test pruned license matching against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from collections import Counter
from fractions import Fraction

import pytest

from hpcledger.llm.license_templates import (
    LICENSE_NAME_PATTERN,
    LICENSE_QUALIFIER_PATTERN,
    TEMPLATES,
)
from hpcledger.llm.licenses import find_license_matches, scan_licenses
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


def bigrams(text):
    tokens = re.findall("[a-z0-9]+", text.lower())
    return Counter(zip(tokens, tokens[1:]))


def terms(text):
    normalised = " ".join(re.findall("[a-z0-9]+", text.lower()))
    return [
        set(re.findall(pattern, normalised))
        for pattern in (LICENSE_NAME_PATTERN, LICENSE_QUALIFIER_PATTERN)
    ]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_pruned_matching_equals_brute_force_on_noisy_templates(spark, threshold):
    rng, texts = random.Random(0), []
    for _, template in TEMPLATES[::3] + TEMPLATES[-14:] * 6:
        tokens = [
            word
            for word in re.findall("[a-z0-9]+", template.lower())
            if rng.random() > 0.05
        ]
        tokens = tokens[: int(len(tokens) * rng.uniform(0.6, 1.2))]
        texts.append(
            f"{' '.join(tokens)} {generate_text(rng.randrange(len(tokens) // 3 + 1))}"
        )
    template_features = [
        (name, bigrams(template), *terms(template)) for name, template in TEMPLATES
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        doc_bag, (names, qualifiers) = bigrams(text), terms(text)
        candidates = [
            (name, bag)
            for name, bag, required_names, required_qualifiers in template_features
            if required_names <= names and required_qualifiers == qualifiers
        ]
        neg_scores = [
            (
                -Fraction(2 * (doc_bag & bag).total(), doc_bag.total() + bag.total()),
                name,
            )
            for name, bag in candidates
        ]
        neg_score, name = min(neg_scores, default=(0, None))
        if -neg_score >= Fraction(threshold):
            expected[doc_id] = (name, float(-neg_score))
    actual = collect_by_id(
        find_license_matches(documents(spark, texts), threshold=float(threshold))
    )
    assert {
        doc_id: (row.license, row.dice) for doc_id, row in actual.items()
    } == expected
    assert 30 < len(expected) < len(texts)


def test_detects_notices_in_files_comments_lines_and_sentences(spark):
    bsd_text = max(
        (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
    )
    gpl_text = max((text for name, text in TEMPLATES if name == "GPL-2.0"), key=len)
    texts = [
        "Copyright 2020 A. N. Other\n\n" + bsd_text.replace(". ", ".\n\n"),
        f"# A tool\n#\n{textwrap.indent(textwrap.fill(gpl_text, 60), '# ')}\n#\n{generate_text(400)}",
        f"{generate_text(300_000)}\nRELEASED UNDER THE MIT LICENCE\n{generate_text(20)}",
        f"{generate_text(30)}. Licensed under CC BY-NC 4.0. All rights reserved! {generate_text(30)}",
        "The license of the pilot is under the seat.",
        None,
        "",
    ]
    actual = collect_by_id(
        scan_licenses(with_clashing_columns(documents(spark, texts)))
    )
    assert [actual[doc_id].licenses for doc_id in range(4)] == [
        ["BSD-3-Clause"],
        ["GPL-2.0"],
        ["MIT"],
        ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
    ]
    assert [actual[doc_id][1:] for doc_id in (4, 5, 6)] == [([], None, None)] * 3


def test_distinguishes_similar_notices_of_different_licenses(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    expected = {
        "This work is licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        f"{cc_notice} License.": ["CC-BY-NC-SA-4.0"],
        "Licensed under the GNU Lesser General Public License, version 2.1.": [
            "LGPL-2.1"
        ],
        "SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1"],
        "Copyright 2020 Example Corp, all rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "This project is not licensed under the Apache License, Version 2.0.": [],
        "This project is licensed under the Apache License, Version 1.1.": [],
        "Distributed under the terms of the Eclipse Public License, version 2.0.": [],
    }
    actual = collect_by_id(scan_licenses(documents(spark, expected)))
    assert [actual[doc_id].licenses for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_dice_coefficient_is_exact_for_long_repetitive_license(spark):
    template = generate_text(60_000, vocabulary=150)
    text = f"{template[: len(template) * 9 // 10]} {generate_text(3000, 1, vocabulary=150)}"
    doc_bag = bigrams(text)
    template_bag = bigrams(template)
    dice = (
        2 * (doc_bag & template_bag).total() / (doc_bag.total() + template_bag.total())
    )
    assert scan_licenses(documents(spark, [text]), [("long", template)]).collect() == [
        (0, ["long"], "long", dice)
    ]


def test_handles_ties_duplicate_rows_and_empty_inputs(spark):
    docs = table(spark, [(None, "free for all", "a")] * 2)
    templates = [("b", "Free for all"), ("a", "free, for all"), ("too short", "free")]
    assert scan_licenses(docs, templates).collect() == [(None, ["a"], "a", 1.0)]
    assert scan_licenses(docs, []).collect() == [(None, [], None, None)]
    assert scan_licenses(documents(spark, [])).collect() == []
