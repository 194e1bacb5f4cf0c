"""Test licence detection against brute-force template matching. All notices are synthetic."""

import random
import re
from itertools import pairwise
from textwrap import fill

import pytest

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_df,
    prose,
    read_stored_rows,
)
from tests.tables import physical_plan
from tillroll.llm.licence_templates import TEMPLATES, Template
from tillroll.llm.licences import LicenceScanner, licence_scan

MIT_TEXT, GPL_TEXT, BSD_TEXT = (
    max(
        (template.text for template in TEMPLATES if template.licence == licence),
        key=len,
    )
    for licence in ("MIT", "GPL-2.0", "BSD-2-Clause")
)

# Maps each input text to its expected licences, best match first.
CASES = {
    f"{prose(1)}\nReleased under the MIT License.\n{prose(2)}": ["MIT"],
    f"{prose(1)}. RELEASED  under the *MIT* licence! {prose(2)}": ["MIT"],
    f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY 4.0": ["CC-BY-4.0"],
    "// Distributed under the GPL v2": ["GPL-2.0"],
    "This program is licensed under the GNU General Public License, v. 3.0": [
        "GPL-3.0"
    ],
    "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "Copyright (c) 2020 Example Widgets, all rights reserved": ["All-Rights-Reserved"],
    "All rights reserved.\nAll rights reserved.\nLicensed under the ISC License.": [
        "ISC",
        "All-Rights-Reserved",
    ],
    f"/* Copyright 2020 A. Person\n\n{MIT_TEXT}\n\n{prose(3, 900)}".replace(
        "\n", "\n * "
    ): ["MIT"],
    f"{prose(1)}. Licensed under the Apache\nLicense, Version 2.0. {prose(2)}": [
        "Apache-2.0"
    ],
    fill(
        f"{prose(1)}. {GPL_TEXT.replace(':', ';')} {prose(2)}",
        30,
        subsequent_indent="# ",
    ): ["GPL-2.0"],
    f"{prose(1)}. {BSD_TEXT} {prose(2)}".replace("\n", " "): ["BSD-2-Clause"],
    "Licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
    "This software is released under the MIT License.": ["MIT"],
    f"{prose(1)} licensed under CC BY-NC 3 {prose(2)}".replace(".", ""): [
        "CC-BY-NC-3.0"
    ],
    "so all rights reserved released under the ISC License for now": [
        "ISC",
        "All-Rights-Reserved",
    ],
    "We note that this project is licensed under the Example License for now.": [],
    "Released under the Example License.": [],
    "She was licensed to drive, and all her rights were reserved.": [],
}


def test_detects_notices_and_full_texts_at_any_position(spark):
    rows = (
        LicenceScanner()
        .scan(create_df(spark, enumerate(CASES)))
        .orderBy("doc_id")
        .select("matches.licence")
        .collect()
    )
    assert [row.licence for row in rows] == list(CASES.values())


def test_detects_embedded_multi_paragraph_licence_regardless_of_parts_per_run(spark):
    paragraphs = [prose(seed, 30) for seed in range(30)]
    templates = [Template("Own", "kind", "\n\n".join(paragraphs[10:20]))]
    docs = create_df(spark, [(1, "\n\n".join(paragraphs))])
    assert [
        LicenceScanner(templates, parts_per_run=parts).scan(docs).first().dice
        for parts in (4, 10)
    ] == [1, 1]


def test_each_template_is_its_own_best_match(spark):
    result_df = (
        LicenceScanner()
        .scan(create_df(spark, enumerate(template.text for template in TEMPLATES)))
        .orderBy("doc_id")
    )
    assert result_df.select("licence", "terms", "dice").collect() == [
        (*template[:2], 1) for template in TEMPLATES
    ]


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_size_and_anchor_pruning_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    template_words = [
        prose(size, size).replace(".", "").split() for size in (3, 4, 6, 11, 16, 40, 90)
    ]
    passages = []
    for i in range(400):
        words = [word for word in rng.choice(template_words) if rng.random() > i / 1000]
        passages.append(words + ["extra", "more", "words", "here"][: rng.randrange(5)])
    scanner = LicenceScanner(
        [
            Template(f"L{len(words)}", "kind", " ".join(words))
            for words in template_words
        ],
        threshold,
    )
    rows = (
        scanner.scan(create_df(spark, enumerate(map(" ".join, passages))))
        .orderBy("doc_id")
        .select("dice")
        .collect()
    )

    def compute_dice(a: set, b: set) -> float:
        return 2 * len(a & b) / (len(a) + len(b))

    def compute_max_dice(passage: list[str], words: list[str]) -> float:
        windows = [
            passage[start : start + len(words)]
            for start in range(len(passage) - len(words) + 1)
        ]
        return max(
            compute_dice(set(pairwise(span)), set(pairwise(words)))
            for span in [passage, *windows]
        )

    best_scores = [
        max(compute_max_dice(passage, words) for words in template_words)
        for passage in passages
    ]
    assert [row.dice for row in rows] == [
        score if score >= threshold else None for score in best_scores
    ]


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, medium_tables):
    result_df = licence_scan(spark, medium_tables)
    notice_pattern = re.compile(
        r"^(Licensed|Released|This work is|All rights) ", re.MULTILINE
    )
    expected_ids = {
        doc_id
        for doc_id, text, *_ in read_stored_rows(medium_tables)
        if notice_pattern.search(text)
    }
    assert (
        {row.doc_id for row in result_df.collect() if row.licence}
        == expected_ids
        != set()
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))


def test_edge_case_rows_have_no_licence_and_preserve_other_columns(odd_docs, no_docs):
    rows = (
        LicenceScanner()
        .scan(odd_docs)
        .select("matches", "licence", "terms", "dice", "key")
        .collect()
    )
    assert rows == [([], None, None, None, "own key")] * len(EDGE_CASE_DOCUMENTS)
    assert LicenceScanner().scan(no_docs).collect() == []
