import re
from random import Random
from re import _constants, _parser

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, create_docs_df
from wherewhen.llm.license_rules import NAME, RULES, TAG, parse_rules
from wherewhen.llm.licenses import scan_licenses
from wherewhen.llm.queries import license_labels

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
PATTERNS = [re.compile(f"(?<= )(?:{rule.pattern})(?= )", re.ASCII) for rule in RULES]

# Synthetic license notices with typical wording, mapped to their expected labels.
NOTICES = {
    "Released UNDER_THE (MIT)\nLicense.": ["mit"],
    "Licensed under the Apache License, Version 2.0; see www.apache.org/licenses/LICENSE-2.0": [
        "apache-2"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License version 3": ["lgpl-3"],
    "GNU Affero General Public Licence v3.0 or any later version": ["agpl-3-or-later"],
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2-or-later"
    ],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "# SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "Use it under the MIT license or under the GPLv2. All rights reserved.": [
        "gpl-2",
        "mit",
        "rights-reserved",
    ],
    "It is not licensed under the MIT License, and is incompatible with the GNU GPL.": [],
    "Ich komme mit dem Apache, submit license plates, cc: bye": [],
    "under the MİT license, under the mit licenseé, under the mit license": [],
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_license_matches(text):
    """Return (start, end, rule, suppressed) tuples, skipping the prefilter and comparing all matches pairwise."""
    normalized = f" {' '.join(split_words(text))} "
    matches = []
    for rule_index, pattern in enumerate(PATTERNS):
        for match in pattern.finditer(normalized):
            start = normalized.count(" ", 0, match.start()) - 1
            matches.append(
                (
                    set(range(start, start + match[0].count(" ") + 1)),
                    RULES[rule_index].priority,
                    rule_index,
                )
            )

    def is_suppressed(span, priority, rule_index):
        overlaps_higher_priority = any(
            span & other
            for other, other_priority, _ in matches
            if other_priority > priority
        )
        same_priority = [
            (other, other_index)
            for other, other_priority, other_index in matches
            if other_priority == priority
        ]
        return overlaps_higher_priority or any(
            other > span or (other == span and other_index < rule_index)
            for other, other_index in same_priority
        )

    return sorted(
        (min(match[0]), max(match[0]) + 1, match[2], is_suppressed(*match))
        for match in matches
    )


def generate_matching_text(nodes, rng):
    """Generate a random string that matches a parsed regular expression."""

    def render_node(opcode, value):
        match opcode:
            case _constants.LITERAL:
                return chr(value)
            case _constants.CATEGORY:
                return "x"
            case _constants.IN:
                return render_node(*rng.choice(value))
            case _constants.BRANCH:
                return generate_matching_text(rng.choice(value[1]), rng)
            case _constants.MAX_REPEAT | _constants.MIN_REPEAT:
                min_count, max_count, subpattern = value
                return "".join(
                    generate_matching_text(subpattern, rng)
                    for _ in range(min(max_count, min_count + rng.randrange(2)))
                )
        return ""

    return "".join(render_node(*node) for node in nodes)


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    parsed = [_parser.parse(rule.pattern) for rule in RULES]
    return sorted(
        {
            (rule_index, generate_matching_text(nodes, rng))
            for rule_index, nodes in enumerate(parsed)
            for _ in range(40)
        }
    )


def collect_license_scan(spark, texts, rules=RULES):
    return sorted(
        scan_licenses(create_docs_df(spark, list(enumerate(texts))), rules).collect()
    )


def test_keyword_prefilter_has_no_false_negatives(examples):
    assert sum(rule.priority != TAG for rule in RULES) > 200
    assert [
        text
        for rule_index, text in examples
        if not PATTERNS[rule_index].search(f" {text} ")
    ] == []
    assert [
        text
        for rule_index, text in examples
        if not set(RULES[rule_index].keywords) & set(split_words(text))
    ] == []


def test_assigns_most_specific_labels(spark):
    rows = collect_license_scan(spark, NOTICES)
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert [row.score for row in rows] == [0.8] * 5 + [
        0.95,
        0.8,
        0.8,
        1,
        1,
        0.8,
        0,
        0,
        0,
    ]


def test_overlap_resolution_matches_brute_force(spark, examples):
    rng = Random(2)
    phrases = list(dict(examples).values())
    texts = [
        " - ".join([phrase, *rng.choices(phrases, k=rng.randrange(6))]).title()
        for phrase in phrases
    ]
    texts += [
        *NOTICES,
        " ".join(phrases),
        "not licensed under " + "gnu lesser general public license v2 1 " * 60,
    ]
    for row in collect_license_scan(spark, texts):
        actual = [
            (match.start, match.end, match.rule, match.suppressed)
            for match in row.detections
        ]
        assert actual == brute_force_license_matches(row.text), row.text


def test_custom_rules_break_ties_by_rule_order(spark):
    rules = parse_rules(
        "first house house rules\nsecond rules (?:house|club) rules", NAME
    )
    assert [
        row.licenses
        for row in collect_license_scan(spark, ["House rules", "club rules"], rules)
    ] == [["first"], ["second"]]


def test_long_texts_are_scanned_in_full(spark):
    trailing_match, many_matches = collect_license_scan(
        spark,
        [generate_text(1, 200_000) + " CC-BY-NC", "under the MIT license " * 20_000],
    )
    assert (
        trailing_match.n_words,
        trailing_match.licenses,
        trailing_match.detections[0].start,
    ) == (200_003, ["cc-by-nc"], 200_000)
    assert [
        match.start for match in many_matches.detections if not match.suppressed
    ] == [*range(0, 80_000, 4)]


def test_edge_case_rows_have_no_licenses_and_preserve_other_columns(odd_docs, no_docs):
    rows = scan_licenses(
        odd_docs.selectExpr("*", "1 AS detections", "2 AS n_words")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and scan_licenses(no_docs).collect() == []
    assert all(
        row.n_words == len(split_words(row.text)) and row.start == "start"
        for row in rows
    )
    assert all((row.detections, row.licenses, row.score) == ([], [], 0) for row in rows)


def test_scan_is_single_pass_without_python_udfs_or_shuffles(spark, small_dir, capsys):
    scan_licenses(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("array_intersect") == 1
    )


def test_detects_base_phrases_in_sample_documents(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in license_labels(spark, medium_dir).collect()
    }
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        row, normalized = (
            rows_by_id.pop(doc["doc_id"]),
            f" {' '.join(split_words(doc['text']))} ",
        )
        matches = [
            (label, match)
            for label, phrase in PHRASES.items()
            for match in re.finditer(f"(?= {phrase} )", normalized)
        ]
        starts = [normalized.count(" ", 0, match.start()) for _, match in matches]
        labels = {label for label, _ in matches}
        assert (row.n_words, row.n_base) == (len(split_words(doc["text"])), len(starts))
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
        assert ("gpl-3" in row.labels) == (
            " general public license version 3 " in normalized
        )
        assert (row.score > 0) == bool(row.labels)
    assert not rows_by_id
