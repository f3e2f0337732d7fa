"""Tests for the license scanner. All license statements are synthetic."""

import random
import re
from re import _parser

import pytest

from holdfast.llm import jobs
from holdfast.llm.license_rules import RULES, Rule
from holdfast.llm.licenses import Detection, scan_licenses, suppress_overlaps
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, read_documents
from tests.support import assert_rows

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_STATEMENTS = {
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
    "SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause) AND Zlib": "bsd-3-clause,gpl-2,zlib",
    "SPDX-License-Identifier: BSD-3-Clause-Clear": "bsd-3-clause-clear",
    "License: Apache-2.0": "apache-2",
    "License: GPL-3.0": "gpl-3",
    "GNU Lesser General Public License (LGPL) v2.1": "lgpl-2.1",
    "Copyright ©2020 Nobody": "copyright",
    "It isn't released under the GNU General Public License version 3, but under the ISC license.": "isc",
    "No longer distributed under the terms of the Apache License, and not licensed under CC BY-SA.": "",
    "Licensed under the Apache License,\n * Version 2.0": "apache-2",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License version 3": "lgpl-3",
    "GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": "agpl-3",
    "Dual: GPLv2 or the Mozilla Public License, v. 2.0": "gpl-2,mpl-2",
    "the 3-clause BSD license": "bsd-3-clause",
    "Redistribution and use in source and binary forms is allowed. "
    "Neither the name of us may be used to endorse or promote": "bsd-3-clause",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "Attribution - Pas d’Utilisation Commerciale": "cc-by-nc",
    "CC BY 4.0": "cc-by",
    "CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "© 2024 Nobody. Alle Rechte vorbehalten.": "all-rights-reserved,copyright",
    "This is not in the public domain, and not licensed under the GPL.": "",
    "Er kam mit dem Zug; a permit license, an apache helicopter.": "",
}


def expected_base_findings(doc_id, text):
    words = brute_force.extract_normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def generate_matching_text(rng, parsed_pattern):
    """Generate a random string that matches a parsed regular expression."""
    parts = []
    for opcode, value in parsed_pattern:
        if opcode is _parser.LITERAL:
            parts.append(chr(value))
        elif opcode is _parser.CATEGORY:
            parts.append("7")
        elif opcode is _parser.IN:
            parts.append(generate_matching_text(rng, [rng.choice(value)]))
        elif opcode is _parser.BRANCH:
            parts.append(generate_matching_text(rng, rng.choice(value[1])))
        elif opcode is _parser.SUBPATTERN:
            parts.append(generate_matching_text(rng, value[-1]))
        else:
            min_count, max_count, body = value
            parts += [
                generate_matching_text(rng, body)
                for _ in range(rng.randint(min_count, min(max_count, min_count + 2)))
            ]
    return "".join(parts)


def generate_rule_examples():
    rng = random.Random(1)
    return sorted(
        {
            (generate_matching_text(rng, _parser.parse(rule.pattern)), rule.label or "")
            for rule in RULES * 20
        }
    )


def test_every_rule_produces_its_label_without_being_suppressed(spark):
    examples = generate_rule_examples()
    rows = scan_licenses(
        create_documents_df(spark, enumerate(text for text, _ in examples))
    ).collect()
    actual = [
        (row.text, ",".join(sorted({detection.label for detection in row.detections})))
        for row in rows
    ]
    assert set(actual) - set(examples) == set()


def test_keyword_prefilter_matches_exhaustive_scan(spark):
    rng = random.Random(2)
    examples = [text for text, _ in generate_rule_examples()]
    texts = [
        rng.choice([" ", ",\n", " - "]).join(rng.sample(examples, 6))
        for _ in range(300)
    ]
    patterns = [
        (rule, re.compile(f"(?<= )({rule.pattern})(?= )".encode())) for rule in RULES
    ]
    for row in scan_licenses(create_documents_df(spark, enumerate(texts))).collect():
        words = f" {' '.join(brute_force.extract_normalized_words(row.text))} ".encode()
        all_detections = [
            Detection(
                words[:start].count(b" ") - 1,
                words[:end].count(b" "),
                rule.label,
                rule.priority,
            )
            for rule, pattern in patterns
            for start, end in (
                match.span(pattern.groups) for match in pattern.finditer(words)
            )
        ]
        assert list(map(tuple, row.detections)) == suppress_overlaps(all_detections)


def test_statements_get_most_specific_label(spark):
    rows = scan_licenses(
        create_documents_df(spark, enumerate(LICENSE_STATEMENTS))
    ).collect()
    assert {row.text: row.labels for row in rows} == LICENSE_STATEMENTS
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)


def test_base_findings_match_brute_force(spark):
    edge_cases = [
        "cc cc by nc CC-BY-NC",
        "not released under the MIT license",
        "cc by ncé",
        "apache license version 20",
        "cc by",
        "nc",
    ]
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *LICENSE_STATEMENTS,
                *edge_cases,
                "word " * 300_000 + "cc by nc " * 5000,
            ]
        )
    )
    scanned_df = scan_licenses(create_documents_df(spark, docs))
    assert_rows(
        scanned_df.select(*expected_base_findings(0, "")),
        [expected_base_findings(*doc) for doc in docs],
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in scanned_df.collect()
    )


def test_containment_and_priority_resolve_overlaps():
    outer = Detection(0, 6, "outer", 10)
    inner = Detection(2, 4, "inner", 90)
    assert suppress_overlaps([inner, outer]) == [outer]
    low = Detection(0, 3, "weak", 10)
    high = Detection(2, 5, "strong", 20)
    tied = Detection(4, 7, "equal", 20)
    assert suppress_overlaps([low, high, tied]) == [high, tied]
    first = Detection(0, 3, "first", 5)
    second = Detection(0, 3, "second", 5)
    disjoint = Detection(3, 4, "apart", 1)
    assert suppress_overlaps([first, second, disjoint]) == [first, disjoint]
    assert suppress_overlaps([inner, Detection(1, 4, None, 100)]) == []


def test_every_rule_alternative_contains_its_keyword():
    def requires_keyword(keyword, pattern):
        def collapse_group(match):
            return (
                f" {keyword} "
                if not match[2] and requires_keyword(keyword, match[1])
                else " "
            )

        while "(" in pattern:
            pattern = re.sub(
                r"\(\?(?::|P<at>)([^()]*)\)([?{]?)", collapse_group, pattern
            )
        return all(keyword in alternative.split() for alternative in pattern.split("|"))

    assert not requires_keyword("b", "a (?:b )?c") and not requires_keyword(
        "b", "(?:a|b) c"
    )
    assert (
        len(RULES) >= 200
        and [rule for rule in RULES if not requires_keyword(rule.keyword, rule.pattern)]
        == []
    )


def test_rule_runs_only_when_keyword_is_present(spark):
    docs_df = create_documents_df(
        spark, [(1, "house terms"), (2, "house terms, see gate")]
    )
    rows = (
        scan_licenses(docs_df, [Rule("house", 40, "gate", "house terms")])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.labels, row.score, row.detections) for row in rows] == [
        ("", 0, []),
        ("house", 0.4, [(0, 2, "house", 40)]),
    ]
    with pytest.raises(ValueError, match="one word"):
        scan_licenses(docs_df, [Rule("house", 40, "two words", "two words")])


def test_document_licenses_job(spark, medium_data):
    scanned_df = jobs.document_licenses(spark, medium_data)
    assert_rows(
        scanned_df.select(*expected_base_findings(0, "")),
        [expected_base_findings(*doc) for doc in read_documents(medium_data)],
    )
    assert {"mit", "apache-2", "cc-by-nc", "gpl-3"} <= {
        row.labels for row in scanned_df.collect()
    }
