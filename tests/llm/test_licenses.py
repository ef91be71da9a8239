import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partsflow.llm import queries
from partsflow.llm.batches import flatten_bytes
from partsflow.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from partsflow.llm.licenses import compile_templates, scan_licenses
from partsflow.llm.words import ALPHANUMERIC_LOWER, split_words
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents, prose, load_texts


def matches(templates, *texts: str) -> list[tuple]:
    words = split_words(*flatten_bytes(pa.array(texts)), ALPHANUMERIC_LOWER)
    starts, ends, labels = compile_templates(templates).find(words)
    return list(zip(starts.tolist(), ends.tolist(), labels.to_pylist()))


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the MIT License.", ["mit"]),
        (
            "This small library is distributed under the terms of the\n * MIT licence",
            ["mit"],
        ),
        ("Not released under an MIT License.", []),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3"],
        ),
        (
            "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1",
            ["lgpl-2.1"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
    ],
)
def test_notices_match_only_with_required_wording(text, labels):
    assert [label for _, _, label in matches(NOTICES, text)] == labels


@settings(max_examples=300, deadline=None)
@given(st.text("abcdx", max_size=14))
def test_automaton_matches_equivalent_regex(letters):
    markup = (
        "<<beginOptional>>d<<endOptional>> a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> "
        '<<var;name="gap";match=".{1,2}">> <<var;name="end";match="c|d a">>'
    )
    spans = [(start, end) for end in range(len(letters) + 1) for start in range(end)]
    accepted = [
        (start, end)
        for start, end in spans
        if re.fullmatch("d?a(bc?)?.{1,2}(c|da)", letters[start:end])
    ]
    min_start_by_end = {end: start for start, end in reversed(accepted)}
    max_end_by_start = {start: end for end, start in sorted(min_start_by_end.items())}
    assert [
        match[:2]
        for match in matches([LicenseTemplate("t", markup)], " ".join(letters))
    ] == sorted(max_end_by_start.items())


def test_matches_do_not_cross_document_boundaries():
    assert matches(PHRASES, "all rights", "reserved c", "c by", "cc by") == [
        (6, 8, "cc-by")
    ]


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>>a",
        "a<<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        'a <<var;match=".*">>',
        "<<what>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        compile_templates([LicenseTemplate("t", markup)])


def test_scans_every_edge_case_row_without_a_shuffle(spark):
    long_text = prose(1, 300_000) + " ALL rights\nReserved"
    texts = [*EDGE_CASE_TEXTS, long_text, "CC-BY cc_by", "CC-BY cc_by", "cc byé"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 101, 101, None]
    scanned_df = scan_licenses(documents(spark, texts, ids))
    assert_same_rows(
        scanned_df.select("doc_id", "n_words", "matches.first_word", "labels", "score"),
        [
            (doc_id, len(brute_force.terms(text)), [], [], 0.0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ]
        + [(100, 300_003, [300_000], ["reserved"], 3 / 300_003), (None, 2, [], [], 0.0)]
        + [(101, 4, [0, 2], ["cc-by"], 1.0)] * 2,
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_scan_query_finds_all_literal_phrase_occurrences(spark, medium_folder):
    results_by_id = index_by_id(queries.license_scan(spark, medium_folder))
    for doc_id, text in load_texts(spark, medium_folder).items():
        words, row = brute_force.terms(text), results_by_id[doc_id]
        labels_by_start = {
            start: label
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        assert row[1:5] == (
            len(words),
            len(labels_by_start),
            min(labels_by_start, default=None),
            max(labels_by_start, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(labels_by_start.values())))
        assert (
            set(labels_by_start.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )
        assert ("mit" in row.labels.split(",")) == (
            "Released under the MIT License" in text
        )
