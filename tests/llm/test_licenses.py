"""Tests for detecting licenses inserted into texts, and for banded alignment against full alignment."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotledger.llm import queries
from lotledger.llm.license_texts import LICENSE_TEXTS, standard_templates
from lotledger.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

INDEX = TemplateIndex(standard_templates())
MIT = " ".join(LICENSE_TEXTS["MIT"].split())


def scan(text):
    return INDEX.scan(text, 0.8, 16)


def test_detects_every_template_with_correct_license_and_span():
    for name, template in standard_templates():
        text = f"{generate_text(40, 1)}\n{template.upper()}\n{generate_text(40, 2)}"
        [(detected_name, coverage, start, stop)] = scan(text)
        assert (detected_name, coverage, text[start:stop]) == (
            name,
            1.0,
            template.upper().strip(" \n./"),
        )


def test_coverage_is_fraction_of_template_words_matched():
    # The license text is deliberately corrupted.
    tokens = replace_words(MIT, 10, 30).split()
    [(name, coverage, _, _)] = scan(
        " ".join(
            tokens[:20] + generate_text(12, 3).split() + tokens[20:60] + tokens[64:]
        )
    )
    assert (name, coverage) == ("MIT", pytest.approx(1 - 6 / len(INDEX.words[0])))
    assert scan(MIT[: len(MIT) // 2]) == []


def test_notice_requires_exact_match():
    assert (
        scan(
            "Released under the Beer License. Licensed under CC BY-NC 3.0. Some rights reserved."
        )
        == []
    )


def test_reports_every_occurrence():
    names = [
        name
        for name, *_ in scan(
            f"{MIT} {MIT} {'All rights reserved. ' * 3} {LICENSE_TEXTS['BSD-3-Clause']}"
        )
    ]
    assert names == ["MIT"] * 2 + ["LicenseRef-All-Rights-Reserved"] * 3 + [
        "BSD-3-Clause"
    ]


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(2**62, size=500), 4)
    assert (
        np.diff(positions, prepend=-1, append=500).max() <= 4 and len(positions) < 250
    )


def test_wide_band_score_matches_full_alignment():
    rng = random.Random(1)
    for _ in range(200):
        template = rng.choices(range(4), k=12)
        words = rng.choices(range(4), k=20)
        scores = np.zeros((13, 21), int)
        for row, column in np.ndindex(12, 20):
            diagonal = scores[row, column] + (
                2 if template[row] == words[column] else -1
            )
            scores[row + 1, column + 1] = max(
                0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
        assert align(template, words, -12, 20).score == scores.max()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, MIT),
        (3, f"{generate_text(200_000, 4)} {MIT}"),
        (4, MIT),
        (4, MIT),
        (5, generate_text(50, 5)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "licenses", "license_matches", "coverage"
    )
    actual = [
        tuple(row)
        for row in scan_licenses(docs)
        .select("doc_id", "licenses", "coverage")
        .collect()
    ]
    assert actual == [
        (doc_id, ["MIT"] if MIT in (text or "") else [], "coverage")
        for doc_id, text in rows
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert scan_licenses(docs, templates=[]).filter("size(licenses) > 0").isEmpty()


def test_detects_notices_in_sample_corpus(spark, medium_extract):
    notices = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    docs = pq.read_table(f"{medium_extract}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: [
            name for name, notice in notices.items() if notice in doc["text"].lower()
        ]
        for doc in docs
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, medium_extract).collect()
    } == expected
    assert any(expected.values())
