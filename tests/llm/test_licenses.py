"""Tests for patience alignment and license detection."""

from importlib.resources import files
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewlake.llm import queries
from dewlake.llm.license_templates import TEMPLATES, LicenseTemplate
from dewlake.llm.licenses import LicenseScanner, scan_licenses
from dewlake.llm.patience import align, longest_increasing_subsequence
from tests.helpers import values
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(TEMPLATES, 0.8)
WORDS = st.lists(st.sampled_from("abcdefgh"), max_size=14)


def names(text):
    return SCANNER.read(pa.array([text]))[0][0]


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force_length(numbers):
    max_length = max(
        size
        for size in range(9)
        for subseq in combinations(numbers, size)
        if list(subseq) == sorted(subseq)
    )
    actual = longest_increasing_subsequence(list(enumerate(numbers)))
    assert len(actual) == max_length and all(
        a[0] < b[0] and a[1] < b[1] for a, b in pairwise(actual)
    )


@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_aligns_words_unique_only_within_a_gap():
    assert align("x of y MID z of w".split(), "p of q MID r of s".split()) == [
        (1, 1),
        (3, 3),
        (5, 5),
    ]


@pytest.mark.parametrize(
    "surround",
    ["{}", random_text(1, 300) + ".\n{}\n" + random_text(2, 300)],
    ids=["alone", "in prose"],
)
def test_each_template_matches_only_its_own_license(surround):
    for template in TEMPLATES:
        assert names(surround.format(template.text)) == [template.license]


def test_detects_reworded_license_and_span_in_code_comment():
    reworded = (
        TEMPLATES[0]
        .text.replace("this software", "the Gadget library")
        .replace("merge, ", "")
        .upper()
    )
    text = "é🙂 code\n# " + reworded.replace("\n", "\n# ") + "\nmore code"
    (match,) = SCANNER.matches(text)
    assert match.license == "MIT" and 0.9 < match.coverage < 1
    assert (
        text[match.start : match.end].startswith("PERMISSION")
        and text[match.end :] == ".\nmore code"
    )


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("Released under the MIT licence", ["MIT"]),
        ("under the GNU General Public License v2.0", ["GPL-2.0"]),
        (
            "under CC BY-NC-SA 4.0. All rights reserved.",
            ["CC-BY-NC-SA-4.0", "LicenseRef-All-Rights-Reserved"],
        ),
        ("She studied at MIT and lost her license under the bridge.", []),
        ("under the GNU General Public License, version 7", []),
        ("Rights are reserved for all.", []),
        (" ".join(reversed(TEMPLATES[0].text.split())), []),
    ],
)
def test_detects_notices_without_false_positives(text, found):
    assert names(text) == found


def read_license_text(name):
    return (files("dewlake.llm") / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


def assert_full_match(name, license_text):
    prefix = f"{random_text(1, 300)}\n"
    suffix = f"\n{random_text(2, 300)}"
    ((match,),) = SCANNER.read(pa.array([prefix + license_text + suffix]))[1]
    unmatched_text = (
        license_text[: match.start - len(prefix)]
        + license_text[match.end - len(prefix) :]
    )
    assert (match.license, match.coverage) == (name, 1) and not any(
        map(str.isalnum, unmatched_text)
    )
    assert len(prefix) <= match.start and match.end <= len(prefix + license_text)


@pytest.mark.parametrize(
    "name",
    ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"],
)
def test_detects_complete_license_file_with_full_span(name):
    assert_full_match(name, read_license_text(name))


def test_detects_apache_license_without_appendix():
    assert_full_match(
        "Apache-2.0", read_license_text("Apache-2.0").partition("APPENDIX")[0]
    )


@pytest.mark.parametrize(
    "name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"]
)
def test_short_license_match_includes_disclaimer(name):
    license_text = max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )
    assert "IN NO EVENT" in license_text
    assert_full_match(name, license_text)


def test_agpl_is_not_misclassified_as_gpl():
    # Synthetic text: the GPL terms without the preamble, under the Affero name.
    terms = (
        read_license_text("GPL-3.0")
        .partition("TERMS AND CONDITIONS")[2]
        .replace("GNU General", "GNU Affero General")
    )
    assert names(f"GNU AFFERO GENERAL PUBLIC LICENSE Version 3 {terms}") == ["AGPL-3.0"]


def test_custom_template_must_contain_its_required_words():
    custom_scanner = LicenseScanner(
        [LicenseTemplate("Maison", "Usage réservé à la maison", "réservé")], 0.8
    )
    assert custom_scanner.read(pa.array(["USAGE RÉSERVÉ À LA MAISON"]))[0] == [
        ["Maison"]
    ]
    with pytest.raises(ValueError, match="own words"):
        LicenseScanner([LicenseTemplate("House", "for the house only", "garden")], 0.8)


def test_handles_edge_case_rows(spark):
    long_text = f"All rights reserved. {random_text(0, 200_000)} All rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (None, "under the MIT License"),
        (None, "under the MIT License"),
        (3, long_text),
    ]
    scanned_df = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    assert values(scanned_df.selectExpr("doc_id", "size(matches) AS n")) == [
        (None, 1),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 2),
    ]
    assert_input_columns_preserved(scanned_df)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_matches_substring_search(spark, data):
    notices = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    actual = collect_by_doc_id(queries.document_licenses(spark, data))
    for row in read(data, "documents"):
        assert actual[row["doc_id"]].licenses == [
            name for name, notice in notices.items() if notice in row["text"]
        ]
