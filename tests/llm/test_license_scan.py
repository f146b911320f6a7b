import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
    random_text,
)
from tests.sql_check import assert_matches_sql
from trusswork.llm.license_scan import LicenseNotice, find_notices
from trusswork.llm.queries import EXACT_LICENSE_NAMES_SQL, license_notices


def normalise_text(text):
    return f" {' '.join(alphanumeric_words(text))} ".encode()


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using dynamic programming."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        row = [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def scan_notices(spark, texts, *notices):
    rows = find_notices(make_documents_df(spark, enumerate(texts)), *notices).collect()
    return [row.notices for row in sorted(rows)]


def test_seeded_search_matches_exhaustive_search(spark):
    rng = random.Random(0)
    notice = LicenseNotice("x", "Licensed under the Apache License", 3)
    texts = []
    for _ in range(400):
        # Deliberately corrupt the notice with random edits.
        chars = list(notice.text)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", " ", "é"])
        texts.append(
            f"{random_text(rng, rng.randint(0, 3))} {''.join(chars)} {random_text(rng, rng.randint(0, 3))}"
        )
    for text, matches in zip(texts, scan_notices(spark, texts, [notice]), strict=True):
        edits = substring_edit_distance(
            normalise_text(notice.text), normalise_text(text)
        )
        assert [match.edits for match in matches] == ([edits] if edits <= 3 else [])
        for match in matches:
            assert (
                substring_edit_distance(
                    normalise_text(notice.text),
                    normalise_text(text[match.start : match.end]),
                )
                <= edits
            )


def test_spans_are_code_point_offsets_into_original_text(spark):
    text = "🙂 Über: (GNU GENERAL\n * PUBLIC -- Licence), all rights reserved"
    (matches,) = scan_notices(spark, [text])
    assert [(m.label, m.edits, m.word, text[m.start : m.end]) for m in matches] == [
        ("gpl", 1, 3, "GENERAL\n * PUBLIC -- Licence"),
        ("proprietary", 0, 6, "all rights reserved"),
    ]


def test_exact_matches_can_overlap_and_require_word_boundaries(spark):
    results = scan_notices(
        spark, ["ha ha ha", "aha ha", "ha", "ha"], [LicenseNotice("x", "ha ha")] * 2
    )
    assert [[match.word for match in matches] for matches in results] == [
        [0, 1],
        [],
        [],
        [],
    ]
    assert scan_notices(spark, ["permit licenses", "submit license forms"]) == [[], []]


def test_matches_license_names_exactly_and_detects_spdx_tags(spark):
    # The misspellings are intentional test data.
    cases = {
        "Released under the MPL license.": {"mpl"},
        "Released undr the MIT licence.": {"mit"},
        "under the LGPL licence": {"lgpl"},
        "all rights reversed": set(),
        "al rights reserved": {"proprietary"},
        "// SPDX-License-Identifier: GPL-3.0-or-later": {"gpl"},
        "# SPDX-Licence-Identifier: CC-BY-SA-4.0": {"cc-by-sa"},
        "SPDX-License-Identifier: ZPL-2.1": set(),
    }
    assert [
        {match.label for match in matches} for matches in scan_notices(spark, cases)
    ] == list(cases.values())


def test_overlapping_notices_keep_closest_matches(spark):
    notices = [
        LicenseNotice("one", "the red house license", 2),
        LicenseNotice("other", "the red mouse license", 2),
    ]
    results = scan_notices(
        spark, ["the red mouse licence", "the red louse license"], notices
    )
    assert [[match.label for match in matches] for matches in results] == [
        ["other"],
        ["one", "other"],
    ]


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(random.Random(1), 200_000)} MIT License"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    result_df = find_notices(
        add_edge_case_columns(make_documents_df(spark, rows), "notices", "n_words")
    )
    assert "Exchange" not in get_executed_plan(result_df) and result_df.count() == len(
        rows
    )
    for row in result_df.collect():
        assert row.n_words == len(alphanumeric_words(row.text))
        assert [(m.word, m.end) for m in row.notices] == (
            [(200_000, len(long_text))] if row.text == long_text else []
        )
    assert scan_notices(spark, []) == []


@pytest.mark.parametrize(
    "notices", [[], [LicenseNotice("x", "gpl", 2)], [LicenseNotice("x", "...")]]
)
def test_rejects_invalid_notices(spark, notices):
    with pytest.raises(ValueError):
        find_notices(make_documents_df(spark, []), notices)


def test_query_preserves_exact_matches_and_adds_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report = license_notices(spark, data_dir)
    assert_matches_sql(
        report.drop("labels", "score"), EXACT_LICENSE_NAMES_SQL, data_dir
    )
    rows = report.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all((0.8 < row.score <= 1) if row.labels else row.score == 0 for row in rows)
    assert any(row.labels != row.base_labels for row in rows)
