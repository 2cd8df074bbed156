import itertools
import re
from fractions import Fraction
from random import Random

import pytest

from boardpulse.llm import queries
from boardpulse.llm.license_templates import TEMPLATES, LicenseTemplate
from boardpulse.llm.licenses import (
    LICENSE_WORD_PATTERN,
    find_matching_blocks,
    scan_licenses,
    create_templates_df,
)
from tests.comparing import sort_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    table,
)


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [("0.7", 1 << 20), ("0.45", 0)]
)
def test_filtered_block_search_matches_brute_force(spark, threshold, broadcast_bytes):
    rng = Random(6)
    notices = sorted(
        {make_random_text(rng, rng.randint(2, 14), vocabulary=12) for _ in range(25)}
    )
    texts = [
        make_random_text(rng, rng.randrange(150), vocabulary=12)
        + " "
        + rng.choice(notices)
        for _ in range(60)
    ]
    expected = []
    for (doc_id, text), notice in itertools.product(enumerate(texts), notices):
        text_bigrams = list(itertools.pairwise(text.split()))
        notice_bigrams = set(itertools.pairwise(notice.split()))
        for start in range(0, len(text_bigrams), 32):
            containment = Fraction(
                len(notice_bigrams.intersection(text_bigrams[start : start + 64])),
                len(notice_bigrams),
            )
            if containment >= Fraction(threshold):
                expected.append((doc_id, start, notice, float(containment)))
    templates = create_templates_df(
        spark,
        [LicenseTemplate("any", "any", notice) for notice in [*notices, "single", ""]],
    )
    matches = find_matching_blocks(
        make_documents_df(spark, texts), templates, float(threshold), broadcast_bytes
    )
    assert len(expected) > 100
    assert collect_sorted_rows(
        matches.select("doc_id", "first_word", "template", "containment")
    ) == sort_rows(expected)


def test_detects_embedded_notices_and_distinguishes_related_licenses(spark):
    rng = Random(7)
    wrapped_notices = [
        template.text.replace(" the ", "\n * the ") for template in TEMPLATES
    ]
    texts = [
        f"{make_random_text(rng, rng.randrange(90))} {notice} {make_random_text(rng, 40)}"
        for notice in wrapped_notices
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [
        (actual[doc_id]["labels"], actual[doc_id]["score"])
        for doc_id in range(len(texts))
    ] == [(template.label, 1.0) for template in TEMPLATES]


def test_reports_both_notices_from_same_license_family_at_any_distance(spark):
    exact = "Licensed under CC BY 4.0"
    reworded = (
        "Creative Commons Attribution-NonCommercial 4.0 International Public License"
    )
    texts = [
        f"{'x ' * offset}{exact} {'x ' * gap}{reworded}"
        for offset in (0, 30, 61)
        for gap in (0, 20, 50, 300)
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [actual[doc_id]["labels"] for doc_id in range(len(texts))] == [
        "cc-by,cc-by-nc"
    ] * len(texts)


def test_notice_split_across_blocks_does_not_match_related_licenses(spark):
    cases = list(itertools.product(TEMPLATES, range(32, 64)))
    actual = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark, ["x " * offset + template.text for template, offset in cases]
            )
        )
    )
    assert [actual[doc_id]["labels"] for doc_id in range(len(cases))] == [
        template.label for template, _ in cases
    ]


def test_known_examples_and_edge_cases(spark):
    reworded = "Permission is hereby given, free of charge, to any person obtaining a copy of this software and "
    reworded += "associated documentation files"
    cases = {
        "CC-BY-NC; under THE MIT_license, cc by nc": (
            10,
            3,
            0,
            7,
            "cc-by-nc,mit",
            "cc-by-nc,mit",
            1.0,
        ),
        "Apache License version 2. All rights reserved": (
            7,
            1,
            0,
            0,
            "apache-2",
            "all-rights-reserved,apache-2",
            1.0,
        ),
        "thunder the mit licenses, apache license version 20": (
            8,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        "under the M\u0130T license": (4, 0, None, None, "", "", 0.0),
        reworded: (20, 0, None, None, "", "mit", 17 / 19),
        "x " * 100_000
        + "cc by nc": (100_003, 1, 100_000, 100_000, "cc-by-nc", "cc-by-nc", 1.0),
    }
    for text in EDGE_CASE_TEXTS:
        cases[text] = (
            len(re.findall(LICENSE_WORD_PATTERN, (text or "").lower())),
            0,
            None,
            None,
            "",
            "",
            0.0,
        )
    rows = [
        *enumerate(cases),
        (4, reworded),
        (4, "one"),
        (None, reworded),
        (None, "one"),
    ]
    result = scan_licenses(table(spark, rows, "doc_id long, text string"))
    assert collect_sorted_rows(result) == sort_rows(
        (doc_id, *cases[text]) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).count() == 0


def test_query_plan_has_no_python_udfs_or_cross_joins(spark, small_data, stored_plans):
    result = queries.license_labels(spark, small_data)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        physical_plan(result) + "".join(stored_plans),
    )
