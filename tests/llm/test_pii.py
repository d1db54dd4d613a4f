"""All addresses, numbers and identifiers in this module are synthetic test data."""

from __future__ import annotations

import re

import pytest

from churnline.llm import queries
from churnline.llm.pii import (
    BASE_PARSERS,
    PARSERS,
    Scanner,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.support import (
    make_corpus,
    generate_random_texts,
    make_edge_case_documents,
    read_stored_documents,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def _extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_luhn_valid(digits):
    weighted = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 16 <= len(_extract_digits(t)) <= 19
        and _is_luhn_valid(_extract_digits(t)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pii_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_anchor_scan_matches_regex_reference():
    fragments = [
        *"@.+- ()a_é😀1",
        "b.c",
        "25",
        "300",
        "0",
        "1.2.3",
        "4111 1111",
        "1111 1111",
        "x@y.z",
    ]
    scanner, seen_kinds = Scanner(BASE_PARSERS), set()
    for text in generate_random_texts(fragments, 20_000):
        assert scanner.spans(text) == (expected := find_pii_by_regex(text)), text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    "text, masked",
    [
        ("write to ann [at] example [dot] org now", "write to <SPELLED_EMAIL> now"),
        ("ftp://ann:hunter2@files/x", "ftp://<LOGIN>@files/x"),
        ("http://[2001:db8::1]/a", "http://[<IPV6>]/a"),
        ("Tel: (020) 7946 0000.", "Tel: <LOCAL_PHONE>."),
        ("IBAN GB82 WEST 1234 5698 7654 32 is mine", "IBAN <IBAN> is mine"),
        ("Account no. 1234-5678-90", "Account no. <ACCOUNT>"),
        (
            "SSN: 000-12-3456, passport X1234567",
            "SSN: <NATIONAL_ID>, passport <PASSPORT>",
        ),
        ("😀 a@1.2.3.4 b", "😀 <EMAIL> b"),
        ("IBAN GB83 WEST 1234 5698 7654 32", None),
        ("hotel 2019 2020 2021, on account of 256.1.1.1", None),
    ],
)
def test_context_based_pii_detection_and_masking(text, masked):
    assert Scanner(PARSERS).masked(text) == masked


@pytest.mark.parametrize(
    "text", ["1" * 200_000, "a" * 200_000 + "@", "0" * 9000 + "1.1.1.1"]
)
def test_scans_long_character_runs_in_linear_time(text):
    assert len(Scanner(PARSERS).spans(text)) == text.endswith(".1")


def test_returns_one_row_per_edge_case_document(spark):
    rows = [*make_edge_case_documents(), (1, "word " * 100_000 + "end@example.org")]
    documents_df = make_corpus(spark, rows)
    result = find_personal_data(documents_df).collect()
    actual = [(row.doc_id, str([*map(tuple, row.spans)])) for row in result]
    assert_same_rows(
        actual, [(doc_id, str(find_pii_by_regex(text))) for doc_id, text in rows]
    )

    masked_df = mask_personal_data(documents_df)
    assert masked_df.columns == documents_df.columns
    expected = [*make_edge_case_documents(), (1, "word " * 100_000 + "<EMAIL>")]
    assert_same_rows(collect_sorted_rows(masked_df, "doc_id", "text"), expected)


def test_empty_table_and_invalid_utf8(spark):
    assert find_personal_data(make_corpus(spark, [])).count() == 0
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'FF2061406F2E6B' AS string) AS text"
    )
    assert find_personal_data(invalid_utf8_df).first().spans == [("email", 2, 7)]


def test_report_matches_reference_on_sample_data(spark, data_root):
    report_df = queries.personal_data(spark, str(data_root / "sf0.001"))
    assert get_physical_plan(report_df).count("ArrowEvalPython") == 1
    expected = [
        (doc_id, ",".join(":".join(map(str, span)) for span in find_pii_by_regex(text)))
        for doc_id, text in read_stored_documents(data_root / "sf0.001")
    ]
    assert collect_sorted_rows(report_df, "doc_id", "spans") == sorted(expected)
