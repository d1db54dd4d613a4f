"""All keys, tokens and passwords in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

from churnline.llm import queries
from churnline.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from tests.llm.support import (
    make_corpus,
    generate_random_texts,
    make_edge_case_documents,
    read_stored_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_secrets_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _collect_spans(df):
    return [(row.path[0], str([*map(tuple, row.spans)])) for row in df.collect()]


def test_scan_matches_regex_reference(spark, tmp_path, at_both_sizes):
    fragments = [
        *"=:\" '😀",
        "Token",
        "API_KEY",
        "ſecret",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "deadbeef",
    ]
    duplicates = [(doc_id, "passwd=0123456789abcdef") for doc_id in range(2000, 2300)]
    long_document = (-1, "word " * 100_000 + "a" * 16)
    rows = [
        *enumerate(generate_random_texts(fragments, 1500)),
        *duplicates,
        long_document,
        *make_edge_case_documents(),
    ]
    findings_df = scan_secrets(
        make_corpus(spark, rows), BlobLedger(spark, tmp_path), BASE_RULES
    )
    assert_same_rows(
        _collect_spans(findings_df),
        [(doc_id, str(find_secrets_by_regex(text))) for doc_id, text in rows],
    )


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    ledger = BlobLedger(spark, tmp_path)

    def count_scanned_pairs():
        return sum(len(entry.versions) for entry in ledger.entries().collect())

    initial_rows = [(1, "a" * 16), (2, "a" * 16), (3, "clean")]
    scan_secrets(make_corpus(spark, initial_rows), ledger, BASE_RULES)
    assert count_scanned_pairs() == 2 * 3

    history_df = make_corpus(spark, [*initial_rows, (4, "a" * 16), (5, "b" * 20)])
    findings_df = scan_secrets(history_df, ledger, BASE_RULES)
    assert count_scanned_pairs() == 3 * 3
    assert collect_sorted_rows(
        findings_df.filter("size(spans) = 1"), "path.doc_id"
    ) == [(1,), (2,), (4,), (5,)]

    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=20)]
    findings_df = scan_secrets(
        history_df, ledger, stricter_rules, path=["doc_id", "path"]
    )
    assert count_scanned_pairs() == 3 * 3 + 3
    assert collect_sorted_rows(findings_df.filter("size(spans) > 0"), "path.*") == [
        (5, "extra")
    ]


def test_detects_well_known_secret_formats(spark, tmp_path):
    text = "-----BEGIN RSA PRIVATE KEY----- Bearer " + "x" * 30 + " ghp_" + "X" * 36
    (row,) = scan_secrets(
        make_corpus(spark, [(1, text)]), BlobLedger(spark, tmp_path)
    ).collect()
    assert [span.kind for span in row.spans] == [
        "private_key",
        "bearer",
        "service_token",
    ]


def test_empty_table(spark, tmp_path):
    assert (
        scan_secrets(make_corpus(spark, []), BlobLedger(spark, tmp_path)).count() == 0
    )


def test_report_matches_reference_on_sample_data(spark, data_root):
    expected = []
    for doc_id, text in read_stored_documents(data_root / "sf0.001"):
        spans = find_secrets_by_regex(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(
        queries.secret_findings(spark, str(data_root / "sf0.001"))
    ) == sorted(expected)
