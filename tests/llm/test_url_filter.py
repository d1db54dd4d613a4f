from __future__ import annotations

import random
import re

import pyarrow as pa

from churnline.llm.queries import URL_RULES
from churnline.llm.url_filter import classify_urls, rule_table
from tests.llm.support import make_corpus
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def _make_pages(spark, rows):
    return make_corpus(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def brute_force_match_url(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_nested_rules_match_brute_force(spark, at_both_sizes):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("ab/\U0010ffff", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path()[: n % 5])
        for n in range(300)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?a/b', '#a'])}"
        for _ in range(400)
    ]
    rows = list(enumerate(urls + urls[:1] * 200))
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*rules)), ["verdict", "host", "path"])
    )
    classified_df = classify_urls(_make_pages(spark, rows), rules_df).drop("decided_by")
    assert collect_sorted_rows(classified_df) == [
        (page_id, *brute_force_match_url(url, rules)) for page_id, url in rows
    ]


def test_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/" + "x" * 100_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "example.net/en/", "", "", None, "allow"),
        (
            3,
            "X://M.Example.NET/en/X?a://b",
            "m.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        (4, "http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (4, "http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            None,
            "http://É.example.com/de/\n",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        (5, "http://internet/", "internet", "/", None, "allow"),
        (6, "http://a.net?x", "a.net", "", None, "block"),
        (7, "http://me@a.net.:80/", "me@a.net.:80", "/", None, "block"),
        (8, f"x://{long_host}{long_path}", long_host, long_path, "net/", "block"),
    ]
    classified_df = classify_urls(
        _make_pages(spark, [case[:2] for case in cases]), rule_table(spark, URL_RULES)
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(classified_df)
    )
    assert_same_rows(
        collect_sorted_rows(classified_df.drop("decided_by")),
        [(case[0], *case[2:]) for case in cases],
    )


def test_empty_pages_or_rules(spark):
    assert (
        classify_urls(_make_pages(spark, []), rule_table(spark, URL_RULES)).count() == 0
    )
    classified_df = classify_urls(
        _make_pages(spark, [(1, "http://a.net/")]), rule_table(spark, []), "block"
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [(None, "block")]
