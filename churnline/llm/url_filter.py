"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing the host labels turns the rule `example.net/en/` into the key prefix `net.example?/en/`,
which defines a key interval. These intervals are either nested or disjoint. A sweep over their
sorted endpoints tracks the stack of active rules; URL keys are merged into the same sort order, and
each matches the rule on top. Both sides can be any size: only one carry value per range partition
is broadcast, and a URL is never paired with more than one rule per parent domain.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.operators.sequences import OrderedGroups, max_aggregate, total
from churnline.workspace import write_scratch_table

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
_BEFORE_ALL_URLS = -1


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a few (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `decided_by` for each row of `pages`.

    The host runs from the first `://` in `url` to `/`, `?` or `#`, with A-Z lowercased, and the
    path from there to `?` or `#`. Both are empty for a null URL or one without `://`.

    `rules` has `verdict`, `host` and `path`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. `rule` is the longest match; ties go to the longer host, then to
    `block`. Rules without a host or verdict are ignored, and a null path matches every path.

    If no rule matches the raw URL, it is retried in canonical form (no userinfo, port or trailing
    dot, and `/` for an empty path) so that these variants can't bypass a rule. If there is still no
    match, the verdict is `default`. `decided_by` names the deciding rule for either form. Duplicate
    rows and null ids are preserved, URLs can be any length, and other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _URL, 1)).alias("host"),
        F.regexp_extract(url, _URL, 2).alias("path"),
        F.monotonically_increasing_id().alias("row"),
    )
    urls = write_scratch_table(parsed, "urls")
    active_rules = write_scratch_table(_active_rules_by_key(rules), "url-rule-stack")
    max_labels = active_rules.agg(F.max("top.labels")).first()[0] or 1

    endpoints = active_rules.withColumn("row", F.lit(_BEFORE_ALL_URLS).cast("long"))
    merged = _lookup_keys(urls, max_labels).unionByName(
        endpoints, allowMissingColumns=True
    )
    last_endpoint = max_aggregate(
        F.when(F.col("row") == _BEFORE_ALL_URLS, F.struct("key", "top"))
    )
    scanned = OrderedGroups(merged, [], ["key", "row"]).preceding(
        merged, passed=last_endpoint
    )
    matches = scanned.filter(
        (F.col("row") != _BEFORE_ALL_URLS) & F.col("passed.top").isNotNull()
    )
    best_matches = matches.groupBy("row").agg(
        F.max(F.struct("as_written", "passed.top")).alias("best")
    )
    return urls.join(best_matches, "row", "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.as_written"), F.col("best.top.name")).alias("rule"),
        F.coalesce("best.top.verdict", F.lit(default)).alias("verdict"),
        F.col("best.top.name").alias("decided_by"),
    )


def _active_rules_by_key(rules: DataFrame) -> DataFrame:
    """Return each interval endpoint `key` with the rule on `top` of the stack from that point.

    The stack height is the running sum of pushes and pops. After a pop, the active rule is the
    one most recently pushed at the resulting height.
    """
    events = write_scratch_table(_interval_events(rules), "url-rule-ends")
    running_sums = OrderedGroups(events, [], ["key"]).preceding(
        events, below=total(F.col("step"))
    )
    heights = running_sums.select(
        *events.columns, (F.col("below") + F.col("step")).alias("height")
    )
    heights = write_scratch_table(heights, "url-rule-heights")
    pushed_rule = F.when(F.col("step") > 0, F.struct("key", "rule"))
    scanned = OrderedGroups(heights, ["height"], ["key"]).preceding(
        heights, uncovered=max_aggregate(pushed_rule)
    )
    return scanned.select(
        "key", F.coalesce(pushed_rule, "uncovered")["rule"].alias("top")
    )


def _interval_events(rules: DataFrame) -> DataFrame:
    """Return start and end events per distinct rule. Greater `rule` structs take precedence."""
    distinct_rules = (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )
    name = F.concat("host", "path")
    labels = _reversed_labels(F.col("host"))
    rule = F.struct(
        F.length(name).alias("length"),
        F.size(labels).alias("labels"),
        name.alias("name"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    start_key = _key(labels, F.col("path"))
    # 0xFF never occurs in UTF-8, so this sorts just after all keys prefixed with `start_key`.
    end_key = F.concat(start_key, F.lit(b"\xff"))
    events = F.stack(F.lit(2), start_key, F.lit(1), end_key, F.lit(-1))
    return distinct_rules.select(rule.alias("rule"), events.alias("key", "step"))


def _lookup_keys(urls: DataFrame, max_labels: int) -> DataFrame:
    """Build a key per URL form (raw, canonical) and parent domain of up to `max_labels` labels."""
    raw = F.struct("host", "path")
    canonical_host = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    canonical_path = F.when(F.col("path") == "", "/").otherwise(F.col("path"))
    canonical = F.struct(canonical_host.alias("host"), canonical_path.alias("path"))
    variants = urls.select(
        "row", F.posexplode(F.array_distinct(F.array(raw, canonical)))
    )
    labels = _reversed_labels(F.col("col.host"))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    return variants.withColumn("depth", F.explode(depths)).select(
        _key(F.slice(labels, 1, F.col("depth")), F.col("col.path")).alias("key"),
        "row",
        (F.col("pos") == 0).alias("as_written"),
    )


def _key(reversed_labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(reversed_labels, "."), F.lit("?"), path).cast("binary")


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
