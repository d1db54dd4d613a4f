"""Incrementally scan all text revisions for secrets, once per distinct text and rule.

Each distinct text (a blob) is identified by its SHA-256, and each rule by a hash of its definition.
A ledger stores the findings per blob and rule version. A run scans only the pairs missing from the
ledger, so duplicates, unchanged texts and unchanged rules only need to be hashed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.functions.text import digest
from churnline.llm.batches import sizes_to_offsets, utf8_bytes
from churnline.llm.corpus import document_text
from churnline.model.load import Load
from churnline.operators.joins import prepare_build_side, lookup_join
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.workspace import write_scratch_table

_ENTRY_SCHEMA = (
    "blob binary, versions array<string>,"
    " findings array<struct<version: string, start: long, end: long>>"
)
_ARROW_FINDINGS_TYPE = pa.list_(
    pa.struct({"version": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    Reports the leftmost non-overlapping matches of `pattern` whose capture `group` has at least
    `min_length` characters. The pattern must be compatible with both `re` and RE2, which is used
    to prefilter out texts with no match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Generic secret patterns, regardless of provider.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Published key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/-]{24,}=*"),
    Rule("service_token", r"\b(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}"),
)

RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A persistent log of scanned blobs and their findings. Stores offsets, never secret values.

    Each run's entries are committed atomically, so a failed run is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = IncrementalDataset(StoragePath(spark, path), _ENTRY_SCHEMA)
        self._folder.location.create_folder()

    def entries(self) -> DataFrame:
        """Return one row per `blob` scan, with the rule `versions` applied and their `findings`."""
        return self._folder.read()

    def unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Filter distinct `blobs` to those with at least one rule still pending.

        To keep rows narrow, `due` encodes one digit per rule, with 1 meaning pending.
        """
        scanned_versions = F.flatten(F.collect_list("versions")).alias("scanned")
        scanned_blobs = self.entries().groupBy("blob").agg(scanned_versions)
        scanned_flags = (F.array_contains("scanned", rule.version) for rule in rules)
        pending_mask = F.concat(
            *(F.when(is_scanned, "0").otherwise("1") for is_scanned in scanned_flags)
        )
        scan_status = blobs.join(scanned_blobs, "blob", "left").select(
            *blobs.columns, pending_mask.alias("due")
        )
        return scan_status.filter(F.col("due").contains("1"))

    def record(self, entries: DataFrame) -> None:
        self._folder.append(entries, Load())

    def spans(self, rules: Sequence[Rule]) -> DataFrame:
        """Return `blob` and the `spans` for `rules`, for each blob with findings from any rule."""
        findings = F.array_distinct(F.flatten(F.collect_list("findings")))
        matched_entries = self.entries().filter(F.size("findings") > 0)
        return matched_entries.groupBy("blob").agg(
            _as_spans(findings, rules).alias("spans")
        )


def scan_secrets(
    history: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[Rule] = RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Incrementally scan the `text` column, update `ledger`, and return each row's findings.

    `path` names the columns that identify a text's source, such as a file and a revision. Every
    input row, including duplicates and null paths, yields one row with the `path` struct, `blob`
    and `spans`. Spans have a kind, a start and an exclusive end, in code points, and are sorted by
    start, then by rule order. A null or empty text has no spans; long texts are never truncated.
    """
    hashed = history.select(
        F.struct(*path).alias("path"),
        digest(document_text()).alias("blob"),
        document_text(),
    )
    blob_paths = write_scratch_table(hashed.drop("text"), "blob-paths")

    # Read each blob from one representative path so heavily duplicated blobs don't skew the join.
    path_hash = F.xxhash64("path")
    blobs = blob_paths.groupBy("blob").agg(F.min(path_hash).alias("supplier"))
    pending_blobs = write_scratch_table(ledger.unseen(blobs, rules), "unseen-blobs")
    if not pending_blobs.isEmpty():
        candidates = hashed.select("blob", path_hash.alias("supplier"), "text")
        texts = candidates.join(prepare_build_side(pending_blobs), ["blob", "supplier"])
        ledger.record(
            texts.mapInArrow(partial(_scan_batches, rules), _ENTRY_SCHEMA).distinct()
        )

    blob_spans = write_scratch_table(ledger.spans(rules), "blob-spans")
    findings = lookup_join(blob_paths, blob_spans, ["blob"], "left", row_id="path")
    return findings.select(
        "path", "blob", F.coalesce("spans", F.array()).alias("spans")
    )


def _scan_batches(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    versions = [rule.version for rule in rules]
    for batch in batches:
        texts, findings = batch["text"], [[] for _ in range(len(batch))]
        pending_mask = utf8_bytes(batch["due"])[0].reshape(
            len(batch), len(rules)
        ) == ord("1")
        for rule, version, is_pending in zip(rules, versions, pending_mask.T):
            pending_texts = texts if is_pending.all() else texts.filter(is_pending)
            match_indices = pc.indices_nonzero(
                pc.match_substring_regex(pending_texts, rule.pattern)
            )
            for row in np.flatnonzero(is_pending)[match_indices.to_numpy()]:
                findings[row] += [
                    (version, *span) for span in rule.spans(texts[row].as_py())
                ]
        applied_versions = pa.array(versions).take(np.nonzero(pending_mask)[1])
        yield pa.record_batch(
            {
                "blob": batch["blob"],
                "versions": pa.ListArray.from_arrays(
                    sizes_to_offsets(pending_mask.sum(axis=1)), applied_versions
                ),
                "findings": pa.array(findings, _ARROW_FINDINGS_TYPE),
            }
        )


def _as_spans(findings: Column, rules: Sequence[Rule]) -> Column:
    """Convert findings to sorted spans labelled by kind, dropping rule versions not in `rules`."""
    versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def with_rule_index(finding: Column) -> Column:
        rule_index = (
            F.array_position(versions, finding["version"]).cast("int").alias("rule")
        )
        return F.struct(
            finding["start"].alias("start"), rule_index, finding["end"].alias("end")
        )

    def with_kind(span: Column) -> Column:
        kind = F.element_at(kinds, span["rule"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    current_spans = F.filter(
        F.transform(findings, with_rule_index), lambda span: span["rule"] > 0
    )
    return F.transform(F.sort_array(current_spans), with_kind)
