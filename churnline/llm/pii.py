"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at signs, plus signs, digits, URL schemes
and cue words that precede an identifier. A parser for each PII kind then expands its anchor into a
span and validates it, so text without anchors is scanned once and never parsed. No shuffle is
required.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.llm.corpus import document_id, limit_arrow_batches, document_text

Span = tuple[str, int, int]

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Parser:
    """Expands anchors into candidate spans for one kind of PII.

    `right` is matched at the anchor; its optional `value` group captures the span without the cue.
    If `left` is set, the span extends backwards over those characters, and at least one must
    precede the anchor. A candidate that fails `valid` is discarded without retrying its substrings.
    """

    kind: str
    anchors: Sequence[str]
    right: re.Pattern
    valid: Callable[[str], bool] = bool
    left: str = ""

    def expand(
        self, text: str, anchor_start: int, min_start: int
    ) -> tuple[int, int] | None:
        """Return the candidate span at `anchor_start`, if any, bounded below by `min_start`."""
        match = self.right.match(text, anchor_start)
        if not match:
            return None
        start, end = match.span("value" if self.right.groupindex else 0)
        while start > min_start and text[start - 1] in self.left:
            start -= 1
        return None if self.left and start == anchor_start else (start, end)


def _digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character in string.digits]


def _is_ipv4(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        return not ipaddress.IPv6Address(candidate).is_unspecified
    except ValueError:
        return False


def _is_card(candidate: str) -> bool:
    digits = _digits(candidate)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 8 <= len(_digits(candidate)) <= 15


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _cues(*words: str) -> list[str]:
    return [
        variant for word in words for variant in (word, word.capitalize(), word.upper())
    ]


def _compile_cued_pattern(value_pattern: str) -> re.Pattern:
    """Compile a regex for a whole cue word, optional "no." or "number", separators and a value."""
    cue_pattern = r"\b[A-Za-z]{2,9}(?i: no\.?| number)?[ :#.=]{1,3}"
    return re.compile(rf"{cue_pattern}(?P<value>{value_pattern})(?![A-Za-z0-9])")


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_OBFUSCATED_DOMAIN = r"[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+"

# PII detected by format alone.
BASE_PARSERS = (
    Parser("email", ["@"], re.compile(f"@{_DOMAIN}"), left=_LOCAL_PART_CHARS),
    Parser(
        "ip", string.digits, re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ipv4
    ),
    Parser("card", string.digits, re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    Parser("phone", ["+"], re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)

# PII detected only next to a URL scheme or a cue word.
CUED_PARSERS = (
    Parser(
        "spelled_email",
        ["[at]", " [at]", "(at)", " (at)"],
        re.compile(rf" ?[\[(]at[\])] ?{_OBFUSCATED_DOMAIN}"),
        left=_LOCAL_PART_CHARS,
    ),
    Parser("login", ["://"], re.compile(r"://(?P<value>[^\s/?#@:]+:[^\s/?#@]+)@")),
    Parser(
        "ipv6", ["://["], re.compile(r"://\[(?P<value>[0-9A-Fa-f:.]{2,45})\]"), _is_ipv6
    ),
    Parser(
        "local_phone",
        _cues("tel", "phone", "mobile", "fax"),
        _compile_cued_pattern(r"\(?[0-9][ ().0-9-]{5,20}[0-9]"),
        _is_phone,
    ),
    Parser(
        "iban",
        _cues("iban"),
        _compile_cued_pattern(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _is_iban,
    ),
    Parser(
        "account",
        _cues("account", "acct"),
        _compile_cued_pattern(r"[0-9](?:[ -]?[0-9]){8,19}"),
    ),
    Parser(
        "national_id",
        _cues("ssn"),
        _compile_cued_pattern(r"[0-9]{3}-?[0-9]{2}-?[0-9]{4}"),
    ),
    Parser(
        "passport", _cues("passport"), _compile_cued_pattern(r"[A-Z]{0,3}[0-9]{6,9}")
    ),
)

PARSERS = BASE_PARSERS + CUED_PARSERS


def find_personal_data(
    documents: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Return `doc_id` and PII `spans` for every input row, including duplicates and null ids.

    Each span has a kind, a start and an exclusive end, in code points. Spans are sorted by parser
    order, then by start, and spans of the same kind never overlap. A null or empty text has no
    spans, and long texts are never truncated.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(parsers)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], _ARROW_SPANS_TYPE
            )

    limit_arrow_batches(documents.sparkSession)
    return documents.select(document_id(), find_spans(document_text()).alias("spans"))


def mask_personal_data(
    documents: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are merged and use the first span's tag. A null text stays null.
    """

    @F.arrow_udf("string")
    def mask_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(parsers)
        for texts in batches:
            yield pa.array(
                [scanner.masked(text.as_py()) for text in texts], pa.string()
            )

    limit_arrow_batches(documents.sparkSession)
    return documents.withColumn("text", F.coalesce(mask_texts(document_text()), "text"))


class Scanner:
    """Finds anchors with an Aho-Corasick automaton and dispatches each to its parsers."""

    def __init__(self, parsers: Sequence[Parser]):
        self._parsers = parsers
        indices_by_anchor = defaultdict(list)
        for index, parser in enumerate(parsers):
            for anchor in parser.anchors:
                indices_by_anchor[anchor].append(index)
        self._anchors = ahocorasick.Automaton()
        for anchor, parser_indices in indices_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor) - 1, parser_indices))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        consumed_until = [0] * len(self._parsers)
        matches = []
        for end_index, (end_offset, parser_indices) in self._anchors.iter(text):
            anchor_start = end_index - end_offset
            for index in parser_indices:
                parser = self._parsers[index]
                min_start = consumed_until[index]
                if anchor_start >= min_start and (
                    span := parser.expand(text, anchor_start, min_start)
                ):
                    consumed_until[index] = span[1]
                    if parser.valid(text[slice(*span)]):
                        matches.append((index, *span))
        return [
            (self._parsers[index].kind, start, end)
            for index, start, end in sorted(matches)
        ]

    def masked(self, text: str) -> str | None:
        """Return the masked text, or None if it has no PII, to avoid serializing unchanged text."""
        parts, position = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= position:
                parts += [text[position:start], f"<{kind.upper()}>"]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None
