"""Strict JSON validation and parsing for string columns.

The accepted grammar is standard JSON plus the numbers NaN, Infinity and -Infinity. Spark's parsers
are too permissive for ingestion: they ignore anything after the first value and reformat the values
they return, so NaN becomes the string "NaN" and the string "7" becomes 7. This module validates the
syntax with `from_json` and extracts values directly from the source text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"

_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT,
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# Maximum key length, the only limit of Spark's parser that is not configurable.
_READER_NAME_LIMIT = 50_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long inputs.
SPACE = r"[ \t\r\n]*+"
STRING = r'"[^"\\]*(?:"|(?:\\.[^"\\]*+)++")'
SCALAR = rf"(?:{STRING}|[\w.+-]++)"
_NEXT_VALID_STRING = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_NEXT_LONE_SURROGATE = (
    r"\G((?:[^\\]++|\\u(?i:d[89ab])..\\u(?i:d[c-f])..|\\(?!u(?i:d[89a-f])).)*+)"
    r"\\u(?i:d([89a-f]))(..)"
)


def _container_pattern(depth: int) -> str:
    inner = f"|{_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{STRING}|[^"\[\]{{}}]+{inner})*+[\]}}]'


# Fast path for values with the nesting depth of a typical record. On deeper values these patterns
# capture an empty string, which triggers the bracket-counting fallback.
_SHALLOW_VALUE = f"(?:{SCALAR}|{_container_pattern(4)})"
_ELEMENT = rf"\G{SPACE}[\[,]{SPACE}({_SHALLOW_VALUE}|(?=[\[{{]))"
_MEMBER = rf'\G{SPACE}[{{,]{SPACE}({STRING}{SPACE}:{SPACE}{_SHALLOW_VALUE}|(?="))'
_MEMBER_NAME = rf"\A({STRING}){SPACE}:{SPACE}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(rf"\A{SPACE}\z")


def parse_object(text: Column, schema: str) -> Column:
    """Parse the leading object in `text` with `from_json`, setting the `CORRUPT` field on error.

    Return null for blank input.
    """
    return F.from_json(
        _replace_lone_surrogates(text), f"{schema}, {CORRUPT} string", _READER_OPTIONS
    )


def _replace_lone_surrogates(text: Column) -> Column:
    """Map each unpaired surrogate escape to a distinct private-use character.

    UTF-8 can't encode lone surrogates, so Spark would read them all as question marks.
    The replacements fall between U+10E000 and U+10FCFF, a range unused in ordinary text.
    """
    paired = F.regexp_replace(text, _NEXT_LONE_SURROGATE, r"$1\\udbf$2\\udc$3")
    may_have_surrogates = text.contains("\\") & (
        text.contains("\\ud") | text.contains("\\uD")
    )
    return F.when(may_have_surrogates, paired).otherwise(text)


def may_have_nonstandard_infinity(text: Column) -> Column:
    """Check whether `text` may contain +INF, -INF or +Infinity, numbers that only Spark accepts."""
    # Few records contain a capital I, so most are scanned only once.
    return text.contains("I") & (text.contains("INF") | text.contains("+Inf"))


def _normalize_for_syntax_check(text: Column) -> Column:
    """Rewrite `text` so that Spark's parser accepts it if and only if the original is valid."""
    # Empty all valid string literals so that no key exceeds the parser's length limit.
    with_empty_strings = F.regexp_replace(text, _NEXT_VALID_STRING, '$1""')
    # Any remaining matches are outside string literals, so make them syntax errors.
    normalized = F.regexp_replace(with_empty_strings, r"INF|\+I", "?")
    needs_normalization = may_have_nonstandard_infinity(text) | (
        F.octet_length(text) > _READER_NAME_LIMIT
    )
    return F.when(needs_normalization, normalized).otherwise(text)


def _parses_as_object(*fragments: Column | str) -> Column:
    text = F.concat(*map(F.lit, fragments))
    return F.from_json(text, f"{CORRUPT} string", _READER_OPTIONS)[CORRUPT].isNull()


def begins_with_object(text: Column) -> Column:
    """Check whether `text` is UTF-8 and starts with a complete JSON object, ignoring the rest."""
    return (
        ~is_blank(text)
        & F.is_valid_utf8(text)
        & _parses_as_object(_normalize_for_syntax_check(text))
    )


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value, optionally surrounded by JSON whitespace.

    The text is parsed both as an object member's value and as an array element. Only a single
    value passes both checks, since trailing content valid in one context is invalid in the other.
    """

    def parses_in_both_contexts(normalized: Column) -> Column:
        return _parses_as_object('{"":', normalized, "}") & _parses_as_object(
            '{"":[', normalized, "]}"
        )

    return F.when(
        text.isNotNull(),
        let(_normalize_for_syntax_check(text), parses_in_both_contexts),
    )


def json_type(value: Column) -> Column:
    """Classify a valid, trimmed JSON value as object, array, string, number, boolean or null."""
    type_by_first_char = F.expr("""map('{', 'object', '[', 'array', '"', 'string',
               't', 'boolean', 'f', 'boolean', 'n', 'null')""")
    type_name = F.try_element_at(type_by_first_char, F.substring(value, 1, 1))
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def array_elements(array: Column) -> Column:
    """Return the raw text of each element in a valid JSON array."""
    return _split_container(array, _ELEMENT)


def _split_container(container: Column, fast_path_pattern: str) -> Column:
    """Split the leading valid array or object into elements or members, however deeply nested."""
    fallback = _split_by_depth(container)
    return let(
        F.regexp_extract_all(container, F.lit(fast_path_pattern), 1),
        lambda matches: F.when(F.array_contains(matches, ""), fallback).otherwise(
            matches
        ),
    )


def _split_by_depth(container: Column) -> Column:
    """Split on top-level commas, where the opening and closing bracket counts are equal."""
    whitespace = F.lit(" \t\r\n")

    def get_comma_positions(body: Column, brackets: str) -> Column:
        """For each comma, count the preceding commas and `brackets` characters."""
        tokens = F.split(F.regexp_replace(body, rf'{STRING}|[^",{brackets}]++', ""), "")
        return F.array_compact(
            F.transform(tokens, lambda token, i: F.when(token == ",", i))
        )

    def split_body(body: Column) -> Column:
        # Valid JSON never contains a raw U+0001, so it is a safe delimiter for top-level commas.
        separators = F.zip_with(
            get_comma_positions(body, r"\[{"),
            get_comma_positions(body, r"\]}"),
            lambda open_count, close_count: F.when(
                open_count == close_count, "\x01"
            ).otherwise(","),
        )
        segments = F.regexp_extract_all(body, F.lit(rf'(?:{STRING}|[^",]++)++'), 0)
        delimited = F.zip_with(
            segments, separators, lambda text, sep: F.concat_ws("", text, sep)
        )
        return F.transform(
            F.split(F.array_join(delimited, ""), "\x01"),
            lambda part: F.btrim(part, whitespace),
        )

    return let(_container_body(F.ltrim(container, whitespace)), split_body)


def _container_body(container: Column) -> Column:
    """Return the text between the leading bracket and its matching closing bracket."""

    def consume_token(state: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        depth = state["depth"] + depth_delta
        length = state["length"] + F.length(token)
        next_state = F.struct(depth.alias("depth"), length.alias("length"))
        return F.when(state["depth"] > 0, next_state).otherwise(state)

    remainder = F.substr(container, F.lit(2))
    tokens = F.regexp_extract_all(
        remainder, F.lit(rf'[\[\]{{}}]|(?:{STRING}|[^"\[\]{{}}]++)++'), 0
    )
    final_state = F.aggregate(
        tokens, F.expr("struct(1 AS depth, 0 AS length)"), consume_token
    )
    return F.left(remainder, final_state["length"] - 1)


def object_members(text: Column) -> Column:
    """Return a map of keys to raw JSON values for the valid object at the start of `text`.

    Duplicate keys keep their last value. A non-object JSON value yields an empty map.
    """

    def deduplicate_keys(sorted_members: Column) -> Column:
        def is_last_occurrence(member: Column, i: Column) -> Column:
            name = member["name"]
            return name.isNotNull() & ~name.eqNullSafe(
                F.get(sorted_members, i + 1)["name"]
            )

        deduplicated = F.filter(sorted_members, is_last_occurrence)
        return F.map_from_entries(
            F.transform(deduplicated, lambda m: F.struct(m["name"], m["value"]))
        )

    members = F.transform(
        _split_container(text, _MEMBER),
        lambda member, position: F.struct(
            unquote(F.regexp_extract(member, _MEMBER_NAME, 1)).alias("name"),
            position.alias("position"),
            F.regexp_replace(member, _MEMBER_NAME, "").alias("value"),
        ),
    )
    return let(F.sort_array(members), deduplicate_keys)


def unquote(literal: Column) -> Column:
    """Decode a JSON string literal."""
    unescaped = F.from_json(
        F.concat(F.lit("["), _replace_lone_surrogates(literal), F.lit("]")),
        "array<string>",
        _READER_OPTIONS,
    )
    return F.when(literal.contains("\\"), F.get(unescaped, 0)).otherwise(
        F.btrim(literal, F.lit('"'))
    )


def quote(text: Column) -> Column:
    """Encode `text` as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def as_text(value: Column) -> Column:
    """Convert a JSON value to text: unquote strings, map null to SQL null, keep others as is."""
    return F.when(value.startswith('"'), unquote(value)).when(value != "null", value)
