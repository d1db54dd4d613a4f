"""Reference record and file parsers that handle one input at a time with Python's JSON decoder."""

from __future__ import annotations

import json
import re

from churnline.model.record import GROUP_BY_FIELD, CUSTOMER_KEY, FIELD_TYPES

_JSON_WHITESPACE = " \t\r\n"
_decode = json.JSONDecoder().raw_decode


def is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def parts(container: str) -> list[str]:
    """Return the raw text of the top-level keys and values in a valid JSON object or array."""
    elements, remaining = [], container[1:]
    while (remaining := remaining.lstrip(_JSON_WHITESPACE + ",:"))[0] not in "]}":
        end = _decode(remaining)[1]
        elements.append(remaining[:end])
        remaining = remaining[end:]
    return elements


def members(text: str) -> dict[str, str]:
    elements = parts(text) if text.startswith("{") else []
    return {json.loads(key): value for key, value in zip(elements[::2], elements[1::2])}


def extract_leading_object(value: bytes) -> str | None:
    try:
        text = value.decode().lstrip(_JSON_WHITESPACE)
        return text[: _decode(text)[1]] if text.startswith("{") else None
    except ValueError:
        return None


def parse_record(value: bytes | None) -> dict:
    """Parse a message into its leaf fields, `blank` and `malformed` flags, and `mistyped` list."""
    is_blank = not (value or b"").strip(_JSON_WHITESPACE.encode())
    text = None if is_blank else extract_leading_object(value)
    record = {
        "blank": is_blank,
        "malformed": not is_blank and text is None,
        "mistyped": [],
    }
    root = members(text or "{}")
    for field, data_type in FIELD_TYPES.items():
        group = (
            (text or "null")
            if field == CUSTOMER_KEY
            else root.get(GROUP_BY_FIELD[field], "null")
        )
        raw_value = members(group).get(field, "null")
        record[field] = _parse_field(raw_value, data_type)
        if group[0] not in "{n" or (raw_value != "null" and record[field] is None):
            record["mistyped"].append(field)
    return record


def _parse_field(raw_value: str, data_type: str):
    value = json.loads(raw_value)
    if data_type == "string":
        return value if value is None or isinstance(value, str) else raw_value
    if data_type == "double":
        return float(raw_value) if type(value) in (int, float) else None
    limit = 2**31 if data_type == "int" else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def split_file(content: str) -> tuple[str, list[str], list[tuple[int, str]]]:
    """Return a file's layout, its JSON values and the lines that failed to parse."""
    text = content.strip()
    if is_json(text):
        if text[0] == "[":
            return "array", parts(text), []
        return ("object", [text], []) if text[0] == "{" else ("scalar", [], [])
    numbered_lines = enumerate(map(str.strip, re.split("\r\n|\r|\n", content)), start=1)
    candidates = [
        (n, line, line.removesuffix(","))
        for n, line in numbered_lines
        if line not in ["", *"[],"]
    ]
    return (
        "lines",
        [value for _, _, value in candidates if is_json(value)],
        [
            (line_number, line)
            for line_number, line, value in candidates
            if not is_json(value)
        ],
    )
