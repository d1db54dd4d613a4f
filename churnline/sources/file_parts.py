"""Executor-side helpers that split landing files into parts and read their byte ranges.

Spark's file sources can't be used here. They skip empty files and names that start with `_` or `.`,
load a whole file into one row, and fail the job on an unreadable file.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from churnline.functions.text import WHITE_SPACE

# Part kinds: a whole file, a range of lines, or a range of elements of a presumed JSON array.
WHOLE = "whole"
LINES = "lines"
ELEMENTS = "elements"

_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")
_SCAN_BYTES = 1 << 20
_MAX_READ_ATTEMPTS = 3
_MAX_ROW_BYTES = 2**31 - 2**16
_FILE_TRUNCATED_MESSAGE = "The file has shrunk since it was listed"

_DEPTH_CHANGE = np.zeros(256, np.int64)
_DEPTH_CHANGE[list(b"[{")], _DEPTH_CHANGE[list(b"]}")] = 1, -1

ByteRange = tuple[str, int, int]


class ReadResult(NamedTuple):
    """The text of a part, or the reason it could not be read."""

    content: str | None = None
    cause: str | None = None


def plan_parts(
    folder_uri: str, name: str, size: int, part_bytes: int
) -> list[ByteRange]:
    """Plan a large file's (kind, start, end) ranges as lines and, if plausible, as one JSON value."""
    try:
        with _open(folder_uri, name) as file:
            return [
                *_plan_value_parts(file, size, part_bytes),
                *_plan_line_parts(file, size, part_bytes),
            ]
    except OSError:
        return [(LINES, 0, size)]


def read_part(
    folder_uri: str, name: str, kind: str, start: int, end: int
) -> ReadResult:
    """Return a part's text, or the error if it is unreadable or too large for a single message.

    Each invalid UTF-8 byte is replaced with the substitute character U+001A. That is never valid in
    JSON, so only the corrupt line is rejected, rather than being loaded with altered text.
    """
    for _ in range(_MAX_READ_ATTEMPTS):
        try:
            text = _decode(_read_byte_range(folder_uri, name, start, end))
        except OSError as exc:
            cause = f"{type(exc).__name__}: {exc}"
        else:
            return ReadResult(f"[{text}]" if kind == ELEMENTS else text)
    return ReadResult(cause=cause)


def _read_byte_range(folder_uri: str, name: str, start: int, end: int) -> bytes:
    with _open(folder_uri, name) as file:
        if end - start > _MAX_ROW_BYTES:
            raise OSError(
                f"A line or value of {end - start} bytes is too large for a message"
            )
        data = file.read_at(end - start, start)
    if len(data) < end - start:
        raise OSError(_FILE_TRUNCATED_MESSAGE)
    return data


def _open(folder_uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{path}/{name}")


def _decode(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTE.sub("\x1a", data.decode(errors="surrogateescape"))


def _plan_line_parts(
    file: pa.NativeFile, size: int, part_bytes: int
) -> Iterator[ByteRange]:
    start = 0
    while start < size:
        end = size
        for offset in range(start + part_bytes, size, _SCAN_BYTES):
            if match := _LINE_END.search(file.read_at(_SCAN_BYTES + 1, offset)):
                end = offset + match.end()
                break
        yield LINES, start, end
        start = end


def _plan_value_parts(
    file: pa.NativeFile, size: int, part_bytes: int
) -> list[ByteRange]:
    """Plan the ranges of a file that is a single JSON value, judging only by bracket depth.

    Arrays are split at top-level commas. For JSON Lines, this returns no ranges as soon as it
    reaches the second line.
    """
    value_start = _skip_whitespace(file, 0, size)
    split_offsets, end = [value_start], None
    for comma_offsets, closing_offset in _scan_value(file, value_start, size):
        while (
            index := np.searchsorted(comma_offsets, split_offsets[-1] + part_bytes)
        ) < len(comma_offsets):
            split_offsets.append(int(comma_offsets[index]))
        if closing_offset is not None:
            end = closing_offset + 1
    if end is None or _skip_whitespace(file, end, size) < size:
        return []
    if (
        len(split_offsets) == 1
        or file.read_at(1, value_start) + file.read_at(1, end - 1) != b"[]"
    ):
        return [(WHOLE, value_start, end)]
    parts = [
        (ELEMENTS, left + 1, right)
        for left, right in pairwise([*split_offsets, end - 1])
    ]
    return (
        parts
        if all(_skip_whitespace(file, start, stop) < stop for _, start, stop in parts)
        else []
    )


def _scan_value(
    file: pa.NativeFile, value_start: int, size: int
) -> Iterator[tuple[np.ndarray, int | None]]:
    """Yield each block's top-level comma offsets and, if the value ends there, its last byte offset."""
    depth, quote_parity, pending_escape = 0, 0, False
    for offset in range(value_start, size, _SCAN_BYTES):
        if not (block := file.read_at(min(_SCAN_BYTES, size - offset), offset)):
            raise OSError(_FILE_TRUNCATED_MESSAGE)
        block = _ESCAPE.sub(b"__", b"_" + block[1:] if pending_escape else block)
        data = np.frombuffer(block, np.uint8)
        is_unquoted = (quote_parity + np.cumsum(data == ord('"'))) % 2 == 0
        depths = depth + np.cumsum(_DEPTH_CHANGE[data] * is_unquoted)
        end_indices = np.flatnonzero(
            (depths <= 0) & is_unquoted & np.isin(data, list(b"]}\r\n"))
        )
        comma_indices = np.flatnonzero((depths == 1) & is_unquoted & (data == ord(",")))
        if len(end_indices):
            yield offset + comma_indices[comma_indices < end_indices[0]], offset + int(
                end_indices[0]
            )
            return
        depth = depths[-1]
        quote_parity = int(not is_unquoted[-1])
        pending_escape = block.endswith(b"\\")
        is_scalar_end = offset + len(block) == size and depth == quote_parity == 0
        yield offset + comma_indices, size - 1 if is_scalar_end else None


def _skip_whitespace(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the byte offset of the first non-whitespace character, or `end` if there is none."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for offset in range(start, end, _SCAN_BYTES):
        text = decoder.decode(file.read_at(min(_SCAN_BYTES, end - offset), offset))
        stripped = text.lstrip(WHITE_SPACE)
        start += len(text[: len(text) - len(stripped)].encode())
        if stripped:
            break
    return start
