"""Structural line features for the quality classifier, independent of language and vocabulary."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnline.llm.batches import (
    change_mask,
    offsets_to_group_ids,
    sizes_to_offsets,
    split_words,
    utf8_bytes,
)

FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "words_ending_in_symbol",
    "stuttered_words",
    "repeated_words",
    "word_count",
    "word_length",
    "opens_with_capital",
    "ends_with_punctuation",
    "repeats_earlier_line",
)

_OTHER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _CLASSES = range(5)
_CLASS_OF_BYTE = np.full(256, _OTHER, np.uint8)
_CLASS_OF_BYTE[list(string.ascii_uppercase.encode())] = _CAPITAL
_CLASS_OF_BYTE[list(string.digits.encode())] = _DIGIT
_CLASS_OF_BYTE[list(string.punctuation.encode())] = _SYMBOL
_CLASS_OF_BYTE[list(b""".,;:?'"()-""")] = _PUNCTUATION

_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class Lines:
    """The non-blank lines in a batch of texts. `offsets` marks where each text's lines start."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> Lines:
    """Return each non-blank line's 1-based number, trimmed length in code points, and `FEATURES`."""
    split_lines = pc.split_pattern(texts, "\n")
    all_offsets = sizes_to_offsets(pc.list_value_length(split_lines).to_numpy())
    trimmed = pc.ascii_trim_whitespace(split_lines.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_blank_indices)
    offsets = np.searchsorted(non_blank_indices, all_offsets)
    text_ids = offsets_to_group_ids(offsets)
    features = {
        **_character_features(lines),
        **_word_features(lines),
        "repeats_earlier_line": _duplicate_mask(text_ids, lines),
    }
    return Lines(
        offsets=offsets,
        numbers=non_blank_indices - all_offsets[text_ids] + 1,
        lengths=pc.utf8_length(lines).to_numpy().astype(np.int64),
        features=np.column_stack([features[name] for name in FEATURES]).astype(
            np.float32
        ),
    )


def _character_features(lines: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(lines)
    classes = _CLASS_OF_BYTE[data]
    classified_indices = np.flatnonzero(classes)
    bin_ids = (
        offsets_to_group_ids(np.searchsorted(classified_indices, offsets))
        * len(_CLASSES)
        + classes[classified_indices]
    )
    counts = np.bincount(bin_ids, minlength=len(lines) * len(_CLASSES)).reshape(
        -1, len(_CLASSES)
    )
    ratios = counts.T / np.diff(offsets)
    return {
        "capitals": ratios[_CAPITAL],
        "digits": ratios[_DIGIT],
        "punctuation": ratios[_PUNCTUATION],
        "symbols": ratios[_SYMBOL],
        "opens_with_capital": classes[offsets[:-1]] == _CAPITAL,
        "ends_with_punctuation": classes[offsets[1:] - 1] == _PUNCTUATION,
    }


def _word_features(lines: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(lines)
    data, byte_offsets = utf8_bytes(words)
    word_counts = np.diff(offsets)
    word_sizes = np.diff(byte_offsets)
    line_ids = offsets_to_group_ids(offsets)
    keys = line_ids << 32 | words.dictionary_encode().indices.to_numpy()

    def average_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[offsets]) / word_counts

    return {
        "short_words": average_per_line(word_sizes <= _SHORT_WORD_BYTES),
        "words_ending_in_symbol": average_per_line(
            _CLASS_OF_BYTE[data[byte_offsets[1:] - 1]] == _SYMBOL
        ),
        "stuttered_words": average_per_line(~change_mask(keys)),
        "repeated_words": average_per_line(~change_mask(np.sort(keys))),
        "word_count": np.log10(word_counts) / 2,
        "word_length": np.log10(average_per_line(word_sizes)),
    }


def _duplicate_mask(group_ids: np.ndarray, values: pa.Array) -> np.ndarray:
    """Return a mask marking values that already appeared earlier in the same group."""
    keys = group_ids << 32 | values.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate
