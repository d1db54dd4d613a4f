"""Column expressions for line splitting, whitespace handling, decoding and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F; U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Stripped lines that are empty or contain only the punctuation of a multiline JSON array.
FILLER_LINES = ("", "[", "]", ",")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's default `trim` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_lines(text: Column) -> Column:
    """Split `text` on LF, CRLF and CR line endings."""
    return F.split(text, r"[\r\n](?:(?<=\r)\n)?")


def is_filler(line: Column) -> Column:
    """Check whether a stripped line has no value, and so counts as neither sent nor failed."""
    return line.isin(*FILLER_LINES)


def drop_trailing_comma(line: Column) -> Column:
    """Remove a single trailing comma, if present."""
    return F.when(line.endswith(","), F.left(line, F.length(line) - 1)).otherwise(line)


def decode_value(value: Column) -> Column:
    """Cast message bytes to a string. Unlike `decode`, this does not raise on invalid UTF-8."""
    return value.cast("string")


def to_text_or_hex(value: Column) -> Column:
    """Decode message bytes as UTF-8, falling back to lowercase hex if they are invalid."""
    return F.coalesce(F.try_validate_utf8(decode_value(value)), F.lower(F.hex(value)))


def digest(value: Column) -> Column:
    """Hash a string or binary value to a 32-byte SHA-256 key for shuffles and comparisons."""
    return F.unhex(F.sha2(value, 256))
