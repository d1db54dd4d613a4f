"""Split JSON files into values to publish as messages, without shuffling file content."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnline.functions.json_text import array_elements, is_json
from churnline.functions.text import drop_trailing_comma, is_filler, split_lines, strip
from churnline.operators.joins import KeySet


def filter_loadable_files(files_df: DataFrame) -> DataFrame:
    """Keep the input folder's top-level files with a `.json` extension (case-insensitive)."""
    return files_df.filter(
        "NOT contains(file_path, '/') AND endswith(lower(file_path), '.json')"
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Add each file's `layout`, raw JSON `values` and parse `failures`.

    A file containing exactly one JSON value is an `array` (yields its elements), an `object`
    (yields itself) or a `scalar` (yields nothing). Any other file is parsed as `lines`, and each
    invalid JSON line is recorded as a failure with its `line_number` and `line`. A file with null
    content is `unreadable`. Input rows may also be file parts produced by a `LandingFolder`.
    """
    if "part" not in files_df.columns:
        files_df = files_df.selectExpr("*", "0L AS part", "false AS as_lines")
    for columns in _build_split_steps():
        files_df = files_df.withColumns(columns)
    return files_df.drop("as_lines", "_text", "_all_lines", "_lines")


def exclude_incomplete_files(parsed_df: DataFrame, part_failed: Column) -> DataFrame:
    """Drop the successful parts of any file with a failed part, so none of it is published.

    The file can then be reloaded without duplicating messages. `parsed_df` should be cached.
    """
    file_status_df = parsed_df.groupBy("file_path").agg(
        (F.bool_or(part_failed) & F.bool_or(~part_failed)).alias("torn")
    )
    incomplete_df = file_status_df.filter("torn").select("file_path")
    if incomplete_df.isEmpty():
        return parsed_df
    flagged_df = KeySet(incomplete_df).mark(parsed_df, "file_path", "part", "_torn")
    return flagged_df.filter(part_failed | F.col("_torn").isNull()).drop("_torn")


def extract_json_line(line: Column) -> Column:
    """Return a stripped line minus one trailing comma if that is a single JSON value, else null."""
    return F.get(F.filter(F.array(drop_trailing_comma(line)), is_json), 0)


@cache
def _build_split_steps() -> list[dict[str, Column]]:
    content, text, layout, lines = map(F.col, ["content", "_text", "layout", "_lines"])
    detected_layout = (
        F.when(content.isNull(), "unreadable")
        .when(F.col("as_lines") | ~is_json(text), "lines")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .otherwise("scalar")
    )
    numbered_lines = F.transform(
        "_all_lines",
        lambda line, i: F.struct(
            (i + 1).alias("line_number"), strip(line).alias("line")
        ),
    )
    parsed_lines = F.transform(
        F.filter(numbered_lines, lambda entry: ~is_filler(entry["line"])),
        lambda entry: F.struct(
            entry.alias("source"), extract_json_line(entry["line"]).alias("value")
        ),
    )
    values = (
        F.when(layout == "array", array_elements(text))
        .when(layout == "object", F.array(text))
        .otherwise(F.array_compact(lines["value"]))
    )
    failures = F.filter(lines, lambda entry: entry["value"].isNull())["source"]
    return [
        {"_text": strip(content)},
        {"layout": detected_layout},
        {
            "_all_lines": F.when(layout == "lines", split_lines(content)).otherwise(
                F.array()
            )
        },
        {"_lines": parsed_lines},
        {"values": values, "failures": failures, "line_ends": F.size("_all_lines") - 1},
    ]


def explode_with_file(
    files_df: DataFrame, array_column: Column | str, alias: str
) -> DataFrame:
    """Explode an array into `file_path`, a 1-based `position` and the element, named `alias`."""
    # With a plain explode, Catalyst adds a size filter that would split every file a second time.
    exploded_df = files_df.select(
        "file_path", F.posexplode_outer(array_column).alias("_index", alias)
    )
    return exploded_df.filter("_index IS NOT NULL").selectExpr(
        "file_path", "_index + 1L AS position", alias
    )


def explode_file_values(parsed_df: DataFrame) -> DataFrame:
    """Return `file_path`, `position` and `value` for each value extracted by `split_files`."""
    return explode_with_file(parsed_df, "values", "value")


def explode_json_arrays(files_df: DataFrame) -> DataFrame:
    """Explode files consisting of a single JSON array into one row per element; skip the rest."""
    content = F.col("content")
    elements = F.when(is_json(content), array_elements(content))
    return explode_with_file(
        files_df, F.when(content.rlike(r"\A\s*+\["), elements), "value"
    )


def failed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return `file_path`, the file-level `line_number` and `line` for each parse failure."""
    cumulative_lines = F.sum("line_ends").over(
        Window.partitionBy("file_path").orderBy("part")
    )
    offsets_df = parsed_df.select(
        "file_path", "part", (cumulative_lines - F.col("line_ends")).alias("offset")
    )
    failures_df = parsed_df.select("file_path", "part", F.inline("failures"))
    return failures_df.join(offsets_df, ["file_path", "part"]).selectExpr(
        "file_path", "offset + line_number AS line_number", "line"
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return `file_path` and the first `cause` for each file a `LandingFolder` could not read."""
    failed_parts_df = parsed_df.filter("cause IS NOT NULL")
    return failed_parts_df.groupBy("file_path").agg(
        F.min_by("cause", "part").alias("cause")
    )


def raw_lines() -> Column:
    """Return the stripped, non-blank lines of `content` without parsing them."""
    return F.array_remove(F.transform(split_lines(F.col("content")), strip), "")


def file_counts(parsed_df: DataFrame, *kept: str) -> DataFrame:
    """Return `layout` and the `sent` and `failed` counts, grouped by `file_path` and `kept`.

    An unreadable file counts as one failure.
    """
    return parsed_df.groupBy("file_path", *kept).agg(
        F.expr("max(layout) AS layout"),
        F.expr("sum(size(values)) AS sent"),
        F.expr("sum(size(failures)) + int(bool_or(layout = 'unreadable')) AS failed"),
    )
