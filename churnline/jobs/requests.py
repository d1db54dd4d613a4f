"""Read pending insert and delete requests from the `change_requests` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnline.functions.json_text import as_text, begins_with_object, object_members
from churnline.model.tables import REQUESTS, Field
from churnline.operators.constraints import MALFORMED_RECORD, mark_rejected
from churnline.storage import TableStore


def read_requests_by_type(store: TableStore, request_type: str) -> DataFrame:
    """Return the requests that exactly match `request_type`. The result may contain duplicates."""
    return store.read(REQUESTS).filter(F.col("request_type") == request_type)


def read_new_rows(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Deduplicate insert requests and extract `fields` as strings from the JSON in `new_row`.

    Missing fields use their defaults, while explicit nulls stay null. Requests whose `new_row` is
    not a JSON object are marked as rejected.
    """
    new_row = F.col("new_row")
    payload = F.col("_given")
    string_map = F.transform_values(
        object_members(new_row), lambda _, value: as_text(value)
    )

    def extract_field(field: Field) -> Column:
        value = F.when(F.map_contains_key(payload, field.name), payload[field.name])
        return value.otherwise(field.default).alias(field.name)

    parsed = (
        requests.dropDuplicates(["request_id"])
        # explode() blocks predicate pushdown, so downstream filters don't each re-parse the JSON.
        .withColumn(
            "_given",
            F.explode(F.array(F.when(begins_with_object(new_row), string_map))),
        ).select("request_id", "usuario_id", "_given", *map(extract_field, fields))
    )
    return mark_rejected(parsed, {MALFORMED_RECORD: "_given IS NULL"}).drop("_given")
