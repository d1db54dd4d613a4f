"""Jobs for the registry of analysis database users and the projects they own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.jobs.requests import read_new_rows, read_requests_by_type
from churnline.model.load import Load
from churnline.model.tables import PROJECTS, USERS, Table
from churnline.operators.constraints import (
    ERROR_REASON_COLUMN,
    check_fields,
    check_foreign_key,
    check_unique,
    conform_to_table,
    split_rejected,
    cast_field_sql,
)
from churnline.operators.foreign_keys import restrict_delete
from churnline.operators.joins import KeySet
from churnline.operators.keys import assign_surrogate_keys, add_row_ordinals
from churnline.storage import Data, LayeredStore, TableStore, new_store, open_store
from churnline.workspace import materialize

# Columns supplied in the JSON payload of an insert request.
USER_COLUMNS = ("nombre", "email")
PROJECT_COLUMNS = (
    "nombre_proyecto",
    "descripcion",
    "fecha_inicio",
    "fecha_fin",
    "estado",
)


def insert_users(requests: DataFrame, store: TableStore, load: Load) -> DataFrame:
    """Insert the requested users, enforcing unique emails, and return each request's `outcome`."""
    new_users = _validate_requested_rows(requests, USERS, USER_COLUMNS)
    validated = check_unique(
        new_users, "email", store.read(USERS), "request_id", "email_exists"
    )
    return _insert(validated, USERS, ["id", *USER_COLUMNS], store, load)


def insert_projects(requests: DataFrame, store: TableStore, load: Load) -> DataFrame:
    """Insert the requested projects that pass validation and return each request's `outcome`."""
    new_projects = _validate_requested_rows(requests, PROJECTS, PROJECT_COLUMNS)
    user_keys = KeySet(store.read(USERS).select(USERS.key))
    validated = check_foreign_key(
        new_projects, "usuario_id", user_keys, "request_id", "unknown_user"
    )
    return _insert(validated, PROJECTS, PROJECTS.columns, store, load)


def delete_users(
    ids: DataFrame, store: TableStore, destination: TableStore
) -> DataFrame:
    """Delete the given users unless they own a project and return each id's `outcome`.

    The remaining users are written to `destination`.
    """
    remaining, outcomes = restrict_delete(
        store.read(USERS), store.read(PROJECTS), PROJECTS, ids
    )
    destination.write_new({USERS: remaining})
    return outcomes.toDF("usuario_id", "projects", "outcome")


def _validate_requested_rows(
    requests: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Tag each requested row with its first column constraint violation and cast to stored types."""
    fields = [field for field in table.fields if field.name in columns]
    validated = check_fields(read_new_rows(requests, fields), fields)
    cast_columns = {field.name: F.expr(cast_field_sql(field)) for field in fields}
    return materialize(validated.withColumns(cast_columns))


def _insert(
    validated: DataFrame,
    table: Table,
    output_columns: Sequence[str],
    store: TableStore,
    load: Load,
) -> DataFrame:
    numbered, _ = add_row_ordinals(
        materialize(validated), "request_id", store.ids_per_row
    )
    keyed = assign_surrogate_keys(numbered, table, store.highest_keys([table])[table])
    accepted, _ = split_rejected(keyed)
    if not accepted.isEmpty():
        store.append(table, conform_to_table(accepted, table, load), load)
    return keyed.selectExpr(
        "request_id",
        f"nvl({ERROR_REASON_COLUMN}, 'inserted') AS outcome",
        *(
            f"if({ERROR_REASON_COLUMN} IS NULL, {name}, NULL) AS {name}"
            for name in output_columns
        ),
    )


def registry_scan_users(spark: SparkSession, data: Data) -> DataFrame:
    """Read all registered users from a data folder or a database."""
    return open_store(spark, data).read(USERS)


def registry_insert_users(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the pending `insert_user` requests on top of the stored users."""
    store = LayeredStore(open_store(spark, data), new_store(spark, "insert-users"))
    return insert_users(read_requests_by_type(store, "insert_user"), store, Load())


def registry_insert_projects(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the pending `insert_project` requests on top of the stored projects."""
    store = LayeredStore(open_store(spark, data), new_store(spark, "insert-projects"))
    return insert_projects(
        read_requests_by_type(store, "insert_project"), store, Load()
    )


def restrict_delete_users(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the pending `delete_user` requests to a new copy of the user table."""
    store = open_store(spark, data)
    ids = read_requests_by_type(store, "delete_user").select("usuario_id")
    return delete_users(ids, store, new_store(spark, "delete-users"))
