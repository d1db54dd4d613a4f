"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest

import churnline
from churnline.catalog import QUERIES
from churnline.sql_statements import load_statement
from tests.crowded import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    data_folder,
    get_physical_plan,
    settings,
)

SQL_FILES = Path(churnline.__file__).parent.glob("*/sql/*.sql")
QUERIES_WITH_SQL = sorted(path.stem for path in SQL_FILES if path.stem in QUERIES)

# Columns whose exact values are unspecified; they are covered by each job's own tests.
IGNORED_COLUMNS = {
    "files_to_topic": ["value"],
    "quarantine_messages": ["id"],
    "registry_insert_projects": ["id"],
    "registry_insert_users": ["id"],
}

SETTINGS_BY_DATASET = {
    "sf0.01": {},
    "sf0.001": LARGE_DATA_SETTINGS,
    "crowded": LARGE_DATA_SETTINGS,
    "empty": {},
}


def check(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(
        result_df, load_statement(name), folder, ignoring=IGNORED_COLUMNS.get(name, [])
    )
    plan = get_physical_plan(result_df)
    for disallowed_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert disallowed_operator not in plan


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def checks(request, spark, data_root, tmp_path_factory):
    """Yield a future per selected query on one dataset. Checks run concurrently to use all cores."""
    generated_datasets = {"crowded": generate_edge_case_tables(Random(3)), "empty": {}}
    folder = str(data_root / request.param)
    if request.param in generated_datasets:
        folder = data_folder(
            tmp_path_factory.mktemp(request.param), **generated_datasets[request.param]
        )
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    with settings(spark, SETTINGS_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        yield {name: pool.submit(check, spark, name, folder) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
