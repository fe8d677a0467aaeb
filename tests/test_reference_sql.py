"""Every deterministic plan over the shared tables equals its reference SQL."""

import os

import pytest

from tests.compare import diff, duckdb_connection
from tillstar.plans import reference_sql, retail

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duckdb_connection(os.path.join(data_dir, f)) for f in FOLDERS
            if os.path.isdir(os.path.join(data_dir, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.REFERENCE_SQL))
def test_plan_equals_reference_sql(spark, data_dir, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    tables_dir = os.path.join(data_dir, folder)
    got = [tuple(r) for r in getattr(retail, name)(spark, tables_dir).collect()]
    want = connections[folder].execute(reference_sql.REFERENCE_SQL[name]).fetchall()
    assert diff(got, want) == ""
