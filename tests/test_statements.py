"""Each snapshot query against its independent SQL statement, run by DuckDB
over the same Parquet tables."""

import os

import pytest

from oracle import compare
from tickerlake.plans import snapshot
from tickerlake.plans.snapshot_sql import STATEMENTS

ORDERED = {"ticker_history"}

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} snapshot")
    result = getattr(snapshot, name)(spark, data_dir)
    assert compare(result, data_dir, STATEMENTS[name], ordered=name in ORDERED) == []
