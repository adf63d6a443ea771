"""Each job's result equals an independent DuckDB statement of it, on sf0.01 and on the odd-rows tables."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tripstack.plans import  duckdb_sql, gold


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gold_top_days_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(gold.gold_top_days(spark, data_dir), duckdb_rows(data_dir, duckdb_sql.GOLD_TOP_DAYS), ordered=True)
