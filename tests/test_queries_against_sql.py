"""Load the reference SQL for exact queries and test the remaining queries on empty input."""

import pytest

from clickledger.portable_sql import load_sql, sql_names
from clickledger.registry import QUERIES
from clickledger.session import scratch_space

STATEMENTS = {
    name: load_sql(package, name)
    for package in (
        "clickledger.plans",
        "clickledger.streaming",
        "clickledger.analytics",
    )
    for name in sql_names(package)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_queries_without_reference_sql_handle_empty_input(spark, empty_dir, name):
    brand_list_row_counts = {
        "approx_audience_overlap": 6,
        "forecast_hourly_events": 4 * 3 * 336,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == brand_list_row_counts.get(
        name, 0
    )
