"""Test that jobs produce the same results after executor data loss."""

import pytest

from clickledger.portable_sql import load_sql
from clickledger.registry import QUERIES
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows
from tests.losses import losing_executors


@pytest.fixture
def losing_executor(spark):
    with losing_executors(spark):
        yield


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("clickledger.plans", "merge_export_into_events"),
    ],
)
def test_table_writes_recover_from_executor_loss(
    spark, shop_dir, losing_executor, package, name
):
    assert_matches_sql(
        QUERIES[name](spark, shop_dir), shop_dir, load_sql(package, name)
    )


def test_iterative_job_recovers_from_executor_loss(spark, shop_dir, losing_executor):
    expected = brute_force.browse_rank(brute_force.load_events(shop_dir))
    assert_rows(QUERIES["product_browse_rank"](spark, shop_dir), expected)
