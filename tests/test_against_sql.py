"""Tests that batch jobs return the same rows as their reference SQL queries."""

import pkgutil

import pytest

from duecall import plans
from duecall.cli import discover_jobs
from duecall.session import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tests.support import assert_matches_sql

JOBS = discover_jobs()
REFERENCE_QUERIES = {
    name.removesuffix("_SQL").lower(): sql
    for module in pkgutil.iter_modules(plans.__path__, "duecall.plans.")
    for name, sql in vars(pkgutil.resolve_name(module.name)).items()
    if name.endswith("_SQL")
}


@pytest.mark.parametrize(
    "name", ["campaign_mailing", "person_phone_lists", "catalog_history"]
)
def test_matches_sql_with_oversized_groups_and_no_broadcast(
    spark, odd_source, configure, name
):
    configure(
        {
            ROWS_PER_TASK_SETTING: 3,
            BROADCAST_BYTES_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_matches_sql(
        JOBS[name](spark, odd_source), odd_source, REFERENCE_QUERIES[name]
    )


@pytest.mark.parametrize(
    "name", ["aging_report", "max_phone_counts", "orphan_references"]
)
def test_summary_rows_match_sql_on_empty_input(spark, source, name):
    empty_source = source()
    assert_matches_sql(
        JOBS[name](spark, empty_source), empty_source, REFERENCE_QUERIES[name]
    )
