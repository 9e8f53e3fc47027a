"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from caretally.catalog import queries, sql_files
from caretally.models.layers import Build
from caretally.reports.ordering import get_sort_order
from tests.support import (
    LARGE_DATA_CONF,
    assert_close_rows,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)

QUERIES_WITH_SQL = {
    name: query for name, query in queries().items() if name in sql_files()
}
READ_ONLY_QUERIES = queries("quality", "investigations", "reports", "estimates")
UNROUNDED_QUERIES = {"salary_output_fit"}

# Lookups fit this broadcast threshold only once their actual size is measured. AQE is disabled.
MEDIUM_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "6k",
    "spark.sql.adaptive.enabled": False,
}

# Maps each scenario to its source data fixture and Spark session config.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward_medium": ("awkward_dir", MEDIUM_DATA_CONF),
    "awkward_large": ("awkward_dir", LARGE_DATA_CONF),
    "empty": ("empty_dir", {}),
}


def compare_with_sql(spark, name, source_dir, warehouse_dir, needs_rows):
    query = QUERIES_WITH_SQL[name]
    if (
        name in READ_ONLY_QUERIES
        and "warehouse_dir" in inspect.signature(query).parameters
    ):
        result = query(spark, source_dir, warehouse_dir)
    else:
        result = query(spark, source_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    compare = assert_close_rows if name in UNROUNDED_QUERIES else assert_same_rows
    assert {key.removesuffix(":desc") for key in get_sort_order(name)} <= set(
        result.columns
    )
    assert assert_matches_sql(result, name, source_dir, compare) or not needs_rows


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently.

    In the sample scenario, every query runs from the source tables and must return rows. In the
    other scenarios, queries that only read models share a single warehouse build.
    """
    fixture_name, session_conf = SCENARIOS[request.param]
    source_dir = request.getfixturevalue(fixture_name)
    tests = [test for test in request.session.items if test.module is request.module]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    is_sample, warehouse_dir = request.param == "sample", None
    with settings(spark, session_conf), ThreadPoolExecutor(6) as pool:
        if not is_sample:
            warehouse_dir = (
                Build(spark, source_dir, store_staging=True)
                .publish_all()
                .warehouse.location
            )
        return {
            name: pool.submit(
                compare_with_sql, spark, name, source_dir, warehouse_dir, is_sample
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
