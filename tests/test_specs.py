"""Compare each exact query with its SQL spec and check its physical plans for slow operators."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import jobs, plans, streaming
from tallyhouse.reports import discover_queries
from tallyhouse.specs import spec_names
from tests.compare import CLUSTER_PLAN_SETTINGS, assert_matches_spec, physical_plan

QUERIES = discover_queries(plans, jobs, streaming)
QUERIES_WITH_SPECS = sorted(QUERIES.keys() & spec_names())


def assert_no_slow_operator(df):
    plan = physical_plan(df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    ), plan


@pytest.fixture(scope="module", autouse=True)
def inspected_writes():
    """Check the physical plan of every intermediate Parquet write for slow operators."""
    original_parquet = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        assert_no_slow_operator(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


@pytest.fixture(scope="module", params=["small_export", "awkward_export"])
def comparisons(request, spark):
    """Compare each selected query with its spec and return the completed futures by query name.

    Comparisons run concurrently because running them serially would leave most cores idle.
    """
    export = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward_export":
        for key, value in CLUSTER_PLAN_SETTINGS.items():
            session.conf.set(key, value)

    def check_query(name):
        result = QUERIES[name](session, export)
        assert_matches_spec(result, name, export)
        assert_no_slow_operator(result)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = sorted({test.callspec.params["name"] for test in selected_tests})
        return {name: pool.submit(check_query, name) for name in query_names}


def test_only_estimates_and_samples_lack_sql_specs():
    modules_without_specs = {
        QUERIES[name].__module__ for name in QUERIES.keys() - QUERIES_WITH_SPECS
    }
    assert modules_without_specs == {"tallyhouse.plans.estimates"}
