"""Every query that has reference SQL must match it on realistic, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from skymart.queries import all_queries
from tests.support import assert_matches_sql, physical_plan, get_reference_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)
QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module", autouse=True)
def plans_of_writes_are_checked_too():
    """Check the plan of every write, since jobs often do their work there and return only a scan of the output."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(lambda df: DataFrameWriter(assert_scalable_plan(df))),
        )
        yield


@pytest.fixture(
    scope="module", params=["sample_tables", "awkward_tables", "empty_tables"]
)
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, because a single small query leaves most cores idle."""
    folder = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        result_df = QUERIES_WITH_SQL[name](spark, folder)
        assert_matches_sql(
            assert_scalable_plan(result_df),
            folder,
            get_reference_sql(QUERIES_WITH_SQL[name]),
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
