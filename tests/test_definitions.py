"""Check that every job with a SQL definition returns exactly the same rows as its SQL on normal and edge-case input."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lakestar.catalog import JOBS
from lakestar.definitions import has_sql_definition
from lakestar.operators.audit import drop_audit
from tests.compare import as_arrow, assert_same_rows, expected_sql_table
from tests.writes import frames_written, physical_plan

JOBS_WITH_SQL_DEFINITION = list(filter(has_sql_definition, JOBS))
COSTLY_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# ORC timestamps in the last second of 1969 are read back one second late, regardless of the writer.
STORABLE_ROWS = {
    "layer_format_refresh": ~pc.field("trip_date").isin(
        [date(1969, 12, 31), date(1970, 1, 1)]
    )
}


@pytest.fixture(scope="module")
def written():
    with frames_written() as written_dfs:
        yield written_dfs


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_city, written):
    """Yield a future of (DataFrame, Arrow table) for each selected job, keyed by job name.

    Jobs run concurrently because a single job leaves most cores idle.
    """

    def run_job(name):
        result_df = JOBS[name](spark, odd_city)
        return result_df, as_arrow(drop_audit(result_df))

    test_items = (
        item
        for item in request.session.items
        if {"outcomes", "name"} <= set(item.fixturenames)
    )
    selected_jobs = (item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(outcomes, odd_city, name):
    _, actual = outcomes[name].result()
    assert actual.num_rows > 0
    row_filter = STORABLE_ROWS.get(name, pc.scalar(True))
    assert_same_rows(
        actual.filter(row_filter), expected_sql_table(odd_city, name).filter(row_filter)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_result_plan_has_no_cross_joins_or_python_udfs(outcomes, name, capsys):
    result_df, _ = outcomes[name].result()
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in COSTLY_OPERATORS if operator in plan]


def test_write_plans_have_no_cross_joins_or_python_udfs(outcomes, written):
    wait(outcomes.values())
    assert not [
        plan
        for plan in map(physical_plan, written)
        if any(name in plan for name in COSTLY_OPERATORS)
    ]
