"""Check each job's physical plan and parity with its SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from flatseat.flatten.layout import STANDARD_LAYOUT
from flatseat.jobs import discover_jobs, get_equivalent_sql
from tests.support import assert_same_table, get_physical_plan, run_sql

JOBS = discover_jobs()


def get_reference_sql(job) -> str | None:
    return get_equivalent_sql(job) or get_equivalent_sql(job, standard_columns=True)


# Jobs without reference SQL have dedicated tests for non-empty input.
CASES = [
    (tables, name)
    for tables in ("sample_dir", "awkward_dir", "empty_dir")
    for name, job in JOBS.items()
    if get_reference_sql(job) or tables == "empty_dir"
]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since jobs on small tables are mostly idle."""

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (tables, name): pool.submit(run_job, name, request.getfixturevalue(tables))
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_avoids_slow_operators_and_matches_sql(request, outcomes, tables, name):
    plan, actual = outcomes.pop((tables, name)).result()
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    if query := get_reference_sql(JOBS[name]):
        expected = run_sql(request.getfixturevalue(tables), query)
        assert expected.num_rows > 0 or tables == "empty_dir"
        if not get_equivalent_sql(JOBS[name]):
            # The job derives its columns from the data, so a standard column may be missing only
            # if it would be empty or 0 in every row.
            missing_cols = [
                column
                for column in expected.column_names
                if column not in actual.column_names
            ]
            assert not any(any(expected[column].to_pylist()) for column in missing_cols)
            assert set(missing_cols) <= {
                *STANDARD_LAYOUT.columns,
                *STANDARD_LAYOUT.attribute_keys,
            }
            expected = expected.drop(missing_cols)
            actual = actual.select(expected.column_names)
        assert_same_table(actual, expected)
