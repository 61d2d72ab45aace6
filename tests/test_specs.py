"""Run every job on realistic, edge-case and empty tables, comparing it to its SQL spec, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marksdue.catalog import jobs
from marksdue.errors import NoInputError
from marksdue.specs import build_spec_sql, spec_files
from tests.support import assert_same_rows, run_sql, write_tables

JOBS_WITH_SPECS = [name for name in jobs() if name in spec_files()]
# These jobs require specific input and raise NoInputError if it is missing.
JOBS_REQUIRING_INPUT = [
    "ingest_export_files",
    "ingest_export_workbooks",
    "raw_export_from_files",
    "raw_export_from_workbooks",
    "scan_snapshot",
    "scan_roster_month",
    "score_open_sessions",
    "sink_partitioned",
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future. Jobs run concurrently as the tables are small."""

    def run_job(name, data_dir):
        return jobs()[name](spark, data_dir).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(run_job, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_spec(request, results, name, data):
    expected = run_sql(request.getfixturevalue(data), build_spec_sql(name))
    assert_same_rows(results[name, data].result(), expected)
    assert expected.num_rows > 0


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize(
    "name", [name for name in jobs() if name not in JOBS_WITH_SPECS]
)
def test_job_without_spec_handles_edge_case_rows(results, name, data):
    assert results[name, data].result().num_rows > 0


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", jobs())
def test_job_returns_no_rows_or_raises_on_empty_input(results, name, data):
    if name in JOBS_REQUIRING_INPUT:
        assert isinstance(results[name, data].exception(), NoInputError)
    else:
        assert results[name, data].result().num_rows == 0
