"""Every job that has a SQL definition returns the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from marketlens.cli import discover_jobs
from marketlens.definitions import has_sql_definition
from marketlens.session import configured
from tests.support import NO_BROADCAST_CONF, assert_matches_sql_definition, write_tables

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]


def compare_selected_jobs(request, spark, source: str) -> dict[str, Future]:
    """Compare the selected tests' jobs with their SQL, concurrently because jobs on small tables mostly sit idle."""

    def compare_job(name: str) -> None:
        assert_matches_sql_definition(JOBS[name](spark, source), name, source)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_job, name) for name in names}


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, samples):
    return compare_selected_jobs(request, spark, str(samples / "sf0.01"))


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward):
    with configured(spark, NO_BROADCAST_CONF):
        return compare_selected_jobs(request, spark, awkward)


@pytest.fixture(scope="module")
def empty_comparisons(request, spark, tmp_path_factory):
    return compare_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_comparisons, name):
    sample_comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    awkward_comparisons, name
):
    awkward_comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(empty_comparisons, name):
    empty_comparisons[name].result()
