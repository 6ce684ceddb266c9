"""Every job with a SQL definition returns exactly the same result as that definition."""

import pytest

from tests.ahead import run_checks_in_background
from tests.comparing import assert_matches_sql_definition
from tests.conftest import LARGE_INPUT_CONF
from wardline.definitions import has_sql_definition
from wardline.jobs import JOBS
from wardline.session import scoped_settings


@pytest.fixture(scope="module")
def compare(request, spark, sample_extract, awkward_extract, empty_extract):
    inputs = {
        "realistic": (sample_extract, {}),
        "awkward": (awkward_extract, LARGE_INPUT_CONF),
        "empty": (empty_extract, {}),
    }

    def check_job(name, data):
        job, session = JOBS[name], spark.newSession()
        extract, conf = inputs[data]
        with scoped_settings(session, conf):
            assert_matches_sql_definition(job(session, extract), job, extract)

    yield from run_checks_in_background(request, check_job)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if has_sql_definition(job)]
)
@pytest.mark.parametrize("data", ["realistic", "awkward", "empty"])
def test_job_matches_sql_definition(compare, name, data):
    compare(name=name, data=data)
