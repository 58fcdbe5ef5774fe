"""Every job with a reference SQL query returns exactly the same rows as that query.

Each job runs twice: on the shared dataset with default settings, and on edge-case data using the large-table code paths.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tests.conftest import create_large_scale_session
from votemart.jobs import all_jobs

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module", params=["shared", "odd"])
def runs(request, spark, data_dir, odd_dir):
    """Yield the input directory and a future for each selected job. Jobs run concurrently to save time."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch:
        is_edge_case = request.param == "odd"
        session, input_dir = (
            (create_large_scale_session(spark, patch), odd_dir)
            if is_edge_case
            else (spark, data_dir("sf0.001"))
        )
        pool = ThreadPoolExecutor(max_workers=6)
        job_names = [
            params["name"] for params in test_params if params["runs"] == request.param
        ]
        yield input_dir, {
            name: pool.submit(lambda job: job(session, input_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(reversed(JOBS)))
def test_job_matches_reference_sql(runs, name):
    input_dir, futures = runs
    result = futures[name].result()
    assert_matches_sql(result, get_reference_sql(JOBS[name]), input_dir)
    assert result.num_rows, "an empty result proves nothing"
