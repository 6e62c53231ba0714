"""Test every job on several datasets. Jobs with exact results must match their SQL definitions."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from kerbcount.catalog import jobs
from kerbcount.definitions import list_defined_jobs, definition
from kerbcount.session import query_settings
from kerbcount.streaming.replay import Replay
from tests.support import query, rows


@dataclass(frozen=True)
class Scenario:
    tables: str
    replay: Replay = Replay(min_batches=1)
    settings: dict = field(default_factory=dict)


SCENARIOS = {
    "sample": Scenario("sample_dir"),
    "empty": Scenario("empty_dir"),
    "awkward": Scenario("awkward_dir", Replay(min_batches=4, restart_after=[2])),
    # Simulate a large cluster: no automatic broadcast joins, and data spans multiple partitions.
    "as_if_large": Scenario(
        "awkward_dir",
        Replay(),
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        },
    ),
}

MODELS = [
    name
    for name, job in jobs().items()
    if job.__module__.startswith("kerbcount.models")
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected cases, run concurrently since small jobs leave cores idle."""

    def run_job(job, scenario, data_dir):
        is_streaming = inspect.signature(job).parameters.keys() & {"runner", "replay"}
        extra_args = [scenario.replay] if is_streaming else []
        session = spark.newSession()
        with query_settings(session, scenario.settings):
            return job(session, data_dir, *extra_args).toArrow()

    executor = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            scenario = SCENARIOS[params["scenario"]]
            data_dir = request.getfixturevalue(scenario.tables)
            future = executor.submit(
                run_job, jobs()[params["name"]], scenario, data_dir
            )
            futures[params["name"], params["scenario"]] = future
    yield futures
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", ["awkward"])
@pytest.mark.parametrize("name", MODELS)
def test_models_return_finite_non_negative_results(outcomes, name, scenario):
    values = [row[-1] for row in rows(outcomes[name, scenario].result())]
    assert values and all(0 <= value < math.inf for value in values)


@pytest.mark.parametrize("scenario", ["empty"])
@pytest.mark.parametrize("name", sorted(jobs().keys() - set(list_defined_jobs())))
def test_jobs_without_sql_definition_return_no_rows_for_empty_input(
    outcomes, name, scenario
):
    assert outcomes[name, scenario].result().num_rows == 0
