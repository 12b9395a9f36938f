"""Check every job against its reference SQL or invariants on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
import pytest

from tablemates.jobs import load_jobs
from tablemates.session import session_settings
from tablemates.streaming import final_state_sql
from tests import laws
from tests.support import CLUSTER_SCALE, Tables, assert_same_rows, recorded_plans

# survey_sheet_profiles reads a sheet instead of the input tables, so it is tested separately.
JOBS = {
    name: job for name, job in load_jobs().items() if name != "survey_sheet_profiles"
}
FORBIDDEN_PLAN_NODES = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
FINAL_STATES = {
    "stream_latest_responses": final_state_sql.CURRENT_PROFILES,
    "stream_topic_counts": final_state_sql.TOPIC_COUNTS,
    "stream_status_updates": final_state_sql.APPLIED_UPDATES,
    "stream_door_checkins": final_state_sql.HEAD_COUNTS,
    "stream_daily_tickets": final_state_sql.DAILY_TICKETS,
    "stream_rsvp_reminders": final_state_sql.REMINDER_OUTBOX,
    "stream_order_survey_followup": final_state_sql.ORDER_FOLLOWUPS,
}
MAIN_JOBS = [
    "active_members",
    "all_responses",
    "discussion_groups",
    "event_orders",
    "latest_responses",
    "members_without_survey",
    "resolve_member_ids",
    "rsvp_without_survey",
]
# Jobs that switch code paths when a group is too large for a single task.
SIZE_AWARE_JOBS = [
    "attendance_ledger_run",
    "balanced_groups",
    "choose_group_count",
    "company_one_hot",
    "company_spectral_labels",
    "contact_circles",
    "discussion_groups",
    "feature_matrix",
    "interest_segments",
    "interests_as_of_event",
    "pca_coordinates",
    "similar_attendees",
    "split_groups",
    "split_until_fits",
    "stream_order_survey_followup",
    "topic_changes",
]

# Scenario name -> (tables fixture, session settings, jobs that run even without --exhaustive).
SCENARIOS = {
    "awkward": ("awkward", {}, JOBS),
    "ordinary": ("small", {}, MAIN_JOBS),
    "empty": ("empty", {}, MAIN_JOBS),
    "hot_groups": ("awkward", CLUSTER_SCALE, SIZE_AWARE_JOBS),
}
CASES = [
    pytest.param(
        scenario, name, marks=[] if name in default_jobs else [pytest.mark.exhaustive]
    )
    for scenario, (*_, default_jobs) in SCENARIOS.items()
    for name in JOBS
]


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else FINAL_STATES.get(name)
    )


def check_result(name: str, result: pa.Table, tables: Tables) -> None:
    if reference_sql := get_reference_sql(name):
        expected = tables.sql(reference_sql)
        assert result.column_names == expected.column_names
        assert result.schema.types == expected.schema.types
        assert_same_rows(result, expected)
    else:
        getattr(laws, name)(result, tables)


def run_and_check(
    spark, name: str, tables: Tables, settings: dict[str, str], plans: dict
) -> None:
    session = spark.newSession()
    with session_settings(session, settings):
        result = JOBS[name](session, tables.path)
        check_result(name, result.toArrow(), Tables(Path(tables.path)))
    for plan in [
        result._jdf.queryExecution().executedPlan().toString(),
        *plans.pop(session, []),
    ]:
        assert not re.search(FORBIDDEN_PLAN_NODES, plan)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since one alone leaves most cores idle. Streaming jobs run serially."""
    with recorded_plans() as plans, ThreadPoolExecutor(
        4
    ) as batch_pool, ThreadPoolExecutor(1) as stream_pool:

        def submit_case(scenario: str, name: str):
            fixture_name, settings, _ = SCENARIOS[scenario]
            pool = stream_pool if name in FINAL_STATES else batch_pool
            args = spark, name, request.getfixturevalue(fixture_name), settings, plans
            return (scenario, name), pool.submit(run_and_check, *args)

        yield dict(
            submit_case(**item.callspec.params)
            for item in request.session.items
            if "outcomes" in item.fixturenames
        )
        for pool in (batch_pool, stream_pool):
            pool.shutdown(cancel_futures=True)
    # The remaining plans come from micro-batch writes, which run in their own sessions.
    assert not [
        plan
        for recorded in plans.values()
        for plan in recorded
        if re.search(FORBIDDEN_PLAN_NODES, plan)
    ]


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_job_result(outcomes, scenario, name):
    outcomes[scenario, name].result()
