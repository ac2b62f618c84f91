"""Tests that jobs with exact results match their SQL definitions and avoid unscalable query plans."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from importlib.resources import files
from unittest.mock import patch

import pytest

from sharetrail.plans.catalog import JOBS
from sharetrail.sources.store import Store
from tests.helpers import assert_matches_relation, run_reference_sql, get_final_plan

SQL_DEFINITION_NAMES = {
    entry.name.removesuffix(".sql")
    for entry in files("sharetrail.plans").joinpath("sql").iterdir()
}
JOB_TO_SQL_DEFINITION = {
    name: name for name in JOBS if name in SQL_DEFINITION_NAMES
} | {
    "clustered_focus_sales": "focus_sales",
    "export_clean_sales": "clean_sales",
    "shares_with_activity": "account_features",
    "stream_account_features": "account_features",
    "stream_contact_followups": "contact_followups",
    "stream_crm_activity": "contact_activity",
    "stream_load_sales": "latest_file_sales",
    "stream_market_share": "market_share",
    "stream_month_totals": "product_month_totals",
    "stream_sales_feed_health": "sales_feed_health",
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\([^,]* (ASC|DESC) "
)


def compare(spark, job: str, folder: str) -> None:
    # Exclude exported file names and JSON text, since Spark controls their naming and formatting.
    result_df = JOBS[job](spark, folder).drop("file_name", "record_json")
    assert_matches_relation(
        result_df, run_reference_sql(folder, JOB_TO_SQL_DEFINITION[job])
    )
    assert not UNSCALABLE_PLAN_PATTERN.search(get_final_plan(result_df))


@pytest.fixture(scope="module")
def watched_writes(spark):
    """Fail any job that writes or checkpoints an unscalable plan, since the result's plan only shows the read-back."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args):
            assert not UNSCALABLE_PLAN_PATTERN.search(
                get_final_plan(df)
            ), "this plan cannot scale"
            return action(df, *args)

        return wrapper

    with ExitStack() as patches:
        patches.enter_context(
            patch.object(
                dataframe_cls,
                "write",
                property(with_plan_check(dataframe_cls.write.fget)),
            )
        )
        patches.enter_context(
            patch.object(
                dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
            )
        )
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request, watched_writes):
    """Run the selected cases concurrently and yield their futures. Query planning dominates runtime on small data."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [
        case
        for case in cases
        if case["data"] != "small_data" or "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["job"], case["data"]): pool.submit(
            compare, spark, case["job"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", JOB_TO_SQL_DEFINITION)
def test_job_matches_sql_definition(comparisons, request, job, data):
    request.getfixturevalue(data)
    comparisons[job, data].result()


@pytest.mark.usefixtures("watched_writes")
def test_plan_check_detects_cross_join_on_publish(spark):
    with pytest.raises(AssertionError, match="cannot scale"):
        Store(spark).publish(
            {"pairs": spark.range(2).crossJoin(spark.range(2).toDF("other"))}
        )
