"""Tests that streaming jobs match batch results for any arrival order or micro-batching, and recover on restart."""

from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from sharetrail.errors import MissingColumnError
from sharetrail.operators.cleaning import validate_events
from sharetrail.plans import streams
from sharetrail.plans.inputs import Inputs
from sharetrail.sources import store as store_module
from sharetrail.sources.store import Store
from sharetrail.streaming import accounts, sales
from tests.helpers import (
    append_rows,
    assert_matches_relation,
    assert_rows_equal,
    make_delivery,
    make_event,
    run_reference_sql,
    month,
    record,
    make_sale,
    make_sales_file,
    stopping_at_version,
)
from tests.samples import generate_edge_case_tables

STREAMED_TABLES = ("sale_records", "crm_events", "sales_files", "sales_refreshes")
JOB_TO_SQL_DEFINITION = {
    "stream_account_features": "account_features",
    "stream_contact_followups": "contact_followups",
    "stream_crm_activity": "contact_activity",
    "stream_load_sales": "latest_file_sales",
    "stream_market_share": "market_share",
    "stream_month_totals": "product_month_totals",
    "stream_sales_feed_health": "sales_feed_health",
}


@pytest.mark.parametrize("job", JOB_TO_SQL_DEFINITION)
def test_processes_exactly_once_with_failures_before_and_after_commit(
    spark, data_folder, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    tables = generate_edge_case_tables(seed=2, size=400)
    data_dir = data_folder(
        product_aliases=tables["product_aliases"],
        **{name: tables[name][0::4] for name in STREAMED_TABLES}
    )

    def run_job():
        return getattr(streams, job)(
            spark, data_dir, store_dir=tmp_path / "store", files_per_batch=1
        )

    def append_batch(batch_index):
        for name in STREAMED_TABLES:
            append_rows(data_dir, name, tables[name][batch_index::4])

    append_batch(1)
    append_batch(2)
    with stopping_at_version(2, published=False):
        run_job()
    with stopping_at_version(3, published=True):
        run_job()
    append_batch(3)
    assert_matches_relation(
        run_job(), run_reference_sql(data_dir, JOB_TO_SQL_DEFINITION[job])
    )
    assert not spark.streams.active


def test_live_table_reflects_late_data_from_either_stream(spark, data_folder):
    data_dir = data_folder(
        sale_records=[make_sale("B", "p", 1, 3)],
        crm_events=[make_event("A", 2), make_event("A", 3)],
    )
    inputs = Inputs(spark, data_dir)
    input_streams = inputs.stream("sale_records"), inputs.stream("crm_events")
    live_table = accounts.live_account_features(
        *input_streams, inputs.dictionary, Store(spark), interval="0.2 seconds"
    )

    def process_and_read():
        for query in live_table.queries.values():
            query.processAllAvailable()
        return live_table.rows().select("date", "unit_sales", "sum_events")

    try:
        assert_rows_equal(process_and_read(), [])
        append_rows(data_dir, "sale_records", [make_sale("A", "q", 3, 4)])
        assert_rows_equal(process_and_read(), [(month(2), 0, 1), (month(3), 4, 1)])
        append_rows(data_dir, "crm_events", [make_event("A", 1)])
        assert_rows_equal(
            process_and_read(), [(month(1), 0, 1), (month(2), 0, 1), (month(3), 4, 1)]
        )
    finally:
        live_table.stop()


def test_stream_accepts_empty_source_but_rejects_missing_path_or_columns(
    spark, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_crm_activity(spark, str(tmp_path))
    table_dir = tmp_path / "crm_events.parquet"
    table_dir.mkdir()
    assert streams.stream_crm_activity(spark, str(tmp_path)).isEmpty()
    spark.range(1).write.mode("append").parquet(str(table_dir))
    with pytest.raises(MissingColumnError, match="acct_id"):
        streams.stream_crm_activity(spark, str(tmp_path))


def test_deduplicates_repeated_deliveries(spark, data_folder):
    delivery = make_delivery(1, "a.json", make_sales_file(record(), record()))
    data_dir = data_folder(sales_refreshes=[delivery, delivery])
    append_rows(data_dir, "sales_refreshes", [delivery])
    assert streams.stream_load_sales(spark, data_dir, files_per_batch=1).count() == 2


def test_sequential_jobs_sharing_a_store_each_read_full_stream(
    spark, awkward_data, tmp_path
):
    for job in ("stream_month_totals", "stream_market_share"):
        result_df = getattr(streams, job)(
            spark, awkward_data, store_dir=tmp_path / "store"
        )
        assert_matches_relation(
            result_df, run_reference_sql(awkward_data, JOB_TO_SQL_DEFINITION[job])
        )


def test_rejected_rows_are_quarantined_exactly_once(spark, awkward_data):
    inputs = Inputs(spark, awkward_data)
    store = Store(spark)
    for _ in range(2):
        live_table = accounts.live_crm_activity(inputs.stream("crm_events"), store)
        live_table.finish()
    assert_rows_equal(
        live_table.quarantine(), validate_events(inputs.table("crm_events")).rejected
    )


def test_feed_health_quarantines_null_created_at_and_preserves_shuffle_partitions(
    spark, data_folder
):
    records = [make_sale(None, "what", 1, None, recorded=2), ("A", "q", None, 1, None)]
    inputs = Inputs(spark, data_folder(sale_records=records))
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    live_table = sales.live_feed_health(
        inputs.stream("sale_records"), inputs.dictionary, Store(spark)
    )
    assert_rows_equal(live_table.finish(), [(month(2, 15), 1, 1, 1, 0, 1, 1)])
    assert_rows_equal(live_table.quarantine().select("reason"), [("no_created_at",)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_stream_does_not_modify_caller_session_config(spark, data_folder):
    data_dir = data_folder(sale_records=[make_sale("A", "q", 1, 1)])
    with patch.object(
        spark.conf, "set", side_effect=AssertionError("the session was changed")
    ):
        assert streams.stream_month_totals(spark, data_dir).count() == 1


@pytest.mark.parametrize(
    "job", [streams.stream_market_share, streams.stream_month_totals]
)
def test_aggregate_stores_reject_changed_dictionary(spark, data_folder, tmp_path, job):
    data_dir = data_folder(
        sale_records=[make_sale("A", "q", 1, 1), make_sale("A", "new", 1, 1)]
    )
    job(spark, data_dir, store_dir=tmp_path / "store")
    append_rows(data_dir, "product_aliases", [(9, "new", "Quandrivex")])
    with pytest.raises(ValueError, match="another dictionary"):
        job(spark, data_dir, store_dir=tmp_path / "store")


@pytest.mark.parametrize("job", ["stream_month_totals", "stream_sales_feed_health"])
def test_aggregations_run_when_application_config_is_set_on_existing_session(
    spark, data_folder, job
):
    session = SparkSession.builder.config("spark.executor.memory", "2g").getOrCreate()
    data_dir = data_folder(sale_records=[make_sale("A", "q", 1, 2)])
    assert_matches_relation(
        getattr(streams, job)(session, data_dir),
        run_reference_sql(data_dir, JOB_TO_SQL_DEFINITION[job]),
    )
