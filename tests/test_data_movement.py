"""Tests for shuffle volume between the delivered files and the published tables. All files are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sharetrail.analytics.quality import compute_control_totals
from sharetrail.incremental.history import SalesHistory, as_initial_load
from sharetrail.operators.features import account_sums
from sharetrail.plans.inputs import Inputs
from sharetrail.runtime import create_small_dataframe
from sharetrail.sources.store import Store
from tests.helpers import (
    append_rows,
    assert_rows_equal,
    configured,
    make_delivery,
    make_event,
    get_final_plan,
    month,
    record,
    make_sale,
    make_sales_file,
    written_plans,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def count_shuffled_rows(df) -> int:
    """Collect the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_writes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_writes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_writes(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_writes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_writes(df._jdf.queryExecution().executedPlan())


def make_balanced_inputs(spark, data_folder, content: str) -> Inputs:
    """Build inputs whose sales_files table has one part file per core."""
    data = data_folder()
    for i in range(spark.sparkContext.defaultParallelism):
        append_rows(data, "sales_files", [(f"{i}.json", content)])
    return Inputs(spark, data)


def test_balanced_file_scan_is_not_shuffled(spark, data_folder):
    assert (
        count_shuffled_rows(
            make_balanced_inputs(spark, data_folder, make_sales_file(record())).files(
                "sales_files"
            )
        )
        == 0
    )


def test_single_row_group_is_repartitioned_regardless_of_scan_task_count(
    spark, data_folder
):
    data = data_folder(
        sales_files=[(f"{i}.json", make_sales_file()) for i in range(1000)]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        partition_sizes = Counter(
            Inputs(spark, data)
            .files("sales_files")
            .select(F.spark_partition_id())
            .collect()
        )
    assert (
        partition_sizes.total() == 1000
        and max(partition_sizes.values())
        <= 2000 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(("per_month", "is_gathered"), [(5000, False), (3, True)])
def test_ingest_shuffles_only_to_avoid_small_files(
    spark, data_folder, tmp_path, per_month, is_gathered
):
    inputs = make_balanced_inputs(
        spark,
        data_folder,
        make_sales_file(*[record(number=1), record(number=2)] * per_month),
    )
    history = SalesHistory(Store(spark, tmp_path / "store"), inputs.dictionary)
    files_df = inputs.table("sales_files")
    with written_plans(spark) as plans:
        history.ingest(as_initial_load(files_df))
    assert any("Exchange" in plan for plan in plans) == is_gathered
    assert_rows_equal(
        history.sales().groupBy("date").count(),
        [(month(n), per_month * files_df.count()) for n in (1, 2)],
    )
    (records_dir,) = history.store.latest().locations()["records"]
    assert {path.parent.name for path in Path(records_dir).rglob("*.parquet")} == {
        f"sales_month={month(n)}" for n in (1, 2)
    }


def test_file_versions_are_broadcast_unless_over_size_limit(
    spark, data_folder, monkeypatch
):
    initial_files = [
        ("a.json", make_sales_file(*[record()] * 500)),
        ("b.json", make_sales_file(record(units=2))),
    ]
    refreshes = [
        make_delivery(1, "b.json", make_sales_file(record(units=3))),
        make_delivery(2, "b.json", ""),
    ]
    inputs = Inputs(
        spark, data_folder(sales_files=initial_files, sales_refreshes=refreshes)
    )
    history = SalesHistory(Store(spark), inputs.dictionary)
    expected = [("a.json", 1)] * 500 + [("b.json", 3)]
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        history.ingest(as_initial_load(inputs.table("sales_files")))
        with written_plans(spark) as plans:
            history.ingest(inputs.table("sales_refreshes"))
        assert [
            "Exchange hashpartitioning" in plan for plan in plans if "from_json" in plan
        ] == [False]
        assert count_shuffled_rows(history.sales()) < 20
        assert_rows_equal(history.sales().select("file_path", "unit_sales"), expected)
        monkeypatch.setattr("sharetrail.incremental.history.MAX_BROADCAST_BYTES", 10)
        assert "Broadcast" not in get_final_plan(history.sales())
        assert_rows_equal(history.sales().select("file_path", "unit_sales"), expected)


def test_account_sums_by_year_match_baseline_with_fewer_shuffled_rows(
    spark, data_folder
):
    sales = [
        make_sale(str(account), "q", month_num, account - 3)
        for account in range(20)
        for month_num in range(1, 25)
    ]
    sales += [
        make_sale("A", "q", 2, None),
        make_sale("A", "q", -700, 1),
        make_sale(None, "q", 3, 2),
        make_sale("A", "p", 3, 4),
    ] * 2
    events = [
        make_event(str(account), month_num)
        for account in range(20)
        for month_num in (-700, 1, *range(1, 25))
    ]
    inputs = Inputs(spark, data_folder(sale_records=sales, crm_events=events))
    baseline_df, by_year_df = (
        account_sums(inputs.sales, inputs.events, "Quandrivex", by_year=flag)
        for flag in (False, True)
    )
    assert by_year_df.dtypes == baseline_df.dtypes
    assert_rows_equal(by_year_df, baseline_df)
    assert count_shuffled_rows(by_year_df) * 8 < count_shuffled_rows(baseline_df)


def test_control_totals_avoid_shuffling_one_row_per_account_month(spark):
    date_expr = "add_months(DATE '2021-01-01', INT(id % 24)) AS date"
    sales_df = spark.range(0, 2400, 1, 2).selectExpr(
        "STRING(id DIV 24) AS acct_id", date_expr, "2L AS unit_sales"
    )
    totals_df = compute_control_totals(sales_df, "sales")
    assert_rows_equal(
        totals_df,
        [("sales", month(month_num), 100, 100, 200) for month_num in range(1, 25)],
    )
    assert count_shuffled_rows(totals_df) < 400


def test_control_totals_match_count_distinct(spark):
    days = [
        None,
        date(1, 1, 1),
        date(1969, 12, 31),
        date(9999, 12, 31),
        *(month(n, 9) for n in range(-14, 62)),
    ]
    accounts = [None, "", "a", "A", "a "]
    records = [
        (account, day, None if i % 7 == 0 else i - 9)
        for step, account in enumerate(accounts, start=1)
        for i, day in enumerate([*days[::step], *days[:3]])
    ]
    activity_df = create_small_dataframe(
        spark, records, "acct_id string, date date, sum_events bigint"
    )
    expected_df = activity_df.groupBy(
        F.lit("crm_activity"), F.trunc("date", "month")
    ).agg(
        F.count("*"),
        F.count_distinct("acct_id"),
        F.sum(F.coalesce("sum_events", F.lit(0))),
    )
    assert_rows_equal(compute_control_totals(activity_df, "crm_activity"), expected_df)
