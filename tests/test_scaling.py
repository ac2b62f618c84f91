"""Test query plan properties that matter on a cluster: few scans, no shuffles of raw rows, and no partition skew."""

from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sharetrail.analytics.contacts import (
    compute_activity_by_type,
    attribute_to_last_contact,
)
from sharetrail.analytics.environment import build_area_features
from sharetrail.operators.ranking import with_running_totals
from sharetrail.operators.skew import with_group_aggregates
from sharetrail.plans.catalog import JOBS
from sharetrail.runtime import get_checkpoint_root
from tests.helpers import (
    assert_rows_equal,
    configured,
    get_final_plan,
    month,
    written_plans,
)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_job_plan(spark, job: str, data_dir: str) -> str:
    result_df = JOBS[job](spark, data_dir)
    result_df.collect()
    return get_final_plan(result_df)


def largest_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition. Hashing all columns prevents column pruning."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("area_market_share", 2),
        ("buyer_cohort_retention", 1),
        ("buying_lapses", 2),
        ("contact_carryover", 1),
        ("crm_activity_by_type", 1),
        ("feature_window_sweep", 2),
        ("market_share_all_products", 1),
        ("market_share_as_first_known", 1),
        ("market_share_compat", 1),
        ("shares_with_activity", 2),
        ("top_accounts_by_share", 1),
    ],
)
def test_accounts_and_totals_share_one_scan_per_table(spark, small_data, job, tables):
    plan = get_job_plan(spark, job, small_data)
    assert plan.count("FileScan") == tables and "ReusedExchange" in plan


def test_feature_plan_has_no_joins_sorts_or_unused_columns(spark, small_data):
    plan = get_job_plan(spark, "shares_with_activity", small_data)
    assert not [
        token
        for token in ("Join", "Sort ", "Window", "created_at", "event_type")
        if token in plan
    ]
    assert (
        "partial_sum" in plan and "partial_count" in plan and "IsNotNull(date)" in plan
    )


@pytest.mark.parametrize(
    "job", ["required_fields_audit", "depot_records", "sales_repair_list"]
)
def test_sales_file_wrapper_and_payload_are_each_parsed_once(spark, small_data, job):
    with written_plans(spark) as plans:
        plans.append(get_job_plan(spark, job, small_data))
    assert "".join(plans).count("from_json") == 2


def test_area_conditions_are_joined_before_gap_filling(spark, small_data):
    downstream_plan, _, upstream_plan = get_job_plan(
        spark, "allergy_weather_features", small_data
    ).partition("Generate")
    assert (
        not [
            token for token in ("Exchange", "Sort", "Join") if token in downstream_plan
        ]
        and "Join" in upstream_plan
    )


def test_top_accounts_applies_partial_limit_before_shuffle(spark, small_data):
    assert "10, Partial" in get_job_plan(spark, "top_accounts_by_share", small_data)


def test_running_totals_distribute_skewed_group_and_match_window(spark):
    df = spark.range(6000).selectExpr(
        "IF(id % 50 = 0, id % 7, -1) AS team", "id", "id % 13 - 3 AS points"
    )
    order_by = [F.desc("points"), F.asc("id")]
    team_window = Window.partitionBy("team")
    expected_df = df.select(
        "id",
        F.sum("points").over(team_window.orderBy(*order_by)),
        F.sum("points").over(team_window),
    )
    with configured(spark, CLUSTER_LIKE_CONF):
        totals_df = with_running_totals(
            df, ["team"], order_by, {"points": F.col("points")}
        )
        assert_rows_equal(
            totals_df.select("id", "running_points", "total_points"), expected_df
        )
        assert largest_partition_fraction(totals_df) < 0.2


def test_attribution_distributes_skewed_and_null_account_keys(spark):
    account_expr = "CASE id % 3 WHEN 0 THEN 'chain' WHEN 1 THEN CAST(id % 500 AS STRING) END AS acct_id"
    base_df = spark.range(30_000).selectExpr(
        "id",
        account_expr,
        "date_add(DATE '2021-01-01', CAST(id % 1001 AS INT)) AS date",
    )
    created_at_expr = (
        "IF(acct_id IS NULL, NULL, CAST(date AS TIMESTAMP_NTZ)) AS created_at"
    )
    sales_df = base_df.selectExpr(
        "acct_id",
        "'Quandrivex' AS product_name",
        "date",
        "id AS unit_sales",
        created_at_expr,
    )
    events_df = base_df.dropna().selectExpr("acct_id", "'call' AS event_type", "date")
    with configured(spark, CLUSTER_LIKE_CONF):
        attributed_df = attribute_to_last_contact(sales_df, events_df)
        assert_rows_equal(
            attributed_df.groupBy("days_since").count(), [(0, 20_000), (None, 10_000)]
        )
        assert largest_partition_fraction(attributed_df) < 0.1


def test_attribution_distributes_single_skewed_account_day(spark):
    account_expr = "IF(id % 3 = 0, 'chain', CAST(id AS STRING)) AS acct_id"
    date_expr = "date_add(DATE '2021-01-01', CAST(id % 3 AS INT)) AS date"
    base_df = spark.range(0, 60_000, 1, 16).selectExpr("id", account_expr, date_expr)
    created_at_expr = "CAST(date AS TIMESTAMP_NTZ) AS created_at"
    sales_df = base_df.selectExpr(
        "acct_id",
        "'Quandrivex' AS product_name",
        "date",
        "xxhash64(id) AS unit_sales",
        created_at_expr,
    )
    events_df = base_df.selectExpr("acct_id", "'call' AS event_type", "date")
    low_skew_threshold_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with configured(spark, CLUSTER_LIKE_CONF | low_skew_threshold_conf):
        assert (
            largest_partition_fraction(attribute_to_last_contact(sales_df, events_df))
            < 0.1
        )


def test_group_aggregates_distribute_skewed_group_and_match_window(spark):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, -1, id % 2000) AS team", "id")
    with configured(spark, CLUSTER_LIKE_CONF):
        joined_df = with_group_aggregates(df, "team", "id", F.sum("id").alias("total"))
        assert_rows_equal(
            joined_df,
            df.withColumn("total", F.sum("id").over(Window.partitionBy("team"))),
        )
        assert largest_partition_fraction(joined_df) < 0.1


def test_activity_by_type_distributes_account_with_many_event_types(spark):
    account_expr = "IF(id % 3 = 0, 'chain', CAST(id AS STRING)) AS acct_id"
    events_df = spark.range(9000).selectExpr(
        account_expr, "CAST(id AS STRING) AS event_type", "DATE '2021-01-01' AS date"
    )
    with configured(spark, CLUSTER_LIKE_CONF):
        assert largest_partition_fraction(compute_activity_by_type(events_df)) < 0.1


def test_area_join_distributes_skewed_area(spark):
    areas_df = spark.range(9000).selectExpr(
        "CAST(id AS STRING) AS acct_id", "IF(id % 3 = 0, 0, id) AS area_id"
    )
    date_col = F.lit(month(1)).alias("date")
    conditions_df = areas_df.select(
        "area_id", date_col, F.lit(0.5).alias("rate")
    ).distinct()
    sums_df = areas_df.selectExpr(
        "acct_id", "(2021 - 1970) * 12 AS month", "1L AS unit_sales", "1L AS sum_events"
    )
    with configured(spark, CLUSTER_LIKE_CONF):
        joined_df = build_area_features(sums_df, areas_df, conditions_df)
        assert (
            joined_df.filter("rate = 0.5").count() == 9000
            and largest_partition_fraction(joined_df) < 0.15
        )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock(**{"sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
