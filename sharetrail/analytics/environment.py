"""Enrich account features with area-level allergy rates and weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.dates import month_index, month_start
from sharetrail.functions.series import MonthlySeries
from sharetrail.operators.features import feature_layout
from sharetrail.operators.monthly import get_measure_columns
from sharetrail.operators.series import Layout, pack_series, unpack, with_totals
from sharetrail.operators.skew import salted_join
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings

AREA_MONTH_KEYS = ["area_id", "date"]


def allergy_rates(surveys: DataFrame) -> DataFrame:
    """Compute the monthly ``allergy_rate`` per area from valid, deduplicated survey waves."""
    valid_surveys = surveys.filter(
        "respondents > 0 AND allergic BETWEEN 0 AND respondents"
    )
    unique_surveys = valid_surveys.dropna(subset=["area_id", "surveyed_on"]).distinct()
    return unique_surveys.groupBy(
        "area_id", month_start("surveyed_on").alias("date")
    ).agg((F.sum("allergic") / F.sum("respondents")).alias("allergy_rate"))


def aggregate_monthly_weather(weather_reports: DataFrame) -> DataFrame:
    """Compute ``mean_temp_c`` and ``mean_rain_mm`` per area and reported month. A mean with no readings is null."""
    valid_reports = weather_reports.dropna(subset=["area_id", "reported_on"])
    return valid_reports.groupBy(
        "area_id", month_start("reported_on").alias("date")
    ).agg(F.avg("temp_c").alias("mean_temp_c"), F.avg("rain_mm").alias("mean_rain_mm"))


def build_area_features(
    monthly_totals: DataFrame,
    areas: DataFrame,
    conditions: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    *,
    by_account: bool = False,
) -> DataFrame:
    """Build the feature table from ``monthly_totals``, adding ``area_id`` and the area's monthly ``conditions``.

    Extra measures in ``monthly_totals`` also become columns; like the conditions, they are null in months with no
    value. The packed account and area series are joined before gap filling. The join is salted to handle skew when
    many accounts share an area or have none. If ``by_account`` is set, the result is repartitioned by account.
    """
    monthly_conditions = conditions.withColumn("month", month_index("date")).drop(
        "date"
    )
    account_cols = get_measure_columns(monthly_totals)
    area_cols = get_measure_columns(monthly_conditions, ["area_id"])
    account_series = pack_series(monthly_totals, ["acct_id"], account_cols).join(
        areas.select("acct_id", "area_id"), "acct_id", "left"
    )
    # Force a sort-merge join: Spark's broadcast size estimate ignores the rows replicated by salting.
    packed = salted_join(
        account_series,
        pack_series(monthly_conditions, ["area_id"], area_cols).hint("merge"),
        ["area_id"],
        ["acct_id"],
    )
    packed = with_totals(
        packed.repartition("acct_id") if by_account else packed,
        monthly_totals,
        "unit_sales",
    )
    layout = feature_layout(settings)
    measures = {
        name: MonthlySeries(name).values[F.col("month")]
        for name in (*account_cols, *area_cols)
    } | layout.measures
    return unpack(
        packed, ["acct_id", "area_id"], Layout(layout.first, layout.last, measures)
    )


def with_local_conditions(
    monthly_totals: DataFrame,
    areas: DataFrame,
    surveys: DataFrame,
    weather_reports: DataFrame,
) -> DataFrame:
    """Add the area's allergy rate and weather to each feature row.

    ``basis`` is ``survey`` if the allergy rate is available, ``weather`` if only weather is, and ``none`` otherwise.
    """
    conditions = allergy_rates(surveys).join(
        aggregate_monthly_weather(weather_reports), AREA_MONTH_KEYS, "full"
    )
    basis = (
        F.when(F.col("allergy_rate").isNotNull(), "survey")
        .when(F.coalesce("mean_temp_c", "mean_rain_mm").isNotNull(), "weather")
        .otherwise("none")
    )
    output_cols = [
        "acct_id",
        "date",
        "unit_sales",
        "sum_events",
        "area_id",
        "allergy_rate",
        "mean_temp_c",
        "mean_rain_mm",
    ]
    return build_area_features(monthly_totals, areas, conditions).select(
        *output_cols, basis.alias("basis")
    )
