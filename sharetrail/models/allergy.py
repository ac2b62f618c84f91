"""Model the allergy rate as a function of the weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.analytics.environment import (
    AREA_MONTH_KEYS,
    allergy_rates,
    aggregate_monthly_weather,
)
from sharetrail.functions.dates import month_index
from sharetrail.operators.regression import fit_least_squares, round_to_stable_digits
from sharetrail.runtime import checkpoint_dataframe


def predict_rates(
    surveys: DataFrame, weather_reports: DataFrame, held_out_months: int = 6
) -> DataFrame:
    """Return the measured and predicted allergy rates for every area and month with a weather report.

    The rate is regressed on temperature, its square and rainfall, excluding the last ``held_out_months``. Missing
    readings are forward-filled within each area, falling back to the mean of the training months.
    """
    area_window = Window.partitionBy("area_id").orderBy("date")
    temperature = F.last("mean_temp_c", ignorenulls=True).over(area_window)
    rain = F.last("mean_rain_mm", ignorenulls=True).over(area_window)
    terms = {
        "warmth": temperature,
        "warmth_squared": temperature * temperature,
        "rain": rain,
    }
    monthly_df = checkpoint_dataframe(
        aggregate_monthly_weather(weather_reports)
        .withColumns(terms)
        .join(allergy_rates(surveys), AREA_MONTH_KEYS, "left")
    )
    last_month = F.lit(monthly_df.agg(F.max(month_index("date"))).first()[0]).cast(
        "int"
    )
    monthly_df = monthly_df.withColumn(
        "held_out", month_index("date") > last_month - held_out_months
    )
    training_means = (
        monthly_df.filter("NOT held_out")
        .agg(*(F.avg(name).alias(name) for name in terms))
        .first()
    )
    monthly_df = monthly_df.fillna(
        {name: round_to_stable_digits(training_means[name] or 0.0) for name in terms}
    )
    fit = fit_least_squares(
        monthly_df.filter("NOT held_out"), "allergy_rate", list(terms)
    )
    predicted = F.least(F.greatest(fit.predict(), F.lit(0.0)), F.lit(1.0))
    return monthly_df.select(
        *AREA_MONTH_KEYS, "allergy_rate", "held_out", predicted.alias("predicted_rate")
    )
