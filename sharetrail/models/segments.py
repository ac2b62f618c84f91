"""Segment accounts by their purchase and contact patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.functions.numbers import clipped_log1p, varies
from sharetrail.operators.kmeans import fit_centroids, nearest_centroid
from sharetrail.operators.regression import round_to_stable_digits
from sharetrail.runtime import checkpoint_dataframe
from sharetrail.settings import require_positive

MEASURES = ("volume", "regularity", "contact_level")


def segment_accounts(
    features: DataFrame, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each account's three measures and its k-means ``segment``, numbered by ascending volume.

    The measures are standardised for clustering but returned unscaled.
    """
    require_positive("segments", segments)
    accounts = checkpoint_dataframe(
        features.groupBy("acct_id").agg(
            clipped_log1p(F.avg("unit_sales")).alias("volume"),
            (F.count_if(F.col("unit_sales") > 0) / F.count("*")).alias("regularity"),
            clipped_log1p(F.avg("sum_events")).alias("contact_level"),
        )
    )
    mean_and_stddev = (
        F.array(F.avg(name), F.when(varies(name), F.stddev_pop(name)))
        for name in MEASURES
    )
    moments = accounts.agg(*mean_and_stddev).first()
    z_scores = {
        f"{name}_score": (
            (F.col(name) - round_to_stable_digits(mean))
            / round_to_stable_digits(stddev)
            if stddev
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(MEASURES, moments, strict=True)
    }
    scaled_df = accounts.withColumns(z_scores)
    centroids = fit_centroids(scaled_df, "acct_id", list(z_scores), segments, seed)
    return scaled_df.select(
        "acct_id",
        *MEASURES,
        nearest_centroid(list(z_scores), centroids).alias("segment"),
    )
