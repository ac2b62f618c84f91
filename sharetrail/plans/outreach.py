"""Jobs that analyze field team outreach: contact reach, coverage gaps and post-contact outcomes."""

from pyspark.sql import DataFrame, SparkSession

from sharetrail.analytics import buyers, contacts, sketches
from sharetrail.plans.inputs import Inputs
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings


def crm_activity_by_type(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each account's monthly and trailing contact activity by contact type."""
    return contacts.compute_activity_by_type(Inputs(spark, data_dir).events, settings)


def contact_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially decayed contact activity over each account's full history, with a one-month half-life."""
    return contacts.carryover(Inputs(spark, data_dir).events)


def rival_contact_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Combine own and competitor contacts and compute each account's trailing share of voice."""
    inputs = Inputs(spark, data_dir)
    return contacts.share_of_voice(inputs.events, inputs.rival_events, settings)


def approx_contact_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts contacted in each month, and in the quarter and year up to that month."""
    return sketches.estimate_contact_reach(Inputs(spark, data_dir).events)


def last_contact_attribution(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each focus product sale to the account's latest contact in the 90 days before the sale was recorded."""
    inputs = Inputs(spark, data_dir)
    return contacts.attribute_to_last_contact(
        inputs.sales, inputs.events, settings.focus_product
    )


def first_contact_sales_profile(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute average focus product sales for the six months before and after an account's first contact."""
    inputs = Inputs(spark, data_dir)
    return contacts.compute_sales_around_first_contact(
        inputs.sales, inputs.events, settings.focus_product
    )


def neglected_buyers(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find accounts that bought the focus product but had no contacts in the trailing window."""
    inputs = Inputs(spark, data_dir)
    return contacts.find_purchases_without_contact(
        inputs.sales, inputs.events, settings
    )


def buying_lapses(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find gaps of three or more months in a past buyer's focus product purchases, and the contacts during each gap."""
    inputs = Inputs(spark, data_dir)
    return buyers.find_purchase_gaps(
        inputs.sales, inputs.events, settings.focus_product
    )
