"""Markov chain model of how accounts switch their primary product."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetrail.operators.monthly import monthly_units
from sharetrail.runtime import create_small_dataframe

SCHEMA = (
    "product_name string, start_share double, stay_rate double, projected_share double"
)


def count_product_transitions(sales: DataFrame) -> DataFrame:
    """Count account-months by primary product and the following month's ``next_product``, which is null if absent.

    The primary product is the account's top product by units in that month; ties are broken by ascending name.
    """
    purchases = monthly_units(
        sales.filter("acct_id IS NOT NULL"), "acct_id", "product_name"
    ).filter("unit_sales > 0")
    account_window = Window.partitionBy("acct_id")
    previous_month = F.lag("month").over(
        account_window.orderBy("month", F.desc("unit_sales"), "product_name")
    )
    primary_df = purchases.withColumn(
        "is_main", ~previous_month.eqNullSafe(F.col("month"))
    ).filter("is_main")
    by_month = account_window.orderBy("month")
    next_product = F.when(
        F.lead("month").over(by_month) == F.col("month") + 1,
        F.lead("product_name").over(by_month),
    )
    return (
        primary_df.withColumn("next_product", next_product)
        .groupBy("product_name", "next_product")
        .count()
    )


def project_mix(sales: DataFrame, months: int = 60) -> DataFrame:
    """Return each product's initial share of primary products, retention rate and projected share after ``months``.

    The chain has one state per product in the dictionary, so its size does not grow with the sales data.
    """
    transitions = count_product_transitions(sales).collect()
    products = sorted({transition.product_name for transition in transitions})
    product_index = {product: index for index, product in enumerate(products)}
    initial_mix = np.zeros(len(products))
    counts = np.zeros((len(products), len(products)))
    for product, next_product, count in transitions:
        initial_mix[product_index[product]] += count
        if next_product is not None:
            counts[product_index[product], product_index[next_product]] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    initial_mix = initial_mix / initial_mix.sum()
    projected_mix = initial_mix @ np.linalg.matrix_power(transition_matrix, months)
    return create_small_dataframe(
        sales.sparkSession,
        zip(
            products,
            initial_mix,
            np.diag(transition_matrix),
            projected_mix,
            strict=True,
        ),
        SCHEMA,
    )
