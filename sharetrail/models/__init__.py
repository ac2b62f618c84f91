"""Statistical models of sales and contacts.

All account-level processing runs in Spark. Data collected to the driver is bounded by the number of terms, months,
products or grid cells, and predictions are returned as column expressions.
"""
