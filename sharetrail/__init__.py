"""Account-by-month market share and contact features from sales and CRM data, on Apache Spark."""

__version__ = "0.1.0"
