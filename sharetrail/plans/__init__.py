"""Jobs: functions that take ``(spark, data_dir)``, read tables from the data directory and return a DataFrame.

The ``sql`` directory contains reference queries in plain DuckDB SQL that define the exact results of these jobs; see
:mod:`sharetrail.plans.definitions`.
"""
