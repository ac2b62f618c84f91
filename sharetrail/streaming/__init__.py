"""Structured Streaming jobs that keep stored tables up to date.

A sale counts toward its month however late it is recorded, so no stream has a watermark and late data is never
dropped. State bounded by the number of calendar periods lives in Spark's state store. State that grows with the number
of accounts is stored in Parquet, as aggregates alongside the table they feed.
"""
