"""Stored tables that are updated incrementally, without a full rebuild.

Each update is a single commit to a :class:`~sharetrail.sources.store.Store` that also records what was ingested.
Updates are atomic and idempotent: an interrupted update changes nothing, and a repeated one has no further effect.
"""
