"""Readers for tables and delivered files, and the store that jobs publish their results to."""
