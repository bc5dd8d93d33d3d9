"""Streaming variants of the report steps: running collection totals over
payment files as they land."""
