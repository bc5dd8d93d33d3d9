"""Query entry points and the daily and backfill jobs."""
