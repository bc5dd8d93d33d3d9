"""DataFrame-to-DataFrame steps of the daily report."""
