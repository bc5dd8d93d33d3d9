"""Input readers and the published-report sink."""
