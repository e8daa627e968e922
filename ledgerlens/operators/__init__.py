"""operators of the filings engine."""
