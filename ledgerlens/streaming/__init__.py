"""streaming of the filings engine."""
