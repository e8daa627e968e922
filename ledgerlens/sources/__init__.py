"""sources of the filings engine."""
