"""functions of the filings engine."""
