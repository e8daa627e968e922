"""plans of the filings engine."""
