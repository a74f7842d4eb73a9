"""Data quality reports on the raw sources, to help get issues fixed upstream."""
