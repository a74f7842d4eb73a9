"""Pipeline entry points: load the mart, publish all reports, or do both from CSV files."""
