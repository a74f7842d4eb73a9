"""Extracts for downstream use: slices, samples, labels, re-keyed tables and database exports."""
