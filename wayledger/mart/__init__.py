"""Schemas, source transformations and load logic for the sixteen data mart tables."""
