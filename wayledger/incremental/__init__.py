"""Incrementally updated tables.

Each class processes one batch at a time and skips committed batches, so an interrupted job can
safely be rerun. The accompanying job functions replay a source's history year by year.
"""
