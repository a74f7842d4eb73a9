"""Analytics jobs beyond the standard reports, each reading directly from the raw sources.

Unless a job states otherwise, strings are compared without normalization and rows are not
deduplicated.
"""
