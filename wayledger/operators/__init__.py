"""Domain-agnostic operators that take DataFrames and column names and return a DataFrame.

Every operator stays distributed under heavy key skew.
"""
