"""Analyses that take DataFrames and return a DataFrame, with no persistent side effects."""
