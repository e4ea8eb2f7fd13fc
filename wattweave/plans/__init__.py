"""Analyses that take DataFrames and return DataFrames."""
