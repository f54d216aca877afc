"""Operators over DataFrames: pivot, title match, sheet merge, ordering, correlation."""
