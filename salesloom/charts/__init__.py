"""Aggregations for the sales charts, returned as flat DataFrames."""
