"""Batch operators on DataFrames or stored tables, independent of input locations."""
