"""Readers and writers for input tables, catalog tables, raw files and scratch space."""
