"""Readers for the input tables, as batch or streaming DataFrames."""
