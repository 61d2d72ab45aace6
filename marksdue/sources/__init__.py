"""Readers for the input tables and for delivered CSV files and workbooks."""
