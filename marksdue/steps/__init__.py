"""Standalone jobs for each step of the two reports, used to trace a value back to its source."""
