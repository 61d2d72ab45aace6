"""Sinks for publishing reports and tables. They never delete or overwrite a file."""
