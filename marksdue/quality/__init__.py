"""Data quality checks and audits for delivered files, manually maintained lists and reports."""
