"""Data quality checks for rejected, missing and unreconciled records."""
