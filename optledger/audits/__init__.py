"""Audits for dropped, duplicated and stale rows that don't fail any data quality check."""
