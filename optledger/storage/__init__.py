"""Parquet tables with atomic commits, a build lock and shared scratch space."""
