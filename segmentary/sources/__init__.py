"""Readers for the store's tables (Parquet) and upload files (CSV), with explicit schemas."""
