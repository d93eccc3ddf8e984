"""Readers and writers: Parquet tables of the store export, CSV import/export files."""
