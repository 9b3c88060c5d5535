"""Data quality: declarative model tests, audits of stored tables and validation of downloads."""
