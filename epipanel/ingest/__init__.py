"""Ingest downloads into the operational tables and copy those to the warehouse's bronze layer."""
