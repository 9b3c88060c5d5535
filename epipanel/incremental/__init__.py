"""Incremental loads: appends, upserts, change data capture (CDC) and SCD Type 2 history."""
