"""Column expressions for exact rounding, labels, dates, statistics and parsing raw data."""
