"""Window, ranking and merge operators that handle key skew and return exact results."""
