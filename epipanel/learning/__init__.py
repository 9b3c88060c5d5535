"""Feature engineering, model training and clustering on the country reports."""
