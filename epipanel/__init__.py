"""Epidemic reporting on Spark: from raw downloads to tested marts, live tables and models."""

__version__ = "0.2.0"
