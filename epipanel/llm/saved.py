"""Save and load a fitted model's arrays so later runs can reuse it without refitting.

All I/O goes through Spark, so any path accessible to the session is supported.
"""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import SparkSession

from epipanel.operators.frames import local_frame

_ARRAYS_SCHEMA = "name string, array binary"


def _serialize_array(array: np.ndarray | float) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray | float) -> None:
    """Write named arrays of bounded size. Call last so a partially saved model cannot be loaded."""
    rows = [(name, _serialize_array(array)) for name, array in arrays.items()]
    local_frame(spark, rows, _ARRAYS_SCHEMA).coalesce(1).write.parquet(f"{path}/arrays")


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`, keyed by name."""
    rows = spark.read.parquet(f"{path}/arrays").collect()
    return {name: np.load(io.BytesIO(array_bytes)) for name, array_bytes in rows}
