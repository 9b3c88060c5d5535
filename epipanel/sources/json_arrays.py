"""Read JSON arrays of objects that are too large for a single task.

Spark's JSON reader treats an array as a single value. This module instead splits files at every
closing brace, which Spark can do in parallel. Running counts of quotes and braces then distinguish
boundaries between top-level objects from splits inside a string or a nested object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from epipanel.operators.skew import lookup_join
from epipanel.scratch import materialize
from epipanel.sources.files import with_file_order

_BLOCK_KEY = ["file_name", "block_start"]
_ESCAPE = r"(?s)\\."
_STRING = r'"[^"]*+(?:"|\z)'
_NEXT_OBJECT = r"^\s*,(?=\s*\{)"


def _count_character(text: Column, character: str) -> Column:
    return regexp_count(text, lit(f"[{character}]"))


def _with_prefix_sum(chunks_df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a per-file exclusive prefix sum of ``value``, windowing chunks only within a block."""

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(name).over(window) - col(name)

    values_df = chunks_df.withColumn(name, value.cast("bigint"))
    block_totals_df = values_df.groupBy(_BLOCK_KEY).agg(F.sum(name).alias(name))
    offset = sum_preceding(
        Window.partitionBy("file_name").orderBy("block_start")
    ).alias("offset")
    sums_df = values_df.join(
        block_totals_df.select(*_BLOCK_KEY, offset), _BLOCK_KEY
    ).withColumn(
        name,
        col("offset")
        + sum_preceding(Window.partitionBy(_BLOCK_KEY).orderBy("read_order")),
    )
    return materialize(sums_df.drop("offset"), name)


def split_json_arrays(
    spark: SparkSession, path: str, objects_per_part: int
) -> DataFrame:
    """Split each file's JSON array into arrays of at most ``objects_per_part`` objects.

    The result has the columns ``file_name``, ``part`` and ``text``. Nothing is parsed or repaired:
    the last part of a truncated file is invalid JSON, an unbalanced quote or brace can leave the
    rest of the file in a single invalid part, and an empty file produces no parts.
    """
    if objects_per_part < 1:
        raise ValueError("A part must hold at least one object.")
    chunks_df = with_file_order(spark.read.text(path, lineSep="}"))
    unescaped = regexp_replace("value", _ESCAPE, "")
    chunks_df = _with_prefix_sum(
        materialize(chunks_df, "pieces"), "quotes", _count_character(unescaped, '"')
    )
    delimited = concat(expr("""if(quotes % 2 = 1, '"', '')"""), unescaped, lit("}"))
    structure = regexp_replace(delimited, _STRING, "")
    chunks_df = _with_prefix_sum(
        chunks_df,
        "depth",
        _count_character(structure, "{") - _count_character(structure, "}"),
    )

    is_boundary = (
        expr("quotes % 2 = 0 AND depth = 0") & chunks_df.value.rlike(_NEXT_OBJECT)
    ).cast("int")
    chunks_df = _with_prefix_sum(
        chunks_df.withColumn("begins", is_boundary), "begun", col("begins")
    )
    chunks_df = chunks_df.withColumn(
        "part", expr(f"(begun + begins) div {objects_per_part}")
    )
    sorted_chunks = sort_array(
        collect_list(struct("block_start", "read_order", "value"))
    )
    parts_df = chunks_df.groupBy("file_name", "part").agg(
        array_join(sorted_chunks.value, "}").alias("text")
    )
    last_part_df = materialize(
        chunks_df.groupBy("file_name").agg(F.max("part").alias("last")), "ends"
    )
    suffix = when(col("part") < col("last"), "}]").otherwise("")
    text = concat(regexp_replace("text", _NEXT_OBJECT, "["), suffix)
    return lookup_join(parts_df, last_part_df, "file_name").select(
        "file_name", "part", text.alias("text")
    )
