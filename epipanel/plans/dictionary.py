"""Generate the marts' data dictionary from the model definitions used to build and test them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, posexplode

from epipanel.ingest.summary import read_operational_sources
from epipanel.operators.frames import local_frame, union_all
from epipanel.plans.build import build_models, read_marts
from epipanel.plans.models import MART_MODELS
from epipanel.sources.descriptions import GRAINS, meaning_and_unit
from epipanel.sources.warehouse import Warehouse

_COLUMN_METADATA_SCHEMA = (
    "model string, position int, column_name string, data_type string, tests string, "
    "built_from string, grain string, meaning string, unit string"
)


def _count_rows_and_nulls(model_name: str, df: DataFrame) -> DataFrame:
    """Return the table's row count and the null count for each column position."""
    null_count_exprs = ", ".join(f"count_if({column} IS NULL)" for column in df.columns)
    return df.selectExpr(
        "count(*) AS row_count", f"array({null_count_exprs}) AS nulls"
    ).select(
        lit(model_name).alias("model"),
        "row_count",
        posexplode("nulls").alias("position", "null_count"),
    )


def describe_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart column with its description, type, tests, and row and null counts."""
    column_metadata = [
        (
            model.name,
            position,
            column,
            data_type,
            ",".join(check.test for check in model.checks if check.column == column),
            ",".join(model.inputs),
            GRAINS[model.name],
            *meaning_and_unit(column),
        )
        for model in MART_MODELS
        for position, (column, data_type) in enumerate(marts[model.name].dtypes)
    ]
    stats_df = union_all(_count_rows_and_nulls(name, df) for name, df in marts.items())
    metadata_df = local_frame(
        stats_df.sparkSession, column_metadata, _COLUMN_METADATA_SCHEMA
    )
    return broadcast(metadata_df).join(stats_df, ["model", "position"])


def mart_data_dictionary(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Document every column of the stored marts, building them first if any is missing."""
    warehouse = warehouse or Warehouse.scratch(spark)
    marts = read_marts(warehouse)
    if len(marts) < len(MART_MODELS):
        built = build_models(read_operational_sources(spark, source_dir), warehouse)
        marts = {model.name: built[model.name].rows for model in MART_MODELS}
    return describe_marts(marts)
