"""Small DataFrames built from literals, such as report metrics or model coefficients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Like ``createDataFrame``, but with a single partition and without starting Python workers."""
    values = array(*(struct(*(lit(value) for value in row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )
