"""Filtering on derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply `df.where(condition)` without predicate pushdown, for expensive derived columns such as `lab_status`.

    Spark would push a plain filter below the cleaning steps, inlining the full expression at every
    column reference. It cannot push this filter past the generator, so each column is computed once.
    """
    return (
        df.withColumn("_passes", explode(array(condition)))
        .filter("_passes")
        .drop("_passes")
    )
