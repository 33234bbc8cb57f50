"""Approximate distinct counts of people tested, using mergeable HyperLogLog sketches that contain no names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    xxhash64,
)

from epitally.functions.dates import month_start
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.linkage import WEIGHT
from epitally.reports.daily import DAY
from epitally.schemas import PERSON_KEY

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8 percent.
_PRECISION = 14


def monthly_sketches(incident_rows: DataFrame) -> DataFrame:
    """Compute the record count and a `sketch` of person keys for each jurisdiction and collection month."""
    return (
        filter_without_pushdown(incident_rows, isnotnull("first_name") & isnotnull(DAY))
        .groupBy("lhj", month_start(DAY).alias("month_start"))
        .agg(
            F.sum(WEIGHT).alias("n_records"),
            hll_sketch_agg(xxhash64(*PERSON_KEY), _PRECISION).alias("sketch"),
        )
    )


def people_tested(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct people. The input may combine sketches from multiple loads."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("lhj").orderBy("month_start")
    )
    return (
        sketches.groupBy("lhj", "month_start")
        .agg(
            F.sum("n_records").alias("n_records"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("people_in_month", hll_sketch_estimate("sketch"))
        .withColumn("people_to_date", hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )
