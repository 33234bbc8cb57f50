"""Data-quality checks on the raw feeds."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, lag

from epitally.functions.text import clean_field
from epitally.operators.cleaning import DATE_FIELDS, parse_date_field


def date_parse_audit(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """Count missing, unparseable, parsed and future values per date field, scanning each feed once."""
    return reduce(
        DataFrame.union,
        (_summarize_date_fields(name, raw_df) for name, raw_df in raw_feeds.items()),
    )


def _summarize_date_fields(feed_name: str, raw_df: DataFrame) -> DataFrame:
    date_cols = [name for name in raw_df.columns if name in DATE_FIELDS]
    parsed_df = raw_df.select(
        col("loaded_at").cast("date").alias("arrival"),
        *(clean_field(name).alias(f"{name}_text") for name in date_cols),
        *(parse_date_field(name).alias(name) for name in date_cols),
    )
    summary_sql = ", ".join(f"""struct(
            '{name}' AS field_name,
            count(*) - count({name}_text) AS n_missing,
            count({name}_text) - count({name}) AS n_unparsed,
            count({name}) AS n_parsed,
            count_if({name} > arrival) AS n_future,
            min({name}) AS earliest,
            max({name}) AS latest)""" for name in date_cols)
    return parsed_df.selectExpr(f"array({summary_sql}) AS fields").selectExpr(
        f"'{feed_name}' AS feed", "inline(fields)"
    )


def lab_feed_gaps(labs_raw: DataFrame, min_gap_days: int = 3) -> DataFrame:
    """Find reporting gaps for each laboratory, with the row count on the day reporting resumed."""
    lab = clean_field("performing_facility_id").alias("performing_lab")
    daily_counts = labs_raw.groupBy(
        lab, col("loaded_at").cast("date").alias("resumed")
    ).count()
    return (
        daily_counts.filter("performing_lab IS NOT NULL")
        .withColumn(
            "last_sent",
            lag("resumed").over(
                Window.partitionBy("performing_lab").orderBy("resumed")
            ),
        )
        .withColumn("silent_days", datediff("resumed", "last_sent") - 1)
        .filter(col("silent_days") >= min_gap_days)
        .selectExpr(
            "performing_lab",
            "last_sent",
            "resumed",
            "silent_days",
            "count AS backlog_rows",
        )
    )
