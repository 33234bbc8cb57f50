"""Build worklists of pending address reviews for each jurisdiction's staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from epitally.functions.text import zip5
from epitally.operators.joins import lookup_join
from epitally.operators.residency import Area, get_latest_reviews
from epitally.schemas import ADDRESS_REVIEW, schema
from epitally.sources.delimited import read_text, write_text

UNASSIGNED = "unassigned"
WORKLIST_SCHEMA = StructType([*schema("lhj"), *ADDRESS_REVIEW])


def get_pending_reviews(
    review_queue: DataFrame, reviews: DataFrame, area: Area
) -> DataFrame:
    """Return queued tests whose participant has no review or an undecided latest review, with the assigned `lhj`.

    The jurisdiction is looked up by ZIP code, falling back to the first that lists the city, then to `UNASSIGNED`.
    """
    resolved_ids = (
        get_latest_reviews(reviews)
        .dropna(subset=["screening_id", "is_resident"])
        .select("screening_id")
    )
    zip_lookup = area.zips.groupBy(col("zipcode").alias("zip5")).agg(
        F.min("lhj").alias("zip_lhj")
    )
    city_lookup = area.cities.groupBy("city").agg(F.min("lhj").alias("city_lhj"))
    return (
        lookup_join(review_queue, resolved_ids, ["screening_id"], "anti")
        .withColumn("zip5", zip5("zipcode"))
        .join(zip_lookup, "zip5", "left")
        .join(city_lookup, "city", "left")
        .withColumn("lhj", coalesce("zip_lhj", "city_lhj", lit(UNASSIGNED)))
        .select(*WORKLIST_SCHEMA.names)
    )


def write_worklists(
    df: DataFrame, path: str, records_per_file: int = 10_000
) -> DataFrame:
    """Overwrite all worklists at `path` with files small enough for a spreadsheet, partitioned by jurisdiction.

    Returns the written rows. A very large jurisdiction is split across several write tasks.
    """
    rebalanced = df.withColumn("jurisdiction", col("lhj")).hint(
        "rebalance", "jurisdiction"
    )
    write_text(
        rebalanced,
        path,
        partition_by=["jurisdiction"],
        records_per_file=records_per_file,
    )
    return read_text(df.sparkSession, path, WORKLIST_SCHEMA)
