"""Determine residency for screening tests from their city and ZIP code."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, isnotnull, nvl2

from epitally.functions.text import clean_field, strip_and_uppercase
from epitally.operators.cleaning import normalize_screening
from epitally.operators.joins import lookup_join
from epitally.operators.near import fuzzy_join
from epitally.operators.ranking import first_per_group
from epitally.schemas import CLEAN_SCREENING


@dataclass(frozen=True)
class Area:
    """Lookup tables of an area's cities (`city`, uppercase) and ZIP codes (`zipcode`), matched exactly.

    Reports by jurisdiction also need `lhj` in both tables and `population` in `zips`. The tables are
    joined without a hint, so Spark broadcasts them only if they are below the auto-broadcast threshold.
    """

    cities: DataFrame
    zips: DataFrame

    @classmethod
    def from_lists(
        cls, spark: SparkSession, cities: Iterable[str], zips: Iterable[str]
    ) -> Self:
        # Spark has size statistics for an Arrow table, unlike a Python list, so it can plan a broadcast join.
        return cls(
            spark.createDataFrame(pa.table({"city": pa.array(cities, pa.string())})),
            spark.createDataFrame(pa.table({"zipcode": pa.array(zips, pa.string())})),
        )


@dataclass(frozen=True)
class Jurisdiction:
    """A single jurisdiction within an area whose lookup tables have an `lhj` column."""

    lhj: str
    area: Area

    def own(self, df: DataFrame) -> DataFrame:
        return df.filter(col("lhj") == self.lhj)

    def residents(self, tests: DataFrame) -> DataFrame:
        return filter_residents(
            tests, Area(self.own(self.area.cities), self.own(self.area.zips))
        )


def flag_listed(
    df: DataFrame, value: Column, lookup: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`: 1 if `value` is in the single-column table `lookup`, otherwise 0 (including for nulls)."""
    lookup_values = lookup.toDF("_entry").distinct()
    return (
        df.join(lookup_values, value == col("_entry"), "left")
        .withColumn(flag_col, isnotnull("_entry").cast("int"))
        .drop("_entry")
    )


def flag_residency(tests: DataFrame, area: Area) -> DataFrame:
    """Add the `county_city` and `county_zip` flags to normalized screening tests."""
    with_city_flag = flag_listed(
        tests, col("city"), area.cities.select("city"), "county_city"
    )
    return flag_listed(
        with_city_flag, col("zipcode"), area.zips.select("zipcode"), "county_zip"
    )


def is_resident() -> Column:
    """Return a predicate that is true when `flag_residency` matched both the city and the ZIP code."""
    return expr("county_city = 1 AND county_zip = 1")


def filter_residents(tests: DataFrame, area: Area) -> DataFrame:
    return (
        tests.join(area.zips, "zipcode", "semi")
        .join(area.cities, "city", "semi")
        .selectExpr(*tests.columns)
    )


def clean_screening(raw: DataFrame, area: Area, carry: Sequence[str] = ()) -> DataFrame:
    """Return residents' normalized screening tests, passing through the raw `carry` columns. Duplicates are kept."""
    return filter_residents(normalize_screening(raw, carry), area)


def address_review(raw: DataFrame, area: Area) -> DataFrame:
    """Return exactly the tests that `clean_screening` filters out, with their residency flags."""
    return flag_residency(normalize_screening(raw), area).filter(~is_resident())


def screening_by_jurisdiction(tests: DataFrame, area: Area) -> DataFrame:
    """Add `lhj` to normalized tests, with one row per jurisdiction that matches both city and ZIP code."""
    zips = area.zips.select("zipcode", "lhj").distinct()
    return tests.join(zips, "zipcode").join(area.cities, ["city", "lhj"], "semi")


def suggest_cities(spellings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the closest `suggestion` and its `distance` for each `city` within two edits of one in `cities`."""
    input_names, reference_names = (
        df.selectExpr("city AS text").distinct() for df in (spellings, cities)
    )
    return (
        fuzzy_join(input_names, reference_names)
        .groupBy(col("text").alias("city"))
        .agg(
            expr("min_by(other_text, struct(distance, other_text)) AS suggestion"),
            expr("min(distance) AS distance"),
        )
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest address review for each participant, keyed by `screening_id`."""
    latest = first_per_group(
        reviews, ["participant_id"], [desc("reviewed_at"), desc("review_id")]
    )
    return latest.withColumnRenamed("participant_id", "screening_id")


def correct_addresses(raw: DataFrame, reviews: DataFrame, area: Area) -> DataFrame:
    """Apply each participant's latest corrections to their screening tests and recompute the residency flags.

    `resident_before` holds the residency result before correction. A null correction leaves the field
    unchanged, whereas a blank one clears it.
    """
    flagged = flag_residency(normalize_screening(raw), area).withColumn(
        "resident_before", is_resident()
    )
    corrections = get_latest_reviews(reviews).select(
        "screening_id", "fixed_city", "fixed_zipcode"
    )
    corrected = lookup_join(flagged, corrections, ["screening_id"]).withColumns(
        {
            "city": nvl2(
                "fixed_city", strip_and_uppercase(clean_field("fixed_city")), "city"
            ),
            "zipcode": nvl2("fixed_zipcode", clean_field("fixed_zipcode"), "zipcode"),
        }
    )
    return flag_residency(
        corrected.selectExpr(*CLEAN_SCREENING.names, "resident_before"), area
    )
