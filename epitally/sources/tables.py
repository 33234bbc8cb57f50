"""Read Parquet input tables from a folder with one `NAME.parquet` file or directory per table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epitally.operators.residency import Area
from epitally.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Tables:
    """Reads the tables in `epitally.schemas.INPUT_TABLES` by name, e.g. `tables["labs_raw"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def area(self) -> Area:
        return Area(self["area_cities"], self["area_zips"])


def loaded_before(cutoff: date) -> Column:
    """Match rows loaded before `cutoff`, a local date or datetime, regardless of the session time zone."""
    return col("loaded_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
