"""Storage for corpus-sized intermediate tables."""

from pyspark.sql import DataFrame

from epitally.sources.storage import (
    ScratchSpace,
    configured,
    new_work_folder,
    save_and_reload,
)

# A single row can be several megabytes, so the Parquet writer must check sizes from the first row.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(ScratchSpace):
    """A scratch directory that cleans up shuffle files after each write to limit disk usage."""

    def store(self, df: DataFrame) -> DataFrame:
        with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return self.keep(df, _WIDE_ROW_WRITE_OPTIONS)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Persist `df` to the shared directory and reload it, so Spark knows its size and broadcasts it only if small."""
    return save_and_reload(df, new_work_folder(df.sparkSession, label))
