"""Base class and shared helpers for the streaming jobs.

No job sets a watermark, because reports that arrive months late must still be counted and deduplicated.
Each job stores its checkpoint and tables under one path and resumes from there on restart.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from epitally.rules import DEFAULT_RULES, CaseRules
from epitally.schemas import Feed
from epitally.sources.storage import configured

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}


def read_feed_stream(
    spark: SparkSession, folder: str, feed: Feed, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's raw rows from the Parquet files that land in `folder` or its subfolders."""
    reader = spark.readStream.schema(feed.arrival_schema).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key. Only the keys are stored as state.

    A streaming `dropDuplicates` has no map-side combine, so all rows for a hot key would be shuffled
    to one task. Each Arrow batch is therefore deduplicated first, which needs no state.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "_row", pa.array(range(len(batch)), pa.int64())
            )
            first_indices = indexed.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams so that they share micro-batches. Use `demultiplex_batch` to separate them again."""
    combined, *others = (
        df.select(struct("*").alias(name)) for name, df in streams.items()
    )
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    return batch_df.filter(isnotnull(stream_name)).select(f"{stream_name}.*")


@dataclass
class StreamJob:
    """A streaming job that stores its checkpoint and tables under `path`.

    `every` is the trigger interval, such as '5 minutes'. Without it, the job processes the available data and stops.
    Spark fixes the number of state partitions on the first run and commits each one in every micro-batch, so
    `state_partitions` can set that number independently of the session's shuffle partitions.
    """

    spark: SparkSession
    path: str
    rules: CaseRules = DEFAULT_RULES
    every: str | None = None
    state_partitions: int | None = None

    # Jobs with unbounded state set this to store it off-heap in RocksDB.
    remembers_every_key: ClassVar[bool] = False

    def _append_to_table(self, df: DataFrame) -> StreamingQuery:
        """Append using Spark's file sink, whose metadata log guarantees exactly-once output."""
        return self._start(
            df.writeStream.format("parquet").option("path", f"{self.path}/table")
        )

    def _read_table(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/table")

    def _for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[str, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Cache each micro-batch and pass it to `handler` with a batch name that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # Force evaluation: state only advances if the batch is computed, even a replay that `handler` skips.
                batch_df.count()
                handler(f"batch{batch_id}", batch_df)
            finally:
                batch_df.unpersist()

        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        settings = dict(_ROCKSDB_SETTINGS) if self.remembers_every_key else {}
        if self.state_partitions is not None:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(self.state_partitions)
        # A query copies the session config when it starts, so the overrides can be reverted afterwards.
        with configured(self.spark, settings):
            return writer.start()
