"""Parquet tables updated in named batches, each committed atomically and exactly once.

A batch is written to a new folder and then marked as committed. Readers see only committed folders,
so an interrupted write does not affect the table, and a batch whose name is already committed is
skipped. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegerType, StructType

from epitally.operators.joins import broadcast_if_small, lookup_join, build_bloom_filter
from epitally.operators.ranking import first_per_group
from epitally.schemas import extend_schema
from epitally.sources.storage import create_marker, list_names

_COMMITS_FOLDER = "_commits"

# Compaction fan-in: the number of same-tier `AppendTable` folders that are merged into one.
_MERGED_AT_ONCE = 8

# A `KeyedTable` snapshot is rewritten only when it has at most this many rows per update row.
_ROWS_PER_UPDATE = 4

# When sizing a broadcast, a key digest counts as this many plain ids, because it is wider and slower to look up.
_IDS_PER_DIGEST = 10


class Commit(NamedTuple):
    name: str
    kind: str
    folder: str


class CommitLog:
    """Tracks the committed folders under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        commits = []
        for marker in list_names(self.spark, f"{self.path}/{_COMMITS_FOLDER}"):
            _sequence_number, _attempt_id, kind, name = marker.split("-", 3)
            commits.append(Commit(name, kind, f"{self.path}/{marker}"))
        return commits

    def names(self) -> list[str]:
        return [commit.name for commit in self.commits()]

    def commit(
        self, name: str, write: Callable[[str], None], kind: str = "batch"
    ) -> None:
        """Call `write` on a new folder and commit it, unless `name` is already committed."""
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"A batch name may hold only letters, digits, dots, dashes and underscores: {name!r}"
            )
        committed_names = self.names()
        if name not in committed_names:
            folder = f"{len(committed_names):09d}-{uuid.uuid4().hex[:8]}-{kind}-{name}"
            write(f"{self.path}/{folder}")
            create_marker(self.spark, f"{self.path}/{_COMMITS_FOLDER}/{folder}")

    def live_commits(self) -> list[Commit]:
        """Return the commits needed to read the current table."""
        return self.commits()

    def unused_folders(self) -> list[str]:
        """List the folders of failed writes and superseded commits, for a retention policy to delete between runs."""
        live = {commit.folder for commit in self.live_commits()}
        folders = (
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name != _COMMITS_FOLDER
        )
        return [folder for folder in folders if folder not in live]

    def scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        folders = list(folders)
        df = self.spark.read.schema(schema).parquet(*folders)
        return df if folders else df.limit(0)


class AppendTable(CommitLog):
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def append(self, name: str, df: DataFrame) -> None:
        self.commit(name, df.selectExpr(*self.schema.names).write.parquet)

    def live_commits(self) -> list[Commit]:
        return [commit for _, commit in self._tiers()]

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the batches in `names`."""
        if names is None:
            return self.scan((c.folder for c in self.live_commits()), self.schema)
        requested = set(names)
        return self.scan(
            (
                c.folder
                for c in self.commits()
                if c.kind == "batch" and c.name in requested
            ),
            self.schema,
        )

    def read_without(self, *names: str) -> DataFrame:
        """Read the table excluding the named batches, which must have been appended since the last `compact`."""
        folders = (
            c.folder
            for c in self.live_commits()
            if c.kind != "batch" or c.name not in names
        )
        return self.scan(folders, self.schema)

    def compact(
        self, key: str, prune: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Run tiered compaction, so that the folder count and write amplification grow only logarithmically.

        Merged rows are sorted by `key` to enable data skipping in scans that filter on it. `prune` can
        drop rows that no reader will need.
        """
        while full_tier := self._first_full_tier(self._tiers()):
            df = prune(
                self.scan((commit.folder for _, commit in full_tier), self.schema)
            )
            merged = df.selectExpr(*self.schema.names).orderBy(key)
            self.commit(
                f"{full_tier[-1][1].name}.merged", merged.write.parquet, "merged"
            )

    def _tiers(self) -> list[tuple[int, Commit]]:
        """Return each live commit with its tier (merge depth). A merged commit supersedes the first full tier."""
        live = []
        for commit in self.commits():
            replaced = self._first_full_tier(live) if commit.kind == "merged" else []
            live = [entry for entry in live if entry not in replaced]
            live.append((replaced[0][0] + 1 if replaced else 0, commit))
        return live

    @staticmethod
    def _first_full_tier(live: list[tuple[int, Commit]]) -> list[tuple[int, Commit]]:
        tiers = (
            [entry for entry in live if entry[0] == tier] for tier in sorted(dict(live))
        )
        return next(
            (tier[:_MERGED_AT_ONCE] for tier in tiers if len(tier) >= _MERGED_AT_ONCE),
            [],
        )


class KeyedTable(CommitLog):
    """A merge-on-read table that supports upserts and deletes by key, using null-safe equality.

    An update writes only its own rows, and reads apply the updates to the latest snapshot. Once
    `compact_after` updates have accumulated, they are compacted into one, or into a new snapshot if
    they are large relative to the table.
    """

    REMOVED = "_removed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 24,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after
        self._stored = extend_schema(
            schema, "_removed _number", _removed=BooleanType(), _number=IntegerType()
        )

    def live_commits(self) -> list[Commit]:
        live = []
        for commit in self.commits():
            if commit.kind != "update":
                live = [
                    previous
                    for previous in live
                    if previous.kind == "snapshot" and commit.kind == "folded"
                ]
            live.append(commit)
        return live

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table, applying `key_filter` (e.g. from `build_bloom_filter`) before any shuffle."""
        snapshot, updates, n_updates = self._layers()
        if not n_updates:
            return key_filter(snapshot)
        digests = key_filter(updates).select(self._key_digest().alias("_touched"))
        updated_keys = broadcast_if_small(digests, _IDS_PER_DIGEST * updates.count())
        unchanged = key_filter(snapshot).join(
            updated_keys, self._key_digest() == col("_touched"), "anti"
        )
        latest = (
            self._latest(key_filter(updates)) if n_updates > 1 else key_filter(updates)
        )
        return unchanged.unionByName(
            latest.filter(~col(self.REMOVED)).selectExpr(*self.schema.names)
        )

    def _layers(self) -> tuple[DataFrame, DataFrame, int]:
        """Return the snapshot, the subsequent updates, and the number of update folders."""
        live = self.live_commits()
        update_folders = [c.folder for c in live if c.kind != "snapshot"]
        snapshot = self.scan(
            (c.folder for c in live if c.kind == "snapshot"), self.schema
        )
        return snapshot, self.scan(update_folders, self._stored), len(update_folders)

    def _latest(self, updates: DataFrame) -> DataFrame:
        return first_per_group(updates, self.key, [desc("_number")])

    def _key_digest(self) -> Column:
        """Hash a key of any width to 128 bits. `xxhash64` skips nulls, so null indicators are hashed too."""
        hash_inputs = [*self.key, *map(isnull, self.key)]
        return struct(
            *(xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
        )

    def written_by(self, name: str) -> DataFrame:
        """Return the rows written by batch `name`, including tombstones."""
        return self.scan(
            (c.folder for c in self.commits() if c.name == name), self.schema
        )

    def replace_all(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with `df`. Duplicate keys are allowed; an update replaces all rows for its key."""
        self.commit(name, df.selectExpr(*self.schema.names).write.parquet, "snapshot")

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key. Delete keys whose optional `REMOVED` column is true."""
        removed_expr = (
            self.REMOVED if self.REMOVED in df.columns else f"false AS {self.REMOVED}"
        )
        update = df.selectExpr(
            *self.schema.names, removed_expr, f"{len(self.commits())} AS _number"
        )
        self.commit(name, update.write.parquet, "update")
        if (
            sum(commit.kind == "update" for commit in self.live_commits())
            >= self.compact_after
        ):
            snapshot, updates, _ = self._layers()
            if snapshot.count() <= _ROWS_PER_UPDATE * updates.count():
                self.replace_all(f"{name}.compacted", self.read())
            else:
                self.commit(
                    f"{name}.compacted", self._latest(updates).write.parquet, "folded"
                )

    def merge_latest(
        self, name: str, df: DataFrame, version_cols: Sequence[str]
    ) -> None:
        """Merge `df` into the table, keeping the latest row per key by `version_cols`, with nulls ranked lowest.

        The result is the same regardless of row order, duplicates or batch boundaries.
        """
        if name in self.names():
            return
        version = struct(*version_cols)
        latest = first_per_group(
            df, self.key, [desc_nulls_last(column) for column in version_cols]
        )
        stored = self.read(build_bloom_filter(df, self.key)).dropna(
            "all", subset=list(version_cols)
        )
        stored = stored.select(*self.key, version.alias("_stored"))
        self.upsert(
            name,
            lookup_join(latest, stored, self.key).filter(
                isnull("_stored") | (version > col("_stored"))
            ),
        )
