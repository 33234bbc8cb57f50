"""Validate landing files and ingest each exactly once, mapping columns by the file's own header."""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    element_at,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    string_agg,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from epitally.functions.text import missing_to_null_sql, trimmed_sql
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import broadcast_if_small, anti_join
from epitally.schemas import (
    FEEDS,
    HEADER_IGNORED_CHARS,
    SCREENING,
    Feed,
    header_key,
    schema,
)
from epitally.sources.decoding import TEXT_DELIMITERS, decode_files
from epitally.sources.large_files import decode_in_parts
from epitally.sources.storage import (
    ScratchSpace,
    checkpointed,
    run_concurrently,
    list_names,
)
from epitally.sources.stored import CommitLog

_LONG = LongType()
MANIFEST = schema(
    "file_id feed file_name verdict missing_names n_records digest",
    file_id=_LONG,
    n_records=_LONG,
)
QUARANTINE = schema(
    "file_id feed file_name record_no reason fields",
    file_id=_LONG,
    record_no=_LONG,
    fields=ArrayType(StringType()),
)
_POSITION = schema("file_id record_no", file_id=_LONG, record_no=_LONG)

_ID_PATTERN = r"\A[0-9]{1,18}\z"

# Below this many bytes per core, the scan produces too few partitions to use every core, so the load is repartitioned.
_BYTES_PER_TASK = 128 << 20

# Maximum file size decoded by a single task. Larger text files are split into parts; workbooks are not splittable.
MAX_FILE_BYTES = 512 << 20


def read_landing_folder(
    spark: SparkSession, landing_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read every file at `landing_dir/FEED/NAME` into a DataFrame for `FeedStore.load`.

    File IDs are derived from the name, size and modification time, so they are stable across runs and a new
    delivery that reuses a name counts as a new file. For skipped files, `unread` holds the reason:
    'too_large' to read whole, or 'hidden_name' for names starting with an underscore or dot, which Spark
    ignores. Oversized text files are instead read from their `path` during the load.
    """
    files = _read_files(spark, f"{landing_dir}/*")
    within_limit = col("size") <= max_file_bytes
    oversized_files = (
        files.filter(~within_limit)
        .drop("file_bytes")
        .withColumn("unread", lit("too_large"))
    )

    # Spark skips hidden and zero-byte files, so recover them from a directory listing.
    listing = [
        (feed.name, name)
        for feed in FEEDS
        for name in list_names(spark, f"{landing_dir}/{feed.name}")
    ]
    listing = pa.array(
        listing, pa.struct({"feed": pa.string(), "file_name": pa.string()})
    )
    skipped_files = (
        spark.createDataFrame(pa.Table.from_struct_array(listing))
        .join(files, ["feed", "file_name"], "anti")
        .selectExpr(
            "*",
            "xxhash64(feed, file_name) AS file_id",
            "left(file_name, 1) IN ('_', '.') AS hidden",
        )
        .selectExpr(
            "*",
            "if(hidden, 'hidden_name', NULL) AS unread",
            "if(hidden, NULL, X'') AS file_bytes",
        )
        .drop("hidden")
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [files.filter(within_limit), oversized_files, skipped_files],
    )


def read_screening_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw screening table from a workbook or a folder of workbooks, skipping duplicate files.

    Unlike `FeedStore.load`, this fails on a corrupt workbook or a missing column.
    """
    files = _read_files(spark, path, "*.xlsx")
    if not files.inputFiles():
        raise FileNotFoundError(f"There is no .xlsx workbook at {path}")
    chunks = inspect_files(files.withColumn("feed", lit(SCREENING.name)))
    error_message = expr(
        "concat_ws(': ', 'Refused ' || file_name, verdict, nullif(missing_names, ''))"
    )
    is_accepted = when(col("verdict").isin("ok", "repeat"), True).otherwise(
        raise_error(error_message)
    )
    return bind_records(chunks.filter(is_accepted), SCREENING).select(
        *SCREENING.columns
    )


def _read_files(spark: SparkSession, path: str, glob_pattern: str = "*") -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(path)
    )
    feed, name = (element_at(split("path", "/"), index) for index in (-2, -1))
    return files.select(
        xxhash64(feed, name, "length", "modificationTime").alias("file_id"),
        feed.alias("feed"),
        name.alias("file_name"),
        col("content").alias("file_bytes"),
        col("length").alias("size"),
        xxhash64("_metadata.file_path").alias("location"),
        "path",
    )


def inspect_files(
    files: DataFrame,
    prior_manifest: DataFrame | None = None,
    skip_endings: Sequence[str] = (),
) -> DataFrame:
    """Decode files (`file_id`, `feed`, `file_name`, `file_bytes`) into chunks with a validation `verdict`.

    In order of precedence, the verdict is 'unsupported', the reason in the optional `unread` column,
    'repeat' (same feed and content as a file with a lower ID or a file in `prior_manifest`),
    'unreadable', 'missing_columns' or 'ok'.
    Deduplication uses only digests, so file contents are not shuffled in a large load.
    Files with an extension in `skip_endings` are excluded from the output but still take part in deduplication.
    """
    unread_expr = "unread" if "unread" in files.columns else "string(NULL) AS unread"
    files = files.selectExpr(
        "file_id", "feed", "file_name", "file_bytes", unread_expr
    ).withColumns({"digest": sha2("file_bytes", 256), "ending": _file_extension()})
    file_metadata = checkpointed(
        files.select("file_id", "feed", "digest", length("file_bytes").alias("size"))
    )
    n_files, n_bytes = file_metadata.agg(count("*"), F.sum("size")).first()

    duplicate_reason = when(isnull("original"), "repeat")
    prechecked_files = (
        files.filter(~col("ending").isin(list(skip_endings)))
        .join(
            _deduplicate_files(file_metadata, prior_manifest, n_files),
            "file_id",
            "left",
        )
        .withColumn(
            "refusal",
            coalesce(when(~_is_supported(), "unsupported"), "unread", duplicate_reason),
        )
        .withColumn("file_bytes", when(isnull("refusal"), col("file_bytes")))
    )
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    if n_files and n_bytes < n_cores * _BYTES_PER_TASK:
        prechecked_files = prechecked_files.repartition(
            min(n_cores, 2 + (n_bytes >> 20)), "file_id"
        )
    return _validate_chunks(decode_files(prechecked_files))


def _inspect_any_size(
    files: DataFrame,
    prior_manifest: DataFrame | None,
    skip_endings: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Inspect files like `inspect_files`, but decode oversized text files in parts."""
    endings = [ending for ending in TEXT_DELIMITERS if ending not in skip_endings]
    needs_split = (
        col("unread").eqNullSafe("too_large")
        & _is_supported()
        & _file_extension().isin(endings)
    )
    if not {"path", "unread"} <= set(files.columns) or not (
        n_large := files.filter(needs_split).count()
    ):
        return inspect_files(files, prior_manifest, skip_endings)

    storage_cols = ("path", "location", "size")
    large_files = files.filter(needs_split).select(
        "file_id", "feed", "file_name", _file_extension().alias("ending"), *storage_cols
    )
    chunks = decode_in_parts(large_files, scratch).drop(*storage_cols)
    chunks = chunks.join(
        _deduplicate_files(
            chunks.filter("records_before = 0"), prior_manifest, n_large
        ),
        "file_id",
        "left",
    )
    validated_chunks = _validate_chunks(
        chunks.withColumn("refusal", when(isnull("original"), "repeat"))
    )
    return inspect_files(
        files.filter(~needs_split), prior_manifest, skip_endings
    ).unionByName(validated_chunks)


def _deduplicate_files(
    files: DataFrame, prior_manifest: DataFrame | None, n_files: int
) -> DataFrame:
    """Return the lowest file ID for each feed and digest not already in `prior_manifest`."""
    unique_files = files.groupBy("feed", "digest").agg(
        F.min("file_id").alias("file_id")
    )
    if prior_manifest is not None:
        unique_files = anti_join(unique_files, prior_manifest, ["feed", "digest"])
    return broadcast_if_small(
        unique_files.select("file_id", lit(True).alias("original")), n_files
    )


def _file_extension() -> Column:
    return regexp_extract("file_name", r"\.[^.]*\z", 0)


def _is_supported() -> Column:
    return array_contains(
        _per_feed({feed.name: feed.endings for feed in FEEDS}), _file_extension()
    )


def _per_feed(values_by_feed: dict[str, Sequence[str]]) -> Column:
    """Return an array column with the values for each row's feed, or an empty array for an unknown feed."""
    cases = " ".join(
        f"WHEN '{feed}' THEN split('{' '.join(items)}', ' ')"
        for feed, items in values_by_feed.items()
    )
    return expr(f"CASE feed {cases} ELSE array() END")


def _validate_chunks(chunks: DataFrame) -> DataFrame:
    def normalize_name(name: Column) -> Column:
        return lower(regexp_replace(name, HEADER_IGNORED_CHARS, ""))

    required = _per_feed({feed.name: sorted(feed.columns) for feed in FEEDS})
    missing = array_join(
        F.filter(
            required, lambda name: ~array_contains("header", normalize_name(name))
        ),
        ",",
    )
    verdict = (
        when(isnull("header"), "unreadable")
        .when(col("missing_names") != "", "missing_columns")
        .otherwise("ok")
    )
    return (
        chunks.withColumn(
            "header",
            transform("header", lambda name: coalesce(normalize_name(name), lit(""))),
        )
        .withColumn("missing_names", missing)
        .withColumn("verdict", coalesce("refusal", verdict))
        .drop("refusal", "unread", "original")
    )


def build_manifest(chunks: DataFrame) -> DataFrame:
    """Build a manifest with one row per inspected file."""
    detail_cols = {
        "missing_names": expr("if(verdict = 'missing_columns', missing_names, NULL)"),
        "n_records": expr("if(verdict = 'ok', n_records, NULL)"),
    }
    return (
        chunks.filter("records_before = 0")
        .withColumns(detail_cols)
        .select(*MANIFEST.names)
    )


def bind_records(chunks: DataFrame, feed: Feed) -> DataFrame:
    """Explode the feed's accepted files into one row per record, with string columns and a `reason` if invalid.

    If a column name is duplicated, the first occurrence is used. Fields are trimmed of spaces and tabs, except in
    pipe-delimited files. Values that are then empty or NA become null.
    """
    keys = " ".join(map(header_key, feed.columns))
    records = (
        chunks.filter((col("feed") == feed.name) & (col("verdict") == "ok"))
        .selectExpr(
            "*",
            f"transform(split('{keys}', ' '), key -> int(array_position(header, key)) - 1) AS places",
            "size(header) AS width",
        )
        .selectExpr("*", "posexplode(records) AS (place, fields)")
    )
    clean_value_sql = missing_to_null_sql(
        f"if(ending = '.txt', text, {trimmed_sql('text')})"
    )
    mapped_records = records.selectExpr(
        "*",
        f"transform(transform(places, at -> get(fields, at)), text -> {clean_value_sql}) AS bound",
    ).selectExpr(
        *"file_id feed file_name fields".split(),
        "records_before + place + 1 AS record_no",
        "ending != '.xlsx' AND size(fields) != width AS ragged",
        *(f"bound[{index}] AS {name}" for index, name in enumerate(feed.columns)),
    )
    reason = when(col("ragged"), "field_count")
    for name in feed.ids:
        is_valid_id = coalesce(
            col(name).rlike(_ID_PATTERN), lit(name not in feed.required_ids)
        )
        reason = reason.when(~is_valid_id, f"bad_{name}")
    return mapped_records.withColumn("reason", reason)


def _file_pruning_predicate(files: DataFrame) -> Column:
    """Build a predicate that matches `files` and lets a scan skip other files without reading their contents.

    Table scans prune by file ID range. For folder scans, Spark prunes all other locations from its file index.
    """
    if "location" not in files.columns:
        return col("file_id").between(
            *files.agg(F.min("file_id"), F.max("file_id")).first()
        )
    locations = files.agg(string_agg(col("location").cast("string"), ", ")).first()[0]
    return expr(f"location IS NULL OR location IN ({locations or 'NULL'})")


class FeedStore(CommitLog):
    """Store for ingested data: a file manifest, the valid records of each feed, and a quarantine table.

    Each load commits all three outputs atomically, and the manifest also tracks which files have been
    processed. An interrupted load therefore has no effect and is safe to retry. A store can be
    limited to specific `feeds`, and can leave the file extensions in `skip_endings` to another store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feeds: Sequence[Feed] = FEEDS,
        skip_endings: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.feeds = tuple(feeds)
        self.skip_endings = tuple(skip_endings)

    def load(self, files: DataFrame) -> None:
        """Ingest files not yet in the manifest, ignoring those from known feeds this store does not handle."""
        files = files.filter(
            ~col("feed").isin([feed.name for feed in FEEDS if feed not in self.feeds])
        )
        n_loads = len(self.commits())
        prior_manifest = None
        if n_loads:
            prior_manifest = self.manifest()
            id_cols = [
                name for name in ("file_id", "location") if name in files.columns
            ]
            new_files = checkpointed(
                files.select(*id_cols).join(prior_manifest, "file_id", "anti")
            )
            n_new = new_files.count()
            if not n_new:
                return
            files = files.filter(_file_pruning_predicate(new_files)).join(
                broadcast_if_small(new_files, n_new), "file_id", "semi"
            )

        with ScratchSpace(self.spark) as scratch:
            chunks = scratch.keep(
                _inspect_any_size(files, prior_manifest, self.skip_endings, scratch)
            )
            self.commit(f"load{n_loads}", partial(self._write, chunks))

    def _write(self, chunks: DataFrame, commit_dir: str) -> None:
        outputs = {"manifest": build_manifest(chunks)}
        rejected_files = outputs["manifest"].filter("verdict != 'ok'")
        quarantine_dfs = [
            rejected_files.selectExpr(
                "file_id", "feed", "file_name", "verdict AS reason"
            )
        ]
        for feed in self.feeds:
            records = bind_records(chunks, feed)
            typed_cols = (
                f"bigint({name}) AS {name}" if name in feed.ids else name
                for name in feed.columns
            )
            outputs[feed.name] = filter_without_pushdown(
                records, isnull("reason")
            ).selectExpr(*_POSITION.names, *typed_cols)
            quarantine_dfs.append(
                filter_without_pushdown(records, isnotnull("reason")).select(
                    *QUARANTINE.names
                )
            )
        outputs["quarantine"] = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), quarantine_dfs
        )
        writes = (
            partial(df.write.parquet, f"{commit_dir}/{table_name}")
            for table_name, df in outputs.items()
        )
        run_concurrently(self.spark, *writes)

    def manifest(self) -> DataFrame:
        """Return every processed file with its validation verdict."""
        return self._read("manifest", MANIFEST)

    def records(self, feed: Feed) -> DataFrame:
        """Return the feed's valid records with their source file ID and record number."""
        return self._read(feed.name, StructType([*_POSITION, *feed.schema]))

    def quarantine(self) -> DataFrame:
        """Return rejected files (null `record_no`) and invalid records with their fields, each with a reason."""
        return self._read("quarantine", QUARANTINE)

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return self.scan(
            (f"{commit.folder}/{table_name}" for commit in self.commits()), table_schema
        )
