"""Read and write delimited exports with a header row, using Spark's built-in CSV functions.

Use this module for large exports with a single trusted layout. For small, possibly corrupt
files that each have their own header, see `epitally.sources.landing`.
"""

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    from_csv,
    get,
    inline,
    isnotnull,
    isnull,
    lower,
    raise_error,
    regexp_replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructType

from epitally.functions.text import clean_field
from epitally.schemas import Feed, header_key, schema
from epitally.sources.records import with_record_numbers, read_records
from epitally.sources.storage import save_and_reload, write_output

DELIMITERS = {"comma": ",", "tab": "\t", "pipe": "|"}

_MALFORMED = "_malformed_record"
_FIELD_COUNT = "field_count"
QUARANTINE = schema("file record_no reason record", record_no=LongType())


@dataclass(frozen=True)
class TextFormat:
    """Delimited UTF-8 text with a header row. Fields may be double-quoted, with quotes escaped by doubling.

    Disable `line_breaks` for exports without multiline fields, so an unclosed quote affects only its own line.
    """

    delimiter: str = ","
    line_breaks: bool = True

    @property
    def options(self) -> dict[str, str | bool]:
        return {
            "sep": self.delimiter,
            "header": True,
            "escape": '"',
            "multiLine": self.line_breaks,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


CSV = TextFormat(",")
TSV = TextFormat("\t")


class MissingColumnsError(ValueError):
    """Raised when an export's header is missing columns required by its feed."""

    def __init__(self, path: str, feed: Feed, missing: Sequence[str]):
        super().__init__(
            f"The {feed.name} export at {path} lacks: {', '.join(missing)}"
        )
        self.missing = list(missing)


def read_export(
    spark: SparkSession,
    path: str,
    feed: Feed,
    text_format: TextFormat = TSV,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a file of any size, or a folder of files with the same header, as the raw table of `feed`.

    Columns are matched by name, ignoring order, case, spaces, underscores and extra columns.
    Missing columns or inconsistent headers raise immediately. A record with the wrong field count
    or a non-numeric ID fails the read, and the error message omits the record's contents. If
    `quarantine_path` is set, such records are instead written to a table at that path with the
    `QUARANTINE` schema.
    """

    def flag_suspect_records(lines: DataFrame, header: str) -> DataFrame:
        return _parse_records(
            lines, _parse_header(header, text_format), feed, text_format
        ).withColumn("doubtful", is_invalid)

    is_invalid = isnotnull("record") & isnotnull("reason")
    headers, records, prechecked_records, first_header = read_records(
        spark,
        path,
        text_format.delimiter,
        text_format.line_breaks,
        None if quarantine_path is None else flag_suspect_records,
    )
    keys = _header_keys(headers, path, text_format)
    missing = [name for name in feed.columns if header_key(name) not in keys]
    if missing:
        raise MissingColumnsError(path, feed, missing)

    valid_record = when(isnull("reason"), array(struct("fields", *feed.ids)))
    if quarantine_path is None:
        valid_record = valid_record.otherwise(_bad_record_error(feed, len(keys)))
    else:
        # Headers that differ only in quoting pass the consistency check but can still parse to different fields.
        candidates = (
            prechecked_records
            if _parse_header(first_header, text_format) == keys
            else records
        )
        invalid_records = with_record_numbers(
            _parse_records(candidates, keys, feed, text_format).select(
                *candidates.columns, "reason"
            ),
            is_invalid,
        )
        save_and_reload(invalid_records.select(*QUARANTINE.names), quarantine_path)
    raw_cols = {
        name: get("fields", keys.index(header_key(name))) for name in feed.columns
    }
    output_cols = (
        name if name in feed.ids else when(col != "", col).alias(name)
        for name, col in raw_cols.items()
    )
    # Use a generator (`inline`) so that each record is parsed and validated once, before any downstream filter.
    return (
        _parse_records(records, keys, feed, text_format)
        .select(inline(valid_record))
        .select(*output_cols)
    )


def _parse_records(
    records: DataFrame, keys: Sequence[str], feed: Feed, text_format: TextFormat
) -> DataFrame:
    """Add the parsed `fields`, the feed's ID columns present in `keys`, and a `reason` for invalid records."""
    id_cols = [name for name in feed.ids if header_key(name) in keys]
    reason = when(F.col("ragged"), _FIELD_COUNT)
    for name in id_cols:
        reason = reason.when(
            isnull(name) & clean_field(f"_{name}").isNotNull(), f"bad_{name}"
        )
    return (
        _with_fields(records, len(keys), text_format)
        .select(
            "*",
            *(
                get("fields", keys.index(header_key(name))).alias(f"_{name}")
                for name in id_cols
            ),
        )
        .withColumns(
            {name: clean_field(f"_{name}").try_cast("bigint") for name in id_cols}
        )
        .withColumn("reason", reason)
    )


def _with_fields(
    records: DataFrame, n_fields: int, text_format: TextFormat
) -> DataFrame:
    """Add a `fields` array and a `ragged` flag for records whose field count differs from `n_fields`.

    Records without quotes are split on the delimiter, which is several times faster than the CSV parser.
    """
    names = [f"_{index}" for index in range(n_fields)]
    ddl_schema = ", ".join(f"{name} string" for name in [*names, _MALFORMED])
    options = {
        "sep": text_format.delimiter,
        "escape": '"',
        "columnNameOfCorruptRecord": _MALFORMED,
    }
    record, quoted = F.col("record"), F.col("quoted")
    split_fields = split(record, re.escape(text_format.delimiter))
    return (
        records.withColumn(
            "quoted", from_csv(when(record.contains('"'), record), ddl_schema, options)
        )
        .withColumn(
            "fields",
            when(quoted.isNull(), split_fields).otherwise(
                array(*(f"quoted.{name}" for name in names))
            ),
        )
        .withColumn(
            "ragged", (size("fields") != n_fields) | quoted[_MALFORMED].isNotNull()
        )
    )


def _bad_record_error(feed: Feed, n_fields: int) -> Column:
    field_count_sql = f"if(get(fields, {n_fields - 1}) != '', 'too many fields', 'the wrong number of fields')"
    detail_sql = f"if(reason = '{_FIELD_COUNT}', {field_count_sql}, replace(reason, 'bad_', 'a bad '))"
    return raise_error(
        expr(
            f"'The {feed.name} export ' || file || ' has a record with ' || {detail_sql}"
        )
    )


def _header_keys(headers: DataFrame, path: str, text_format: TextFormat) -> list[str]:
    normalized = lower(regexp_replace("header", '[ _"]', ""))
    header, headers_match = headers.agg(
        F.min("header"), F.min(normalized) == F.max(normalized)
    ).first()
    if header is None:
        return []
    if not headers_match:
        raise ValueError(f"A file's header does not conform to the others at {path}.")
    return _parse_header(header, text_format)


def _parse_header(header: str, text_format: TextFormat) -> list[str]:
    return [
        header_key(name)
        for name in next(csv.reader([header], delimiter=text_format.delimiter))
    ]


def write_text(
    rows: DataFrame,
    path: str,
    text_format: TextFormat = CSV,
    partition_by: Sequence[str] = (),
    records_per_file: int | None = None,
) -> None:
    """Write delimited text, overwriting any previous output. Nulls are left blank and empty strings are quoted."""
    writer = rows.write.options(
        **text_format.options, maxRecordsPerFile=records_per_file or 0
    )
    write_output(rows.sparkSession, path, writer.partitionBy(*partition_by).csv)


def read_text(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    text_format: TextFormat = CSV,
) -> DataFrame:
    """Read the output of `write_text` losslessly, without interpreting any string as null."""
    reader = spark.read.schema(read_schema).options(
        **text_format.options, recursiveFileLookup=True
    )
    # With the default `nullValue`, quoted empty strings would also be read as null.
    return reader.csv(path, nullValue="\0null\0", mode="FAILFAST")
