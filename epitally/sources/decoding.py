"""Decode feed files into records. This is the only step that runs Python code on executors.

Header matching, casting, null handling and validation run natively in Spark, in `epitally.sources.landing`.
"""

import csv
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, islice
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType

from epitally.schemas import extend_schema
from epitally.sources import workbook

TEXT_DELIMITERS = {".csv": ",", ".tsv": "\t", ".txt": "|"}

_RECORDS_PER_CHUNK = 1_000
_CHUNKS_PER_BATCH = 64
_FIELDS = pa.list_(pa.string())

# A file must be fully parsed before it is accepted. Files with more chunks than this are read twice, not buffered.
_CHUNKS_HELD = 100

# The csv module treats any CR as a record terminator, so mask a lone CR with a surrogate that cannot occur in UTF-8.
_LONE_CR, _STAND_IN = "\r(?!\n)", "\ud800"

# Exceptions the text, zip and XML readers raise when the content is not valid for the file extension.
_CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    csv.Error,
    lzma.LZMAError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)


def decode_files(files: DataFrame) -> DataFrame:
    """Decode `file_bytes` into chunks of records, choosing the format from the file extension in `ending`.

    Each file produces at least one row, containing its other input columns, `header` (null if the file is
    empty, has no header or is corrupt anywhere), `n_records`, up to 1,000 `records`, and the chunk's
    record offset in `records_before`.
    """
    record_type = ArrayType(StringType())
    output_schema = extend_schema(
        files.drop("file_bytes").schema,
        "header n_records records_before records",
        header=record_type,
        n_records=LongType(),
        records_before=LongType(),
        records=ArrayType(record_type),
    )
    return files.mapInArrow(_decode_batches, output_schema)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for file_batch in batches:
        chunks = _iter_chunks(file_batch)
        while chunk_batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
            row_indices, headers, record_counts, record_offsets, records = zip(
                *chunk_batch
            )
            list_offsets = pa.array([0, *accumulate(map(len, records))], pa.int32())
            yield (
                file_batch.drop_columns("file_bytes")
                .take(pa.array(row_indices))
                .append_column("header", pa.array(headers, _FIELDS))
                .append_column("n_records", pa.array(record_counts, pa.int64()))
                .append_column("records_before", pa.array(record_offsets, pa.int64()))
                .append_column(
                    "records",
                    pa.ListArray.from_arrays(list_offsets, pa.concat_arrays(records)),
                )
            )


def _iter_chunks(file_batch: pa.RecordBatch) -> Iterator[tuple]:
    for row_index, (ending, content) in enumerate(
        zip(file_batch["ending"], file_batch["file_bytes"])
    ):
        header, n_records, chunks = _decode(ending.as_py(), content.as_py())
        for chunk_index, chunk in enumerate(
            chunks if n_records else [pa.array([], _FIELDS)]
        ):
            yield row_index, header, n_records, chunk_index * _RECORDS_PER_CHUNK, chunk


def _decode(
    ending: str, content: bytes | None
) -> tuple[list | None, int, Iterable[pa.Array]]:
    unreadable_result = None, 0, []
    if not content:
        return unreadable_result
    try:
        header, chunks = _read(ending, content)
        buffered = list(islice(chunks, _CHUNKS_HELD))
        n_overflow = sum(map(len, chunks))
    except _CORRUPT_FILE_ERRORS:
        return unreadable_result
    # UTF-16 without a byte order mark can decode as valid UTF-8, so detect it by NUL characters in the header.
    if any("\0" in name for name in header or [] if name):
        return unreadable_result
    return (
        header,
        sum(map(len, buffered)) + n_overflow,
        _read(ending, content)[1] if n_overflow else buffered,
    )


def _read(ending: str, content: bytes) -> tuple[list | None, Iterator[pa.Array]]:
    records = (
        workbook.first_sheet_rows(content)
        if ending == ".xlsx"
        else _text_records(ending, content)
    )
    return next(records, None), (
        pa.array(chunk, _FIELDS) for chunk in batched(records, _RECORDS_PER_CHUNK)
    )


def _text_records(ending: str, content: bytes) -> Iterator[list[str]]:
    def parse_lines(lines: Iterable[str]) -> Iterator[list[str]]:
        return filter(
            None, csv.reader(lines, delimiter=TEXT_DELIMITERS[ending], strict=True)
        )

    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")
    if not re.search(_LONE_CR.encode(), content):
        return parse_lines(lines)
    records = parse_lines(re.sub(_LONE_CR, _STAND_IN, line) for line in lines)
    return ([value.replace(_STAND_IN, "\r") for value in record] for record in records)
