"""Decode delimited feed files that are too large for a single task.

Each file is split at record boundaries, and its header is prepended to every part. The parts use the same
decoder as small files, so records and record numbers do not depend on file size.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    every,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from epitally.operators.joins import lookup_join
from epitally.sources.decoding import TEXT_DELIMITERS, decode_files
from epitally.sources.records import with_record_numbers, read_records
from epitally.sources.storage import ScratchSpace

_RECORDS_PER_PART = 5_000


def decode_in_parts(files: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Decode text files described by `path`, `location`, `size` and `ending` into chunks, like `decode_files`.

    If any part of a file is corrupt, `header` is null in all of its chunks. Files with the same size, header and
    records get the same `digest`.
    """
    paths_by_ending = files.groupBy("ending").agg(collect_list("path")).collect()
    parts = reduce(
        DataFrame.union,
        (
            _read_parts(files, ending, paths, scratch)
            for ending, paths in paths_by_ending
        ),
    )
    hash_cols = {
        name: xxhash64(lit(name), "offset", "file_bytes") for name in ("high", "low")
    }
    chunks = scratch.keep(decode_files(parts.withColumns(hash_cols)))

    file_stats = (
        chunks.filter("records_before = 0")
        .groupBy("location")
        .agg(
            concat_ws(":", *(F.hex(bit_xor(name)) for name in hash_cols)).alias(
                "digest"
            ),
            F.sum("n_records").alias("n_records"),
            every(isnotnull("header")).alias("intact"),
        )
    )
    file_stats = scratch.keep(
        files.join(file_stats, "location").withColumn(
            "digest", concat_ws(":", "size", "digest")
        )
    )
    rebased_chunks = chunks.selectExpr(
        "location", "header", "offset + records_before AS records_before", "records"
    )
    return (
        lookup_join(rebased_chunks, file_stats, ["location"])
        .withColumn("header", expr("if(intact, header, NULL)"))
        .drop("intact")
    )


def _read_parts(
    files: DataFrame, ending: str, paths: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Split each file into one or more parts, each with the `offset` of its first record."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    headers, records, *_ = read_records(
        files.sparkSession, escaped_paths, TEXT_DELIMITERS[ending]
    )
    location = xxhash64("file").alias("location")
    placeholder_rows = files.filter(col("ending") == ending).selectExpr(
        "location", "1L", "NULL"
    )
    parts = (
        with_record_numbers(records, lit(True))
        .select(location, "record_no", "record")
        .union(placeholder_rows)
        .groupBy(
            "location",
            expr(
                f"(record_no - 1) div {_RECORDS_PER_PART} * {_RECORDS_PER_PART} AS offset"
            ),
        )
        .agg(
            sort_array(collect_list(struct("record_no", "record")))["record"].alias(
                "records"
            )
        )
    )
    part_text = concat_ws("\r\n", "header", "records")
    return lookup_join(
        parts, scratch.keep(headers.select(location, "header")), ["location"]
    ).select(
        "location",
        "offset",
        lit(ending).alias("ending"),
        part_text.cast("binary").alias("file_bytes"),
    )
