"""Split delimited text of any size into records in parallel, allowing for line breaks in quoted fields.

Files are read as lines, in blocks. Whether a line starts inside quotes depends on all preceding lines, but its state
transition is described by two flags: whether it ends inside quotes when it starts outside (`opens`), and when it
starts inside (`stays`). The same two flags summarize a block, so each block's initial state can be derived from the
preceding blocks. Only the lines of multiline records are then shuffled, to be reassembled.

The scan that computes these flags also retains the text of lines that look like a header or a record fragment, which
avoids a second scan. This heuristic never affects the result: a required line that was not retained is read again.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    octet_length,
    replace,
    sort_array,
    struct,
    substring_index,
    when,
)

from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import broadcast_if_small
from epitally.sources.storage import checkpointed


class Records(NamedTuple):
    """The headers and records of a set of delimited files.

    `headers` has each `file` and its `header` line. `rows` has `file`, `block`, `line` and the `record` text. Within a
    file, record order is given by `block` and `line`. `outline` covers the same records without rescanning the files,
    but only those flagged `doubtful` are guaranteed to have their text. A row without text represents `n_records` on
    consecutive lines. `first_header` is the header that was used to flag lines.
    """

    headers: DataFrame
    rows: DataFrame
    outline: DataFrame
    first_header: str


def read_records(
    spark: SparkSession,
    path: str | list[str],
    delimiter: str,
    multiline: bool = True,
    flag_suspect: Callable[[DataFrame, str], DataFrame] | None = None,
) -> Records:
    """Read records terminated by LF or CRLF, skipping empty lines. With `multiline`, quoted line breaks are data.

    `flag_suspect` receives the lines, each treated as a complete `record`, and one file's header. It must add a
    `doubtful` column. The files are not copied, so they must not change while the records are in use.
    """
    # Strip the CR by byte offset; a character offset could also drop an invalid byte that precedes it.
    text = expr(
        r"if(endswith(value, '\r'), string(substring(binary(value), 1, octet_length(value) - 1)), value)"
    )
    lines = _read_lines(spark, path)
    (first_header,) = lines.filter((col("block") == 0) & _is_non_empty()).select(
        text
    ).first() or [""]
    flagged = lines.withColumn("kept", _is_header_or_fragment(first_header, delimiter))
    if flag_suspect is not None:
        flagged = flag_suspect(
            flagged.withColumn("record", when(~col("kept"), text)), first_header
        )
        flagged = flagged.selectExpr(*lines.columns, "kept OR doubtful AS kept")
    segments = checkpointed(
        _with_quote_states(checkpointed(_blocks(flagged, delimiter, multiline)))
    )

    special_lines = _multiline_record_lines(segments)
    n_special, n_with_text = special_lines.agg(count("*"), count("value")).first()
    special_lookup = broadcast_if_small(
        special_lines.select("line", "header", "number"), n_special
    )
    if n_with_text < n_special:
        special_lines = checkpointed(lines.join(special_lookup, "line"))
    reassembled = (
        special_lines.filter("number IS NOT NULL")
        .groupBy("file", "number")
        .agg(sort_array(collect_list(struct("block", "line", "value"))).alias("parts"))
        .selectExpr(
            "file", "parts[0].block", "parts[0].line", r"array_join(parts.value, '\n')"
        )
    )
    rows = (
        lines.join(special_lookup, "line", "anti")
        .select(*lines.columns)
        .union(reassembled)
        .filter(_is_non_empty())
    )
    outline = _single_line_records(segments).union(
        reassembled.withColumn("n_records", lit(1))
    )
    return Records(
        special_lines.filter("header").select("file", text.alias("header")),
        rows.withColumn("record", text).drop("value"),
        outline.withColumn("record", text).drop("value"),
        first_header,
    )


def with_record_numbers(records: DataFrame, condition: Column) -> DataFrame:
    """Filter `Records.rows` or `.outline` by `condition` and add `record_no`, the 1-based position in the file.

    Records are numbered without sorting them: each page of 64 lines has a bitmap of the lines where a record starts.
    A run of `n_records` counts towards the page on which it starts.
    """
    run_length = "n_records" if "n_records" in records.columns else "1"
    page_key = ["file", "block", "page"]
    bitmask = f"shiftleft(shiftrightunsigned(-1L, int(64 - least({run_length}, 64))), int(line % 64))"
    paged = records.withColumn("page", expr("line div 64"))
    pages = paged.groupBy(*page_key).agg(
        expr(f"bit_or({bitmask}) AS beginnings"), expr(f"sum({run_length}) AS size")
    )

    def offset(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("size")

    pages = checkpointed(pages.withColumn("in_block", offset("page", "file", "block")))
    blocks = pages.groupBy("file", "block").agg(F.sum("size").alias("size"))
    offsets = pages.join(
        blocks.select("file", "block", offset("block", "file").alias("in_file")),
        ["file", "block"],
    )
    rank_in_page = "bit_count(shiftleft(beginnings, int(63 - line % 64)))"
    with_offsets = filter_without_pushdown(paged, condition).join(offsets, page_key)
    return with_offsets.selectExpr(
        *records.columns, f"in_file + in_block + {rank_in_page} AS record_no"
    )


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each line's `file`, `block`, `line` id and `value`, all deterministic across scans.

    File splits depend on the config of the session that opened the files and, by default, on the current core count.
    The files are therefore opened in a dedicated session that pins both.
    """
    session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for name, value in settings.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    block = ("_metadata.file_path AS file", "_metadata.file_block_start AS block")
    lines = session.read.text(path, lineSep="\n").selectExpr(
        *block, "monotonically_increasing_id() AS line", "value"
    )
    # A union uses the session of its left DataFrame, so this rebinds the result to the caller's session.
    return spark.createDataFrame([], lines.schema).limit(0).union(lines)


def _is_non_empty() -> Column:
    return ~col("value").isin("", "\r")


def _is_header_or_fragment(header: str, delimiter: str) -> Column:
    """Match lines that are empty, equal `header`, or have an unbalanced quote or at most half the header's fields."""
    value = col("value")
    n_quotes = octet_length(value) - octet_length(replace(value, lit('"')))
    is_short = (
        substring_index(value, delimiter, len(header.split(delimiter)) // 2) == value
    )
    return (
        ~_is_non_empty()
        | value.isin(header, f"{header}\r")
        | is_short
        | (value.contains('"') & (n_quotes % 2 == 1))
    )


def _blocks(lines: DataFrame, delimiter: str, multiline: bool) -> DataFrame:
    """Split each block into segments that run from `line` to `end`.

    Only a segment's first line can change the quote state or be `kept`. That line has its `value` if it is kept, and
    may be the `header`. `from_outside` and `from_inside` hold its quote state for each possible initial state of the
    block. The `final` segment summarizes the block.
    """
    quoted = '(?:[^"]++|"")*+'
    unquoted = f"[^{re.escape(delimiter)}]*+"
    fields = f'(?:(?:"{quoted}"|(?!")){unquoted}{re.escape(delimiter)})*+'
    value = col("value")
    opens, stays = (
        text.rlike(rf'\A{fields}"{quoted}\z')
        for text in (value, concat(lit('"'), value))
    )
    can_change_state = col("can_turn")
    transitions = lines.withColumn(
        "can_turn", value.contains('"') & multiline
    ).withColumns(
        {
            "opens": can_change_state & opens,
            "stays": ~can_change_state | stays,
            "value": when(col("kept"), value),
        }
    )
    # Before the shuffle, collapse a block's lines that are not kept and do not change the state into the first of them.
    group_key = expr("if(kept OR opens OR NOT stays, line, NULL) AS alone")
    collapsed = transitions.groupBy(
        "file", "block", group_key, "opens", "stays", "value"
    ).agg(F.min("line").alias("line"), F.max("line").alias("last"))

    block_window = Window.partitionBy("file", "block").orderBy("line")
    non_empty = value.isNull() | _is_non_empty()
    next_line = lead("line").over(block_window)

    def build_state(inside: Column, starts_inside: bool) -> Column:
        before = lag(inside, default=starts_inside).over(block_window)
        ended = count_if(~inside).over(block_window)
        return struct(
            before.alias("before"), inside.alias("after"), ended.alias("ended")
        )

    return (
        _with_inside_quotes(collapsed, block_window)
        # Until a line sets the state unconditionally, a block that starts inside quotes has the inverted state.
        .withColumn("opposite", every(expr("opens != stays")).over(block_window))
        .withColumns(
            {
                "from_outside": build_state(col("inside"), False),
                "from_inside": build_state(col("inside") != col("opposite"), True),
                "header": (col("block") == 0)
                & non_empty
                & (count_if(non_empty).over(block_window) == 1),
                "last": F.max("last").over(Window.partitionBy("file", "block")),
            }
        )
        # Most quoted lines start and end outside quotes for both initial states, so they need no separate segment.
        .filter(
            "value IS NOT NULL OR header"
            " OR from_outside.before OR from_outside.after OR from_inside.before OR from_inside.after"
        )
        .withColumns(
            {"end": coalesce(next_line - 1, "last"), "final": next_line.isNull()}
        )
        .select(
            "file",
            "block",
            "line",
            "end",
            "final",
            "value",
            "header",
            "from_outside",
            "from_inside",
        )
    )


def _with_quote_states(blocks: DataFrame) -> DataFrame:
    """Resolve the quote state of each segment from `_blocks` using the preceding blocks.

    `before` and `after` indicate whether the text is inside quotes before and after the segment's first line. Within a
    file, segments that start in the same record share a `number`.
    """
    window = Window.partitionBy("file").orderBy("block")
    state = expr("if(begins_inside, from_inside, from_outside)")
    initial_states = (
        blocks.filter("final")
        .withColumns(
            {"opens": col("from_outside.after"), "stays": col("from_inside.after")}
        )
        .transform(_with_inside_quotes, window)
        .withColumn("begins_inside", lag("inside", default=False).over(window))
        .select(
            "file",
            "block",
            "begins_inside",
            (F.sum(state.ended).over(window) - state.ended).alias("earlier"),
        )
    )
    record_number = col("earlier") + state.ended + state.after.cast("int")
    return (
        blocks.join(initial_states, ["file", "block"])
        .withColumns(
            {"before": state.before, "after": state.after, "number": record_number}
        )
        .select(
            "file",
            "block",
            "line",
            "end",
            "value",
            "header",
            "before",
            "after",
            "number",
        )
    )


def _multiline_record_lines(segments: DataFrame) -> DataFrame:
    """Return each `header` line, and each line of a multiline record with that record's `number`.

    `value` is null for lines whose text was not retained.
    """
    return (
        segments.filter("header OR before OR after")
        .selectExpr(
            "*", "posexplode(sequence(line, if(after, end, line))) AS (place, each)"
        )
        .selectExpr(
            "file",
            "block",
            "each AS line",
            "if(place = 0, value, NULL) AS value",
            "header AND place = 0 AS header",
            "if(before OR after, number, NULL) AS number",
        )
    )


def _single_line_records(segments: DataFrame) -> DataFrame:
    """Return single-line records as runs of `n_records`: a segment's first line, then the rest with a null `value`."""
    runs = "stack(2, line, value, if(header OR before, 0L, 1L), line + 1, NULL, end - line) AS (line, value, n_records)"
    return (
        segments.filter("NOT after")
        .selectExpr("file", "block", runs)
        .filter((col("n_records") > 0) & (isnull("value") | _is_non_empty()))
    )


def _with_inside_quotes(steps: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add `inside`: whether the text is inside quotes after each step, assuming it starts outside.

    Each step sets, toggles or preserves the state, so the result is the last state set with all later toggles applied.
    """
    with_parity = steps.withColumn(
        "flipped", count_if(expr("opens AND NOT stays")).over(in_order) % 2 == 1
    )
    last_set = last(
        expr("if(opens = stays, opens != flipped, NULL)"), ignorenulls=True
    ).over(in_order)
    return with_parity.withColumn(
        "inside", coalesce(last_set, lit(False)) != col("flipped")
    )
