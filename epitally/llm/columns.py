"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    split,
    transform,
    xxhash64,
)

# Only ASCII whitespace separates words.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str | Column) -> Column:
    return coalesce(column, lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a literal space is much faster than regex-matching each word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def row_key(*columns: str | Column, text: str | Column) -> Column:
    """Build a compact, non-null join key that identifies rows with equal `columns` and `text`."""
    key_columns = (
        col(column) if isinstance(column, str) else column for column in columns
    )
    return concat_ws(
        ":",
        *(column.cast("string") for column in key_columns),
        F.hex(xxhash64(*columns, text))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without Spark re-evaluating `value` for every reference or array element."""
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
