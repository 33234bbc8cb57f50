"""Blocking keys shared by similar strings, so fuzzy matching can run as an equi-join."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, levenshtein, lit, nullif

MAX_EDITS = 2

# Strings up to this length are indexed by their deletion variants. Longer strings would have too many
# variants, so they are indexed by three segments, which are selective enough at that length.
_SHORT_TEXT_LENGTH = 24


def edit_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `MAX_EDITS`."""
    return nullif(levenshtein(left, right, MAX_EDITS), lit(-1))


def index_keys(col_name: str) -> Column:
    """Return hashed index keys for a string column. Any string within `MAX_EDITS` has one in its `search_keys`."""
    segments_sql = f"transform(sequence(0, 2), part -> {_segment_hash_sql(col_name, f'length({col_name})', '0')})"
    return expr(
        f"if(length({col_name}) <= {_SHORT_TEXT_LENGTH}, {_deletion_hashes_sql(col_name)}, {segments_sql})"
    )


def search_keys(col_name: str) -> Column:
    """Return hashed lookup keys to join against `index_keys`.

    Two short strings within two edits become equal after deleting at most two characters from each.
    In a long string, two edits leave one of the three segments intact and shift it by at most two positions.
    """
    segments_sql = f"""flatten(transform(sequence(length({col_name}) - 2, length({col_name}) + 2), size ->
        flatten(transform(sequence(0, 2), part ->
            transform(sequence(-2, 2), shift -> {_segment_hash_sql(col_name, "size", "shift")})))))"""
    return expr(
        f"""array_union(
            if(length({col_name}) <= {_SHORT_TEXT_LENGTH + MAX_EDITS}, {_deletion_hashes_sql(col_name)}, array()),
            if(length({col_name}) > {_SHORT_TEXT_LENGTH - MAX_EDITS}, {segments_sql}, array()))"""
    )


def _deletion_hashes_sql(col_name: str) -> str:
    # Deleting past the end is a no-op, so this also generates the variants with zero or one deletion.
    end = f"length({col_name}) + 1"
    single_deletions_sql = (
        f"transform(sequence(1, {end}), i -> overlay({col_name}, '', i, 1))"
    )
    return f"""array_distinct(flatten(transform({single_deletions_sql}, (rest, kept) ->
        transform(sequence(kept + 1, {end}), j -> xxhash64(overlay(rest, '', j, 1))))))"""


def _segment_hash_sql(col_name: str, text_length: str, shift: str) -> str:
    width = f"int({text_length} / 3)"
    return f"xxhash64({text_length}, part, substring({col_name}, greatest(1, 1 + part * {width} + {shift}), {width}))"
