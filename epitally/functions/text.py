"""Clean raw text fields and normalize them for comparison.

Expressions applied to every column of a table are built as SQL strings, which takes one JVM call
rather than dozens.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    lit,
    lpad,
    regexp_extract_all,
    regexp_substr,
    substring,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_field_sql(name: str) -> str:
    """Return SQL that trims spaces and tabs from a raw field, then converts an empty or NA value to null."""
    return missing_to_null_sql(trimmed_sql(f"`{name}`"))


def trimmed_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and tabs from `expr`."""
    # Trimming spaces alone is several times faster than trimming a set of characters, and tabs are rare.
    return f"if(contains({expr}, '\t'), btrim({expr}, ' \t'), trim({expr}))"


def missing_to_null_sql(expr: str) -> str:
    """Return SQL that converts `expr` to null if it is empty or the marker NA."""
    # Spark evaluates the common subexpression once, in a separate method. Nested nullif calls would be
    # inlined instead, and on a wide table the generated method would exceed the JIT size limit.
    return f"if({expr} = '' OR {expr} = 'NA', NULL, {expr})"


def clean_field(name: str) -> Column:
    """Return `clean_field_sql` as a column expression."""
    return F.expr(clean_field_sql(name))


def trimmed(name: str) -> Column:
    """Trim leading and trailing spaces and tabs from the column `name`."""
    return F.expr(trimmed_sql(f"`{name}`"))


def strip_and_uppercase(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace and convert to uppercase. An empty result is not converted to null."""
    text = _to_column(text)
    # Few values are padded, and checking for printable ASCII at both ends is far cheaper than stripping.
    is_unpadded = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return upper(when(is_unpadded, text).otherwise(btrim(text, lit(WHITE_SPACE))))


def normalize_result_text(text: Column | str) -> Column:
    """Normalize a lab result to words separated by single spaces, dropping numbers and punctuation.

    A plus or minus that indicates a result, as in 'RNA (-)' or 'N1+', is kept as a token. A hyphen or dash is not.
    """
    plus = r"\+(?![\p{L}\p{N}])"
    minus = r"(?<![-\p{N}])-(?=\s*(?:[)\]]|\z))"
    return array_join(
        regexp_extract_all(text, lit(rf"\p{{L}}+|{plus}|{minus}"), 0), " "
    )


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check membership in `values`, returning false for null input so the result is safe to negate."""
    return _to_column(text).isin(list(values)).eqNullSafe(True)


def zip5(zipcode: Column | str) -> Column:
    """Return the ZIP code without its +4 suffix."""
    return substring(zipcode, 1, 5)


def mended_zip(zipcode: Column | str) -> Column:
    """Return a five-digit ZIP code with any +4 suffix dropped and leading zeros restored, or null without digits."""
    return lpad(regexp_substr(zipcode, lit("[0-9]{1,5}")), 5, "0")


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text
