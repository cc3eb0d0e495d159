"""Text normalization. Whitespace follows the Unicode definition, including no-break spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanmart.functions.values import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def coerce_text(column: ColumnOrName) -> Column:
    """Cast a column to string, preserving nulls."""
    return as_column(column).cast("string")


def strip(column: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def is_blank(column: ColumnOrName) -> Column:
    """Return whether a string is empty or only whitespace. Null input returns null."""
    text = as_column(column)
    # Most strings start with a printable ASCII character, which short-circuits the regex check.
    return ~text.between("!", "~") & ~text.rlike(r"\P{IsWhite_Space}")


def is_all_capitals(column: ColumnOrName) -> Column:
    """Return whether a string has at least one uppercase letter and no lowercase letters."""
    text = as_column(column)
    return text.rlike(r"\p{IsUppercase}") & ~text.rlike(r"\p{IsLowercase}")


def normalize_label(column: ColumnOrName) -> Column:
    """Uppercase and trim a free-text label such as a category."""
    return strip(F.upper(column))


def normalize_code(column: ColumnOrName) -> Column:
    """Uppercase a product code and replace every letter O with the digit 0, without trimming."""
    return F.replace(F.upper(column), F.lit("O"), F.lit("0"))


def words(column: ColumnOrName) -> Column:
    """Split a string on whitespace into an array of words."""
    return F.regexp_extract_all(column, F.lit(r"\P{IsWhite_Space}+"), 0)


def sort_words(column: ColumnOrName) -> Column:
    """Sort the words in code point order and join them with single spaces."""
    return F.array_join(F.sort_array(words(column)), " ")


def limit_length(column: ColumnOrName, max_length: int) -> Column:
    """Replace strings longer than ``max_length`` code points with null instead of truncating."""
    return F.when(F.length(column) <= max_length, as_column(column))
