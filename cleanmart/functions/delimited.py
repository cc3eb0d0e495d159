"""Parse a line of delimited text into fields.

Spark's CSV functions recover from malformed quoting by silently shifting the remaining fields.
Such lines must be quarantined, so here a line is either split exactly or detected as malformed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanmart.functions.values import ColumnOrName, as_column

# Strings that represent null in the source feeds.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")


def quote_count(line: ColumnOrName) -> Column:
    """Count the double quote characters in a line, including escaped ones."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line into an array of fields, keeping quotes. Validate with ``is_well_quoted``."""
    escaped_sep = re.escape(separator)
    field_pattern = f'{escaped_sep}("(?:[^"]++|"")*+"|[^"{escaped_sep}]*+)'
    return F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )


def is_well_quoted(line: ColumnOrName, fields: ColumnOrName, separator: str) -> Column:
    """Return whether every field has no quotes, or is quoted with its inner quotes doubled."""
    return F.array_join(fields, separator) == as_column(line)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_value(fields: ColumnOrName, index: int | Column) -> Column:
    """Return the unquoted field at a 0-based index, or null if missing or in ``NULL_TOKENS``."""
    field = F.get(fields, index)
    null_tokens_sql = ", ".join(f"'{token}', '\"{token}\"'" for token in NULL_TOKENS)
    return F.when(
        ~F.array_contains(F.expr(f"array({null_tokens_sql})"), field), unquote(field)
    )
