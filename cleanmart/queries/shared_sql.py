"""DuckDB SQL fragments shared by the ``_sql`` modules."""

from __future__ import annotations

RAW_FIELDS = "raw_id, raw_inv, raw_date, raw_catalog, raw_pcode, raw_qty, raw_custnum"

_WHITE_SPACE = r"[\t-\r\x{85}\pZ]"
_ASCII_SPACE = r"[\t-\r ]"
_NUMERAL = rf"{_ASCII_SPACE}*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{_ASCII_SPACE}*"
_DATE_DIRECTIVE_PATTERNS = {
    "%Y": r"(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})",
    "%y": r"\d\d",
    **dict.fromkeys(["%m", "%d", "%H", "%M", "%S"], r"\d\d?"),
}


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def code(expr: str) -> str:
    """Return SQL that normalises a product code."""
    return f"replace(upper({expr}), 'O', '0')"


def try_cast_numeric(expr: str, sql_type: str) -> str:
    """Return SQL that casts a numeric string to ``sql_type``, or null on failure."""
    stripped = f"regexp_replace({expr}, '{_ASCII_SPACE}', '', 'g')"
    return f"IF(regexp_full_match({expr}, '{_NUMERAL}'), TRY_CAST({stripped} AS {sql_type}), NULL)"


def number(expr: str) -> str:
    """Return SQL that casts a numeric string to a finite double, or null on failure."""
    value = try_cast_numeric(expr, "DOUBLE")
    return f"IF(isfinite({value}), {value}, NULL)"


def try_cast_bigint(expr: str) -> str:
    """Return SQL that casts a numeric string to an exact 64-bit integer, or null on failure."""
    value = try_cast_numeric(expr, "DECIMAL(38, 18)")
    return f"IF({value} = trunc({value}), TRY_CAST({value} AS BIGINT), NULL)"


def timestamp(expr: str, *formats: str) -> str:
    """Return SQL that parses a timestamp with the first fully matching ``strptime`` format."""
    parse_exprs = []
    for fmt in formats:
        pattern = fmt
        for directive, directive_pattern in _DATE_DIRECTIVE_PATTERNS.items():
            pattern = pattern.replace(directive, directive_pattern)
        parse_exprs.append(
            f"IF(regexp_full_match({expr}, '{pattern}'), try_strptime({expr}, '{fmt}'), NULL)"
        )
    return f"coalesce({', '.join(parse_exprs)})"


def catalog_timestamp(expr: str) -> str:
    """Return SQL that parses a timestamp in the catalog feed's date format."""
    return timestamp(expr, "%m/%y/%d %H:%M:%S")


def web_timestamp(expr: str) -> str:
    """Return SQL that parses a timestamp in any of the web feed's date formats."""
    return timestamp(
        expr, "%d/%m/%Y %H:%M:%S", "%d/%m/%Y", "%d/%m/%y %H:%M:%S", "%d/%m/%y"
    )


BOTH_FEEDS = f"""(
    SELECT 'web' AS feed, *, raw_date AS code_text, raw_catalog AS date_text,
        {web_timestamp("raw_catalog")} AS order_ts
    FROM web_orders
    UNION ALL
    SELECT 'catalog', *, raw_pcode, raw_date, {catalog_timestamp("raw_date")} FROM catalog_orders
)"""
