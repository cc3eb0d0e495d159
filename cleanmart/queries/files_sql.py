"""DuckDB SQL equivalents of the queries in ``queries.files``."""

from cleanmart.queries.shared_sql import (
    RAW_FIELDS,
    try_cast_numeric,
    strip_whitespace,
    try_cast_bigint,
)

_QUOTE_REPAIRED = """replace(line_text, '," ,', ',"",')"""
_EXPORT_EXPRESSIONS = [
    "id",
    "inv",
    "pcode",
    "strftime(order_ts, '%Y-%m-%d %H:%M:%S')",
    "category",
    "qty",
    "custnum",
    "origen",
    "source_id",
]


def _split_lines(feed: str, separator: str, line_expr: str = "line_text") -> str:
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}]*)'
    return f"""
    SELECT file_name, line_no, feed, line_text, {strip_whitespace(line_expr)} = '' AS blank,
        {line_expr} != line_text AS repaired,
        regexp_full_match({line_expr}, '{field_pattern}({separator}{field_pattern})*') AS well_quoted,
        [
            IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all('{separator}' || {line_expr}, '{separator}{field_pattern}', 1)
        ] AS fields
    FROM feed_lines WHERE feed = '{feed}'"""


def _field_by_position(position: int | str) -> str:
    null_tokens = "'', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'"
    return f"IF(fields[{position}] IN ({null_tokens}), NULL, fields[{position}])"


def _field_by_heading(heading: str) -> str:
    return _field_by_position(f"list_position(headings, '{heading}')")


def _csv_lines(needs_quotes: str) -> str:
    string_exprs = ", ".join(
        f"coalesce(CAST({expr} AS VARCHAR), '')" for expr in _EXPORT_EXPRESSIONS
    )
    return rf"""
    SELECT unnest(regexp_split_to_array(array_to_string([
        IF({needs_quotes}, '"' || replace(field, '"', '""') || '"', field) FOR field IN [{string_exprs}]
    ], ','), '\r\n|\r|\n')) AS line_text
    FROM staged_orders"""


_ORDER_LINES = f"""(
    SELECT *, well_quoted AND len(fields) <= 7 AS well_formed
    FROM ({_split_lines("web", ";")} UNION ALL {_split_lines("catalog", ",", _QUOTE_REPAIRED)})
)"""
_RAW_VALUES = ", ".join(
    f"IF(well_formed, {_field_by_position(position)}, NULL) AS {name}"
    for position, name in enumerate(RAW_FIELDS.split(", "), start=1)
)

STAGE_WEB_FILES = """
SELECT file_name, line_no, IF(line_no = 1, replace(line_text, ',', ';'), line_text) AS line_text
FROM feed_lines WHERE feed = 'web'
"""

STAGE_CATALOG_FILES = f"""
SELECT file_name, line_no, {_QUOTE_REPAIRED} AS line_text FROM feed_lines WHERE feed = 'catalog'
"""

STAGE_PRODUCT_FILES = f"""
WITH lines AS ({_split_lines("products", ",")}),
headers AS (
    SELECT file_name, [
        upper({strip_whitespace("heading")})
        FOR heading IN IF(well_quoted, fields, string_split(replace(line_text, '"', ''), ','))
    ] AS headings
    FROM lines WHERE line_no = 1
)
SELECT file_name, line_no, {try_cast_bigint(_field_by_heading("ID"))} AS source_id, {_field_by_heading("TYPE")} AS product_type,
    {_field_by_heading("DESCRIP")} AS description, {try_cast_numeric(_field_by_heading("PRICE"), "DECIMAL(10, 2)")} AS price,
    {try_cast_numeric(_field_by_heading("COST"), "DECIMAL(10, 2)")} AS cost, {_field_by_heading("PCODE")} AS pcode,
    {_field_by_heading("SUPPLIER")} AS supplier
FROM lines JOIN headers USING (file_name)
WHERE line_no > 1 AND NOT blank AND well_quoted AND len(fields) <= len(headings)
"""

READ_ORDER_FILES = f"""
SELECT file_name, line_no, feed, well_formed, {_RAW_VALUES}
FROM {_ORDER_LINES} WHERE line_no > 1 AND NOT blank
"""

_HEADINGS = ["ID", "INV", "DATE", "CATALOG", "PCODE", "QTY", "CUSTNUM"]
_ADMITTED_VALUES = ", ".join(
    f"IF(status = 'admitted', {_field_by_heading(heading)}, NULL) AS {name}"
    for heading, name in zip(_HEADINGS, RAW_FIELDS.split(", "), strict=True)
)

ADMIT_ORDER_FILES = f"""
WITH headers AS (
    SELECT file_name, [
        upper({strip_whitespace("heading")})
        FOR heading IN regexp_split_to_array(replace(line_text, '"', ''), '[,;]')
    ] AS headings
    FROM feed_lines WHERE line_no = 1
)
SELECT file_name, line_no, feed,
    CASE
        WHEN NOT list_has_all(headings, {_HEADINGS[1:]}) THEN 'file_refused'
        WHEN well_quoted AND len(fields) <= len(headings) THEN 'admitted'
        ELSE 'malformed'
    END AS status,
    {_ADMITTED_VALUES}
FROM {_ORDER_LINES} JOIN headers USING (file_name) WHERE line_no > 1 AND NOT blank
"""

FIND_UNBALANCED_QUOTES = f"""
SELECT file_name, line_no, CAST(len(string_split(line_text, '"')) - 1 AS INT) AS quote_count,
    {strip_whitespace("line_text")} AS stripped_text
FROM feed_lines WHERE quote_count % 2 = 1
"""

PATCH_LINES = """
SELECT file_name, line_no, coalesce(new_text, line_text) AS line_text,
    new_text IS NOT NULL AS patched
FROM feed_lines LEFT JOIN (
    SELECT file_name, line_no, arg_max(new_text, patch_id) AS new_text
    FROM line_patches WHERE new_text IS NOT NULL GROUP BY ALL
) USING (file_name, line_no)
"""

AUDIT_FEED_FILES = f"""
SELECT feed, file_name,
    bool_or(line_no = 1 AND {_HEADINGS} = [
        upper({strip_whitespace("heading")})
        FOR heading IN regexp_split_to_array(replace(line_text, '"', ''), '[,;]')
    ]) AS header_ok,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_no > 1 AND blank) AS blank_lines,
    count(*) FILTER (line_no > 1 AND repaired) AS repaired_lines,
    count(*) FILTER (line_no > 1 AND NOT blank AND NOT well_formed) AS malformed_lines,
    count(*) FILTER (line_no > 1 AND NOT blank AND well_formed) AS records
FROM {_ORDER_LINES} GROUP BY feed, file_name
"""

WRITE_CSV = _csv_lines(needs_quotes=r"""regexp_matches(field, '[,"\r\n]')""")

WRITE_CSV_QUOTED = _csv_lines(needs_quotes="true")
