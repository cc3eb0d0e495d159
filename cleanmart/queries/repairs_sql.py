"""DuckDB SQL equivalents of the queries in ``queries.repairs``."""

from cleanmart.queries.shared_sql import BOTH_FEEDS, RAW_FIELDS, code, try_cast_bigint

_CORRECTED_CODES = f"""(
    SELECT o.feed, row_no, code_text, {code("code_text")} AS normalized,
        coalesce(right_code, normalized) AS pcode, right_code IS NOT NULL AS corrected
    FROM {BOTH_FEEDS} o LEFT JOIN (
        SELECT feed, wrong_code, arg_max(right_code, correction_id) AS right_code
        FROM code_corrections WHERE right_code IS NOT NULL GROUP BY ALL
    ) c ON c.feed = o.feed AND wrong_code = {code("code_text")}
)"""
_WITH_FIRST_CATEGORY = """catalog_orders LEFT JOIN (
    SELECT raw_pcode, arg_min(raw_catalog, row_no) AS donated
    FROM catalog_orders WHERE raw_catalog IS NOT NULL GROUP BY raw_pcode
) USING (raw_pcode)"""
_IMPUTED = """row_no, coalesce(raw_catalog, donated) AS category,
    raw_catalog IS NULL AND donated IS NOT NULL AS imputed"""
_WITH_DONORS = f"""(
    WITH orders AS (
        SELECT *, own IS NOT NULL AND count(*) OVER (PARTITION BY own) = 1 AS singleton
        FROM (
            SELECT row_no, {try_cast_bigint("raw_id")} AS source_id, {try_cast_bigint("raw_inv")} AS inv,
                {try_cast_bigint("raw_custnum")} AS own
            FROM catalog_orders
        )
    ), donors AS (
        SELECT inv, own AS donor FROM orders WHERE own IS NOT NULL AND NOT singleton
        GROUP BY inv, own
        QUALIFY row_number() OVER (PARTITION BY inv ORDER BY count(*) DESC, min(row_no)) = 1
    )
    SELECT * FROM orders LEFT JOIN donors USING (inv)
)"""

APPLY_CODE_CORRECTIONS = f"""
SELECT feed, row_no, pcode, corrected FROM {_CORRECTED_CODES}
"""

UNMATCHED_KEYS = f"""
WITH codes AS (
    SELECT feed, unnest(['raw', 'normalized', 'corrected']) AS stage,
        unnest([code_text, normalized, pcode]) AS code
    FROM {_CORRECTED_CODES} WHERE code_text IS NOT NULL
), known AS (
    SELECT unnest(['raw', 'normalized', 'corrected']) AS stage,
        unnest([raw_pcode, {code("raw_pcode")}, {code("raw_pcode")}]) AS code
    FROM product_master
)
SELECT feed, stage, code, count(*) AS row_count
FROM codes ANTI JOIN known USING (stage, code) GROUP BY ALL
"""

IMPUTE_BY_MODE = f"""
SELECT {_IMPUTED} FROM catalog_orders LEFT JOIN (
    SELECT raw_pcode, raw_catalog AS donated FROM catalog_orders WHERE raw_catalog IS NOT NULL
    GROUP BY raw_pcode, raw_catalog
    QUALIFY row_number() OVER (PARTITION BY raw_pcode ORDER BY count(*) DESC, raw_catalog) = 1
) USING (raw_pcode)
"""

IMPUTE_BY_FIRST = f"""
SELECT {_IMPUTED} FROM {_WITH_FIRST_CATEGORY}
"""

FILTER_IN = f"""
SELECT row_no, {try_cast_bigint("raw_id")} AS source_id, raw_pcode, raw_catalog,
    coalesce(raw_catalog, donated) AS category
FROM {_WITH_FIRST_CATEGORY} WHERE source_id IN (124, 2681, 5685)
"""

REPAIR_SINGLETONS = f"""
SELECT row_no, inv, IF(singleton, coalesce(donor, own), own) AS custnum,
    singleton AND donor IS NOT NULL AS repaired
FROM {_WITH_DONORS}
"""

AUDIT_CHANGES = f"""
SELECT row_no, source_id, inv, own AS old_custnum, donor AS new_custnum
FROM {_WITH_DONORS} WHERE singleton
"""

DEDUP_EXCEPT_ID = f"""
SELECT row_no, {RAW_FIELDS} FROM catalog_orders
QUALIFY row_no = min(row_no) OVER (
    PARTITION BY raw_inv, raw_date, raw_catalog, raw_pcode, raw_qty, raw_custnum
)
"""

UNION_SOURCES = f"""
SELECT row_number() OVER (ORDER BY feed DESC, row_no) AS id, upper(feed) AS origen, row_no, raw_id,
    raw_inv, code_text AS pcode, date_text, IF(feed = 'web', raw_pcode, raw_catalog) AS category,
    raw_qty, IF(feed = 'web', raw_custnum, NULL) AS custname,
    IF(feed = 'catalog', raw_custnum, NULL) AS custnum
FROM {BOTH_FEEDS}
"""
