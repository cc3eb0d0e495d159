"""DuckDB reference SQL for the queries in ``queries.curation`` that need no similarity score."""

from cleanmart.queries.shared_sql import BOTH_FEEDS, code

AUDIT_CODE_CORRECTIONS = f"""
WITH known AS (SELECT {code("raw_pcode")} FROM product_master WHERE raw_pcode IS NOT NULL),
usage AS (
    SELECT feed, {code("code_text")} AS wrong_code, count(*) AS uses FROM {BOTH_FEEDS} GROUP BY ALL
)
SELECT correction_id, feed, wrong_code, right_code,
    CASE
        WHEN right_code IS NULL THEN 'undecided'
        WHEN EXISTS (
            FROM code_corrections later
            WHERE later.feed = c.feed AND later.wrong_code = c.wrong_code
                AND later.right_code IS NOT NULL AND later.correction_id > c.correction_id
        ) THEN 'superseded'
        WHEN uses IS NULL THEN 'unused'
        WHEN wrong_code IN (FROM known) THEN 'overrides_known'
        WHEN right_code NOT IN (FROM known) THEN 'unknown_target'
        ELSE 'sound'
    END AS status,
    coalesce(uses, 0) AS row_count
FROM code_corrections c LEFT JOIN usage USING (feed, wrong_code)
"""

AUDIT_LINE_PATCHES = """
SELECT patch_id, file_name, line_no,
    CASE
        WHEN new_text IS NULL THEN 'no_text'
        WHEN line_text IS NULL THEN 'no_such_line'
        WHEN patch_id < max(patch_id) FILTER (new_text IS NOT NULL)
            OVER (PARTITION BY file_name, line_no) THEN 'superseded'
        WHEN new_text = line_text THEN 'unchanged'
        WHEN len(string_split(new_text, '"')) % 2 = 0 THEN 'unbalanced'
        ELSE 'applied'
    END AS status
FROM line_patches LEFT JOIN feed_lines USING (file_name, line_no)
"""
