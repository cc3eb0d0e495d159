"""DuckDB SQL equivalent of the only query in ``queries.names`` that needs no similarity score."""

from cleanmart.queries.shared_sql import try_cast_bigint

UNIFY_BY_GROUP = f"""
WITH orders AS (SELECT row_no, {try_cast_bigint("raw_inv")} AS inv, raw_custnum AS name FROM web_orders),
contests AS (
    SELECT inv, name,
        first_value(name) OVER (PARTITION BY inv ORDER BY length(name) DESC, row_no) AS winner
    FROM orders WHERE inv IS NOT NULL AND name IS NOT NULL
), losers AS (
    SELECT name, arg_max(winner, inv) AS winner FROM contests WHERE name != winner GROUP BY name
)
SELECT row_no, inv, coalesce(winner, name) AS unified_name FROM orders LEFT JOIN losers USING (name)
"""
