"""Star schema tables, insert-only loads, integrity checks and reports."""
