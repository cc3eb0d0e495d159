import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cleanmart.operators import columns
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows


@pytest.fixture
def df(spark):
    input_rows = [(1, "x", "x"), (2, None, " "), (3, "y", None)]
    return literal_table(spark, input_rows, "id int, a string, b string")


def test_rename_columns_supports_cyclic_renames(df):
    renamed = columns.rename_columns(
        df, {"id": "a", "a": "b", "b": "id", "absent": "c"}
    )
    assert renamed.dtypes == [("a", "int"), ("b", "string"), ("id", "string")]


def test_headers_are_stripped_and_upper_cased(df):
    assert columns.normalize_headers(df.toDF(" id", "Pcode ", "b")).columns == [
        "ID",
        "PCODE",
        "B",
    ]


def test_projection_keeps_by_name_and_drops_by_name_or_substring(df):
    assert columns.project_columns(df, keep=["b", "id"]).columns == ["b", "id"]
    assert columns.project_columns(
        df, drop=["a", "absent"], drop_containing="d"
    ).columns == ["b"]


def test_missing_columns_are_added_as_null(df):
    conformed = columns.ensure_columns(
        df, StructType.fromDDL("price decimal(10,2), id bigint")
    )
    assert conformed.dtypes == [("price", "decimal(10,2)"), ("id", "bigint")]
    assert_same_rows(conformed, [(None, 1), (None, 2), (None, 3)])


def test_incomplete_rows_are_dropped(df):
    assert_same_rows(columns.drop_incomplete(df).select("id"), [(1,)])
    assert_same_rows(columns.drop_incomplete(df, ["b"]).select("id"), [(1,), (2,)])


def test_blank_counts_as_missing_only_when_enabled(df):
    assert_same_rows(columns.filter_missing(df, ["b"]), [(3, "y", None, "b")])
    result = columns.filter_missing(df, ["a", "b"], blank=True).drop("a", "b")
    assert_same_rows(result, [(2, "a", "b"), (3, "b", "")])


def test_only_matching_rows_are_updated(df):
    updated = columns.update_where(df, F.col("a") == "x", "id", F.lit(0))
    assert_same_rows(
        columns.filter_in(updated, "id", [0, 1, 2]).select("id"), [(0,), (2,)]
    )


def test_audit_changes_uses_null_safe_comparison(df):
    assert_same_rows(
        columns.audit_changes(df, ["id"], "a", "b"), [(2, None, " "), (3, "y", None)]
    )
