import statistics
from datetime import datetime

import pytest

from cleanmart.operators import inference, profiling, sketches
from cleanmart.sources.tables import literal_table
from tests.helpers import (
    assert_same_rows,
    counting_work,
    create_indexed_df,
    records,
    rows,
)

PRICES = [1.0, 2.0, 2.0, 7.5, 10.0, 40.0]


@pytest.fixture
def products(spark):
    data = zip(
        [*PRICES, None], ["b", "a", "b", "a", "", None, "1"], [None] * 7, strict=True
    )
    return literal_table(spark, data, "price double, kind string, unused string")


def test_schema_and_null_counts(products):
    assert_same_rows(
        profiling.profile_schema(products),
        [
            ("price", "double", 7, 6),
            ("kind", "string", 7, 6),
            ("unused", "string", 7, 0),
        ],
    )
    assert_same_rows(
        profiling.null_counts(products), [("price", 1), ("kind", 1), ("unused", 7)]
    )
    assert_same_rows(
        profiling.cardinality(products), [("price", 5), ("kind", 4), ("unused", 0)]
    )


def test_numeric_statistics_use_interpolated_quartiles(products):
    dispersion = statistics.variance(PRICES), statistics.stdev(PRICES)
    quartiles = statistics.quantiles(PRICES, method="inclusive")
    expected = ("price", 6, statistics.mean(PRICES), *dispersion, 1.0, *quartiles, 40.0)
    assert_same_rows(profiling.describe_numeric(products), [expected])
    assert_same_rows(profiling.numeric_variance(products), [("price", dispersion[0])])


def test_categorical_statistics(products):
    assert_same_rows(
        profiling.describe_categorical(products),
        [("kind", 7, 1, 4, "a", 2), ("unused", 7, 7, 0, None, 0)],
    )


def test_variance_is_null_for_single_value_and_mean_is_null_for_empty_table(products):
    report = profiling.profile(
        {"one": products.select("kind"), "none": products.limit(0)}
    )
    by_column = {
        (row["table_name"], row["column_name"]): row for row in records(report)
    }
    assert len(by_column) == 4
    assert [by_column["one", "kind"][name] for name in ("median", "variance")] == [
        1.0,
        None,
    ]
    assert [by_column["none", "price"][name] for name in ("row_count", "mean")] == [
        0,
        None,
    ]


def test_distinct_numbers_are_shuffled_only_once(spark):
    bimodal_df = spark.range(20_000).selectExpr("id + id % 2 * 1000000000000 AS amount")
    with counting_work(spark) as metrics:
        (report,) = records(profiling.profile({"sales": bimodal_df}))
    assert (report["q1"], report["q3"]) == (9999.5, 1e12 + 9999.5)
    assert metrics["rows_shuffled"] < 1.25 * 20_000


def test_quartiles_are_exact_regardless_of_distribution(spark, scale):
    samples = {
        "even": [i * 7 % 1002 - 500.5 for i in range(1002)],
        "hot": [3 if i % 5 else i for i in range(1002)],
        "halves": [i % 2 for i in range(1002)],
        "steep": [(-1.1) ** i for i in range(1002)],
        "sparse": [None if i % 3 else i // 9 for i in range(1002)],
    }
    data = [
        [None if x is None else str(x) for x in row] for row in zip(*samples.values())
    ]
    df = literal_table(spark, data, ", ".join(f"{name} string" for name in samples))
    non_null = {
        name: [x for x in sample if x is not None] for name, sample in samples.items()
    }
    assert_same_rows(
        profiling.profile({"shapes": df}).select(
            "column_name", "variance", *profiling.QUARTILES
        ),
        [
            (
                name,
                float(statistics.variance(xs)),
                *statistics.quantiles(xs, method="inclusive"),
            )
            for name, xs in non_null.items()
        ],
    )


def test_profile_handles_nulls_duplicates_and_mixed_numeric_formats(spark):
    data = [
        (2, "1.0"),
        (2, "1.0"),
        (1, "x"),
        (3, "x"),
        (4, " 1"),
        (5, None),
        (6, ""),
        (7, "5"),
    ]
    # A row with a null order column contributes its value but is excluded from row counts.
    df = literal_table(spark, [*data, (None, "9")], "at int, text string")
    assert_same_rows(
        profiling.profile({"odd": df, "unplaced": df.filter("at IS NULL")}, order="at"),
        [
            ("odd", "text", 8, 1, 6, "x", 2, 4, 2.0, 4.0, 2.0, 1.0, 1.0, 1.0, 2.0, 9.0),
            (
                "unplaced",
                "text",
                0,
                0,
                1,
                "9",
                0,
                0,
                None,
                None,
                None,
                9.0,
                None,
                None,
                None,
                9.0,
            ),
        ],
    )


def test_infers_narrowest_compatible_type(spark):
    data = [("1.00", "1", "1", None), (None, "1.5", "x", None)]
    df = literal_table(spark, data, "a string, b string, c string, d string")
    converted = inference.convert_inferred_types(df)
    assert [dtype for _, dtype in converted.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_same_rows(converted, [(1, 1.0, "1", None), (None, 1.5, "x", None)])


def test_infers_month_first_format_for_batch_with_ambiguous_first_date(spark):
    data = [
        ("a", "junk"),
        ("a", "3/4/2000"),
        ("a", "25/2/2000"),
        ("b", "25/2/2000"),
        ("c", "?"),
    ]
    df = create_indexed_df(spark, data, "lot string, t string")
    parsed = inference.parse_inferred(df, "t", "at", into="day", per="lot")
    assert [row[3:] for row in sorted(rows(parsed))] == [
        ("mdy", None),
        ("mdy", datetime(2000, 3, 4)),
        ("mdy", None),
        ("dmy", datetime(2000, 2, 25)),
        (None, None),
    ]


def test_finds_frequent_values_in_mostly_null_column(spark):
    expr = (
        "CASE WHEN id % 2000 = 0 THEN 'hot' WHEN id % 25 = 0 THEN string(id) END AS v"
    )
    result = rows(
        sketches.approx_frequent_values(spark.range(1_000_000).selectExpr(expr))
    )
    assert result == [("v", "hot", pytest.approx(500, abs=40), 40_000)]
