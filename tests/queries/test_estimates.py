"""Check that approximate profiles are within their stated error bounds of the exact values."""

from cleanmart.queries import profiles
from tests import brute_force as brute
from tests.helpers import rows

DATA_FOLDERS = ["built", "sf0.01"]


def test_approx_cardinality(spark, data_dir):
    result = rows(profiles.approx_cardinality(spark, data_dir))
    tables = {
        name: brute.table(data_dir, name) for name in ("web_orders", "catalog_orders")
    }
    assert len({row[:2] for row in result}) == len(result) == 14
    for table_name, column_name, non_null_count, estimate in result:
        counts = brute.counted(brute.get_column(tables[table_name], column_name))
        assert non_null_count == counts.total()
        assert abs(estimate - len(counts)) <= max(2, 0.05 * len(counts))


def test_approx_quartiles(spark, data_dir):
    result = rows(profiles.approx_quartiles(spark, data_dir))
    orders = brute.table(data_dir, "catalog_orders")
    assert len({row[:2] for row in result}) == len(result) == 12
    for column_name, quartile, count, estimate in result:
        parsed_values = map(brute.numeral, brute.get_column(orders, column_name))
        numbers = [float(value) for value in parsed_values if value is not None]
        assert count == len(numbers) and estimate in numbers
        assert (
            sum(number < estimate for number in numbers)
            <= (quartile / 4 + 0.005) * count + 1
        )
        assert (
            sum(number <= estimate for number in numbers)
            >= (quartile / 4 - 0.005) * count - 1
        )


def test_approx_frequent_values(spark, data_dir):
    result = rows(profiles.approx_frequent_values(spark, data_dir))
    orders = brute.table(data_dir, "catalog_orders")
    for column_name in ("raw_catalog", "raw_pcode", "raw_custnum"):
        counts = brute.counted(brute.get_column(orders, column_name))
        total = counts.total()
        actual = [row[1:] for row in result if row[0] == column_name]
        assert {value for value in counts if counts[value] > 0.01 * total} <= {
            r[0] for r in actual
        }
        for value, estimate, non_null_count in actual:
            assert non_null_count == total and counts[value] >= 0.005 * total
            assert abs(estimate - counts[value]) <= 0.005 * total
