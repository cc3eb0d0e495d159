from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from cleanmart.sources.products import read_master
from tests.helpers import rows, write_files


def test_builds_master_from_price_lists_in_file_order(spark, tmp_path, odd_dir):
    files = {
        "2.txt": "price, pcode \n1.005,ty71oo\n",
        "1.txt": '"PCODE"\r\n"GD1001"\r\n"open\r\n',
    }
    master = read_master(spark, write_files(tmp_path, files))
    assert (
        master.dtypes == read_master(spark, f"{odd_dir}/product_master.parquet").dtypes
    )
    actual = rows(master.orderBy("row_no").select("pcode", "price"))
    assert actual == [("GD1001", None), ("TY7100", Decimal("1.01"))]


def test_missing_master_returns_empty_dataframe(spark, tmp_path, odd_dir):
    master = read_master(spark, str(tmp_path / "absent"))
    assert master.isEmpty()
    assert (
        master.dtypes == read_master(spark, f"{odd_dir}/product_master.parquet").dtypes
    )


def test_corrupt_master_raises(spark, tmp_path):
    write_files(
        tmp_path, {"master.parquet": "deliberately corrupt, made up for the test"}
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_master(spark, str(tmp_path / "master.parquet")).count()
