import pytest
from pyspark.errors import AnalysisException

from cleanmart.sources import text_files
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows, session_settings, write_files

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def test_lines_are_numbered_across_splits(spark, tmp_path, scale):
    texts = [f" line {number} é🌻" * (number % 5) for number in range(900)]
    files = {"unix 1+1%.txt": "\n".join(texts) + "\n", "dos.txt": "\r\n".join(texts)}
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines = text_files.read_lines(spark, write_files(tmp_path, files))
    assert_same_rows(
        lines, [(name, *line) for name in files for line in enumerate(texts, 1)]
    )


def test_files_round_trip_regardless_of_name_or_size(spark, tmp_path):
    names = ["_hidden", ".dot", "007", "a b+c%20:=*[é]"]
    texts = ["\N{BYTE ORDER MARK}x", " x ", ""] * 10
    data = [(name, *line) for name in names for line in enumerate(texts, start=1)]
    lines = literal_table(spark, data[::-1], LINES_SCHEMA)
    for coalesce_enabled in ("true", "false"):
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce_enabled}
        ):
            text_files.write_lines(lines, str(tmp_path / "out"))
        assert_same_rows(text_files.read_lines(spark, str(tmp_path / "out")), data)
    assert len(list((tmp_path / "out").glob("file_name=007/*/*.txt"))) in (2, 3)


def test_names_invalid_as_partition_directories_round_trip(spark, tmp_path):
    names = [
        "n" * 250,
        "%" * 90,
        "x._COPYING_",
        "__HIVE_DEFAULT_PARTITION__",
        "~a",
        "d1/a",
        "a",
    ]
    data = [(name, line_no, name) for name in names for line_no in (1, 2)]
    path = str(tmp_path / "out 1")
    text_files.write_lines(literal_table(spark, [("stale", 1, "")], LINES_SCHEMA), path)
    text_files.write_lines(literal_table(spark, data[:4], LINES_SCHEMA), path)
    text_files.write_lines(
        literal_table(spark, data[4:], LINES_SCHEMA), path, mode="append"
    )
    assert_same_rows(text_files.read_lines(spark, path), data)


def test_files_with_known_line_counts_are_chunked_by_line_number(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "_MIN_CHUNK_LINES", 3)
    names = ["a", "n" * 250]
    texts = ["\N{BYTE ORDER MARK}x", " x ", ""] * 2 + [""]
    data = [(name, *line) for name in names for line in enumerate(texts, start=1)]
    line_counts = literal_table(
        spark, zip(names, [7, 7]), "file_name string, line_count bigint"
    )
    text_files.write_lines(
        literal_table(spark, data[::-1], LINES_SCHEMA), str(tmp_path), files=line_counts
    )
    assert_same_rows(text_files.read_lines(spark, str(tmp_path)), data)
    chunks = {chunk.name for chunk in tmp_path.glob("file_name=a/*")}
    assert chunks == {"first_line=1", "first_line=4", "first_line=7"}


def test_distinguishes_same_file_name_across_subdirectories(spark, tmp_path):
    path = write_files(
        tmp_path, {"d1/orders.txt": "a\nb", "d2/orders.txt": "c", "_SUCCESS": ""}
    )
    assert_same_rows(
        text_files.number_lines(text_files.scan_lines(spark, path)),
        [
            ("d1/orders.txt", 1, 1, "a"),
            ("d1/orders.txt", 2, 2, "b"),
            ("d2/orders.txt", 1, 3, "c"),
        ],
    )
    assert rows(text_files.read_lines(spark, f"{path}/d2/orders.txt")) == [
        ("orders.txt", 1, "c")
    ]
    glob_df = text_files.read_lines(spark, f"{path}/d*/*.txt")
    assert glob_df.select("file_name").distinct().count() == 2


def test_reading_file_written_twice_raises(spark, tmp_path):
    lines = literal_table(spark, [("a", 1, "x")], LINES_SCHEMA)
    for _ in range(2):
        text_files.write_lines(lines, str(tmp_path), "append")
    with pytest.raises(ValueError, match="twice"):
        text_files.read_lines(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["_late.txt", "day/.late.txt", "_held/orders.txt"])
def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path, name):
    path = write_files(tmp_path, {"orders.txt": "a", name: "b"})
    for read in (text_files.read_lines, text_files.stream_lines):
        with pytest.raises(ValueError, match=name.removesuffix("/orders.txt")):
            read(spark, path)


def test_incomplete_upload_is_logged_and_skipped(spark, tmp_path, caplog):
    path = write_files(tmp_path, {"a.txt": "a", "b.txt._COPYING_": "b"})
    assert rows(text_files.read_lines(spark, path)) == [("a.txt", 1, "a")]
    assert "b.txt._COPYING_" in caplog.text


def test_positions_are_ordered_by_file_name_and_line_number(spark):
    data = [("b", 2, ""), ("a", 10, ""), ("B", 7, ""), ("a", 3, "")]
    actual = rows(
        text_files.with_position(literal_table(spark, data, LINES_SCHEMA), "at")
    )
    assert [row[:3] for row in sorted(actual, key=lambda row: row[3])] == sorted(data)
    assert len({row[3] for row in actual}) == len(data)


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        text_files.read_lines(spark, str(tmp_path / "absent"))
