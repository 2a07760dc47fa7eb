"""Profile export lines are written to files without a per-directory commit on the driver."""

from pyspark.sql import DataFrameWriter

from templatelens.sources.profile_exports import read_files, write_files
from tests.comparing import assert_same_rows


def test_executors_write_directly_to_mounted_directory(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "text")
    rows = [
        (1, "left", 9, "é\r"),
        (1, "left", 2, None),
        (1, "left", 1, "a"),
        (1, "left", 1, "a"),
    ]
    rows += [(1, "right", 1, "b"), (2, "other", 1, "c")]
    lines = spark.createDataFrame(
        rows, "file_id long, side string, line_no int, line_text string"
    )
    write_files(lines, str(tmp_path / "out"))
    expected = [(1, "left", 1, "a"), (1, "left", 2, ""), (1, "left", 3, "é\r"), rows[4]]
    assert_same_rows(read_files(spark, str(tmp_path / "out")), expected)
