"""Tests that reading CSV files in splits returns the same records as a sequential read."""

import csv
import io
import random

import pytest

from templatelens.plans.catalogs import check_csv_folder
from templatelens.sources import csv_records, untyped_csv
from templatelens.sources.csv_records import Dialect, read_records
from tests.comparing import assert_same_rows, collect_rows

FRAGMENTS = [
    "a",
    "bé",
    "🚢",
    " ",
    ",",
    '"',
    '""',
    '",',
    ',"',
    "\n",
    "\n\n",
    '"\n"',
    "NULL",
]


@pytest.fixture(autouse=True)
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": 97,
        "spark.sql.files.maxPartitionNum": 3,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def generate_messy_csv(seed, n_records):
    """Generate a three-column CSV with quotes in unquoted fields and a field spanning many splits."""
    rng = random.Random(seed)

    def generate_field():
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))
        return rng.choice(
            [f'"{text.replace('"', '""')}"'] * 3 + ["", "plain", '5" disk', 'x"']
        )

    records = [",".join(generate_field() for _ in range(3)) for _ in range(n_records)]
    records[n_records // 2] = '1,"' + "a long, long note\n" * 30 + '",3'
    return "\n".join(["a,b,c", *records, "", *["1,2,3"] * 50, '4,"5\n",6'])


def parse_sequentially(text):
    reader, line_no = csv.reader(io.StringIO(text)), 0
    for fields in reader:
        start_line, line_no = line_no + 1, reader.line_num
        if fields:
            yield start_line, line_no - start_line + 1, fields


def test_records_and_line_numbers_match_sequential_reader(spark, tmp_path):
    texts = {
        "lf": generate_messy_csv(1, 300),
        "crlf": "\n" + generate_messy_csv(2, 200),
        "empty": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, newline="\r\n" if name == "crlf" else "\n")
    actual = [
        (
            row.file.rpartition("/")[2],
            row.is_header,
            row.line_no,
            row.n_lines,
            row.fields,
        )
        for row in read_records(spark, str(tmp_path)).collect()
    ]
    expected = [
        (name, index == 0, *record)
        for name, text in texts.items()
        for index, record in enumerate(parse_sequentially(text))
    ]
    assert sorted(actual) == sorted(expected)


def test_split_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    for index, line_ending in enumerate(["\n", "\r\n"]):
        text = generate_messy_csv(index, 100).replace(",", "|;").replace('"', "'")
        (tmp_path / f"{index}.csv").write_text(text, "utf-8-sig", newline=line_ending)
    unsplit_df = untyped_csv.read_as_strings(spark, str(tmp_path), "|;", "'")
    monkeypatch.setattr(untyped_csv, "SPLIT_ABOVE_BYTES", 100)
    split_df = untyped_csv.read_as_strings(spark, str(tmp_path), "|;", "'")
    assert split_df.columns == unsplit_df.columns == ["a", "b", "c"]
    assert split_df.inputFiles() != unsplit_df.inputFiles()
    assert_same_rows(split_df, collect_rows(unsplit_df))


@pytest.mark.parametrize(
    "text, message",
    [
        ('a,b\n"1\n",2\n3\n', "line 4 of .*t.csv: expected 2 fields"),
        ("a,a\n1,2\n", "header"),
    ],
)
def test_split_read_fails_on_malformed_record(
    spark, tmp_path, monkeypatch, text, message
):
    monkeypatch.setattr(untyped_csv, "SPLIT_ABOVE_BYTES", 1)
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        untyped_csv.read_as_strings(spark, str(tmp_path)).count()


def test_reports_every_malformed_record_with_file_and_line(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 500)
    # The malformed records are synthetic test data.
    (tmp_path / "old sales").mkdir()
    (tmp_path / "old sales" / "1.csv").write_text(
        'a,b\n"x\ny",2\n1\n\n1,2,3\n"1"x,2\n3,"4\n5,6\n'
    )
    (tmp_path / "a+b.csv").write_text('a\n1\n"2\n' + "3\n" * 400)
    (tmp_path / "sound.csv").write_text("a,b,c\n1,2,3\n")
    assert_same_rows(
        check_csv_folder(spark, str(tmp_path)),
        [
            ("old sales/1.csv", 4, 1, 1, 2, "too few fields"),
            ("old sales/1.csv", 6, 1, 3, 2, "too many fields"),
            ("old sales/1.csv", 7, 1, None, 2, "text follows a closing quote"),
            ("old sales/1.csv", 8, 2, None, 2, "a quote is never closed"),
            ("a+b.csv", 3, 401, None, 1, "a quote is not closed within 500 bytes"),
        ],
    )


@pytest.mark.parametrize("delimiter, quote", [("", '"'), (",", ""), (",'", "'")])
def test_dialect_requires_delimiter_and_distinct_quote(delimiter, quote):
    with pytest.raises(ValueError, match="need a delimiter"):
        Dialect(delimiter, quote)
