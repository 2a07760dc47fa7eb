"""Test that CSV schema inference picks the narrowest types and imports without data loss."""

from datetime import date, datetime
from decimal import Decimal
from itertools import zip_longest

import pytest

from templatelens.operators.narrowest_types import infer_types
from templatelens.plans.catalogs import import_csv_folder
from templatelens.sources.store import Store
from templatelens.sources.untyped_csv import import_table
from tests.comparing import assert_same_rows

TIME = "2024-03-10 02:30:00.000"
COLUMNS = [
    (["0", "-0", "-2147483648", "2147483647"], "int"),
    (["1", "2147483648"], "bigint"),
    (["-9223372036854775808", "9223372036854775807"], "bigint"),
    (["1", "9223372036854775808"], "decimal(19,0)"),
    (["-123", "0.25", "7.5"], "decimal(5,2)"),
    (["9" * 30, "0." + "1" * 8], "decimal(38,8)"),
    (["9" * 30, "0." + "1" * 9], "string"),
    (["2024-02-29", "0001-01-01", "9999-12-31"], "date"),
    (["2024-02-29", TIME], "timestamp_ntz"),
    (["1", "2024-02-29"], "string"),
    ([None], "string"),
    *(
        (["1", invalid], "string")
        for invalid in ("007", "+1", " 1", "1\n", "1.", ".5", "1e3", "٣", "NULL")
    ),
    *(
        ([TIME, invalid], "string")
        for invalid in ("2023-02-29", "0000-01-01", "2024-1-1", TIME[:19])
    ),
    *(
        ([TIME.replace("02:30:00", invalid_time)], "string")
        for invalid_time in ("24:00:00", "23:59:60")
    ),
]


def test_infers_narrowest_type_that_fits_all_values(spark):
    rows = list(zip_longest(*(values for values, _ in COLUMNS)))
    input_df = spark.createDataFrame(
        rows, ", ".join(f"c{n} string" for n in range(len(COLUMNS)))
    )
    expected = [
        (data_type, max(len(value or "") for value in values), len(values) < len(rows))
        for values, data_type in COLUMNS
    ]
    assert [column[2:] for column in infer_types(input_df.repartition(3))] == expected


def test_single_outlier_widens_inferred_type(spark):
    input_df = spark.range(100_000).selectExpr(
        "IF(id = 77777, '0.5', string(id)) AS amount"
    )
    assert infer_types(input_df) == [("amount", 1, "decimal(6,1)", 5, False)]


def test_imports_and_profiles_csv_folder(spark, tmp_path, store):
    header = "id|a.b `c`|seen|note"
    (sales_dir := tmp_path / "csv" / "sales").mkdir(parents=True)
    (sales_dir / "1.csv").write_text(
        f"{header}\n1|1.5|2024-01-02|' it''s |\nlong '\n2|1.50||''\n"
    )
    csv_with_bom = f"﻿{header}\r\n" + f"3000000000||{TIME}|NULL\r\n" * 2
    (sales_dir / "2.csv").write_bytes(csv_with_bom.encode())
    (sales_dir.parent / "days.CSV").write_text("day|Day off\n2024-01-02|🚢\n")
    (sales_dir.parent / "none.csv").write_text("only\n")
    profile_df = import_csv_folder(spark, str(sales_dir.parent), store.folder, "|", "'")
    assert_same_rows(
        profile_df,
        [
            ("sales", "id", 1, "bigint", 10, 4, 0, 3),
            ("sales", "a.b `c`", 2, "decimal(3,2)", 4, 4, 2, 1),
            ("sales", "seen", 3, "timestamp_ntz", 23, 4, 1, 2),
            ("sales", "note", 4, "string", 13, 4, 1, 2),
            ("days", "day", 1, "date", 10, 1, 0, 1),
            ("days", "Day off", 2, "string", 1, 1, 0, 1),
            ("none", "only", 1, "string", 0, 0, 0, 0),
        ],
    )
    assert_same_rows(
        store.table("tables/sales").read(),
        [
            (1, Decimal("1.50"), datetime(2024, 1, 2), " it's |\nlong "),
            (2, Decimal("1.50"), None, None),
            *[(3_000_000_000, None, datetime(2024, 3, 10, 2, 30), "NULL")] * 2,
        ],
    )


@pytest.mark.parametrize("record", ["1", "1,2,3", '"1"x,2', '"1,2'])
def test_malformed_record_fails_import(spark, tmp_path, store, record):
    (tmp_path / "t.csv").write_text(f"a,b\n1,2\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|TextParsingException"):
        import_table("t", str(tmp_path / "t.csv"), store)
    assert not store.table("tables/t").exists()


def test_rerun_overwrites_data_and_schema(spark, tmp_path, store):
    for value in ("1", "2024-01-02"):
        (tmp_path / "t.csv").write_text(f"a\n{value}\n")
        import_table("t", str(tmp_path / "t.csv"), store)
    assert_same_rows(
        Store(spark, store.folder).table("tables/t").read(), [(date(2024, 1, 2),)]
    )


@pytest.mark.parametrize("headers", [("a,b", "b,a"), ("a,a",)])
def test_rejects_mismatched_headers_and_duplicate_columns(
    spark, tmp_path, store, headers
):
    (input_dir := tmp_path / "t").mkdir()
    for file_index, header in enumerate(headers):
        (input_dir / f"{file_index}.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        import_table("t", str(input_dir), store)
