"""Test the warehouse jobs against hand-computed results for a small synthetic migration."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import make_warehouse_row, write_tables
from tests.comparing import JOBS, assert_same_rows

JAN = {day: date(2024, 1, day) for day in (1, 2, 3)}
TEN = datetime(2024, 1, 1, 10)
SECOND = datetime(2024, 1, 2)
THIRD = datetime(2024, 1, 3)
SHIPPED = datetime(2024, 2, 1, 8)
SHIPPED_DAY = datetime(2024, 2, 1)
LOADED = datetime(2024, 3, 9, 12)
DUE = datetime(2024, 3, 10, 12)
TICK = timedelta(microseconds=1)

# Orders moved to another schema and lost data, Log's date column became text,
# and Legacy was not migrated.
LEFT_OBJECTS = [
    "core Orders U",
    "dbo Log U",
    "core Report V",
    "core Legacy U",
    "core Items U",
]
LEFT_COLUMNS = {
    "core Orders": [
        "LoadDate datetime2",
        "ShipDate datetime",
        "Note nvarchar 50",
        "Gone int",
    ],
    "dbo Log": ["At datetime"],
    "core Items": ["Name nvarchar 10"],
}
RIGHT_COLUMNS = {
    "MART ORDERS": [
        "LOADDATE TIMESTAMP_NTZ",
        "SHIPDATE DATE",
        "NOTE TEXT 20",
        "ADDED NUMBER",
    ],
    "DBO LOG": ["AT TEXT"],
    "CORE ITEMS": ["NAME TEXT 10"],
    "CORE EXTRA": [],
}
LEFT_ROWS = [
    (
        1,
        "Orders",
        1,
        LOADED,
        [("LoadDate", TEN + TICK), ("ShipDate", SHIPPED)],
        [("Note", "a")],
    ),
    (2, "Orders", 2, LOADED, [("LoadDate", SECOND)], [("Note", "b")]),
    (3, "Orders", 3, LOADED, [("LoadDate", THIRD - 500 * TICK)], [("Note", "c")]),
    (4, "Items", 1, LOADED, [], [("Name", "i")]),
]
RIGHT_ROWS = [
    (
        7,
        "ORDERS",
        1,
        DUE,
        [("LOADDATE", TEN), ("SHIPDATE", SHIPPED_DAY)],
        [("NOTE", "A ")],
        "MART",
    ),
    (
        8,
        "ORDERS",
        2,
        DUE + TICK,
        [("LOADDATE", None)],
        [("NOTE", "x"), ("ADDED", "1")],
        "MART",
    ),
    (9, "ITEMS", 1, LOADED, [], [("NAME", "I")], "CORE"),
]
PROFILE_FILES = {
    "left": [
        "\ufeffTABLE_SCHEMA,TABLE_NAME,COLUMN_NAME,COLUMN_VALUE,ROW_COUNT\r",
        "core,Orders,LoadDate,2024-01-01 10:00:00.0004,2\r",
        "core,Orders,LoadDate,2024-01-01 10:00:00,2\r",
        "core,Orders,LoadDate,2024-01-02,5\r",
        "\r",
        "core,Legacy,At,NULL,7\r",
        "core,Orders,Load\rDate",
    ],
    "right": ["header", None, 'MAIN,MART,"ORDERS",LOADDATE,2024-01-01,2'],
}

ORDERS = ("MAIN", "MART", "ORDERS", 1)
LOAD = ("orders", "loaddate")
SHIP = ("orders", "shipdate")
LEFT = ("left", None, "core")
RIGHT = ("right", "main", "mart")
BOTH = ("core", "main", "mart", None)
LEFT_ONLY = ("core", None, None, "SF")
RIGHT_ONLY = (None, "main", "mart", "SQL")
MIDNIGHT = datetime(2024, 1, 1)

# Keyed by job name, optionally followed by the columns to compare.
EXPECTED_RESULTS = {
    "clean_table_list object_name object_type row_count": [
        ("Orders", "U", 3),
        ("Log", "U", None),
        ("Report", "V", None),
        ("Legacy", "U", 0),
        ("Items", "U", 1),
    ],
    "table_column_lists table_name column_count column_list size_mb": [
        ("Orders", 4, "Gone, LoadDate, Note, ShipDate", None),
        ("Log", 1, "At", None),
        ("Report", None, None, None),
        ("Legacy", None, None, None),
        ("Items", 1, "Name", None),
        ("ORDERS", 4, "ADDED, LOADDATE, NOTE, SHIPDATE", Decimal("0.063")),
        ("LOG", 1, "AT", Decimal("0.016")),
        ("ITEMS", 1, "NAME", Decimal("0.016")),
        ("EXTRA", None, None, Decimal("0.000")),
    ],
    "compare_catalogs_by_schema table_name left_object_id missing left_row_count": [
        ("ORDERS", None, "SQL", None),
        ("LOG", 2, None, None),
        ("ITEMS", 5, None, 1),
        ("EXTRA", None, "SQL", None),
    ],
    "compare_catalogs_by_name table_name left_schema missing left_row_count": [
        ("ORDERS", "core", None, 3),
        ("LOG", "dbo", None, None),
        ("ITEMS", "core", None, 1),
        ("EXTRA", None, "SQL", None),
    ],
    "common_date_columns": [
        ("core", "Orders", "LoadDate", "datetime2", 1, 1, True),
        ("core", "Orders", "ShipDate", "datetime", 2, 4, False),
    ],
    "date_column_report best_date_column common_count date_count all_count date_columns": [
        ("LoadDate", 2, 2, 4, "LoadDate datetime2, ShipDate datetime"),
        (None, None, 0, 1, None),
    ],
    "date_column_pairs": [
        (*ORDERS, "core", 3, None, "LoadDate", "datetime2", True),
        (*ORDERS, "core", 3, None, "ShipDate", "datetime", False),
    ],
    "column_drift": [
        (*ORDERS, "note", "shorter", "nvarchar", "TEXT", 50, 20),
        (*ORDERS, "gone", "left_only", "int", None, None, None),
        (*ORDERS, "added", "right_only", None, "NUMBER", None, None),
        ("MAIN", "DBO", "LOG", 2, "at", "date_lost", "datetime", "TEXT", None, None),
    ],
    "profile_date_columns": [
        *((*LEFT, *LOAD, timestamp, True, 1) for timestamp in (TEN, SECOND, THIRD)),
        *((*RIGHT, *LOAD, timestamp, True, 1) for timestamp in (TEN, None)),
        (*LEFT, *SHIP, SHIPPED, False, 1),
        (*RIGHT, *SHIP, SHIPPED_DAY, False, 1),
    ],
    "reconcile_warehouses": [
        (*LOAD, JAN[1], *BOTH, 1, 1, 0),
        (*LOAD, JAN[2], *LEFT_ONLY, 1, None, 1),
        (*LOAD, JAN[3], *LEFT_ONLY, 1, None, 1),
        (*LOAD, None, *RIGHT_ONLY, None, 1, 1),
    ],
    "reconcile_by_timestamp": [
        (*LOAD, TEN, *BOTH, 1, 1, 0),
        (*LOAD, SECOND, *LEFT_ONLY, 1, None, 1),
        (*LOAD, THIRD, *LEFT_ONLY, 1, None, 1),
        (*LOAD, None, *RIGHT_ONLY, None, 1, 1),
    ],
    "unmigrated_tables object_name row_count": [("Report", None), ("Legacy", 0)],
    "reconcile_all_date_columns": [
        (*LOAD, True, 3, 2, 4, 3, 3, 4, 3, 3, JAN[2], JAN[3], "days_differ"),
        (*SHIP, False, 1, 1, 1, 0, 0, 2, 2, 2, None, None, "times_differ"),
    ],
    "reload_ranges": [(*LOAD, JAN[2], JAN[3], 2, 2, JAN[2])],
    "warehouse_row_diff": [
        (
            "orders",
            1,
            "shipdate",
            "COL_DIFF",
            "2024-02-01 08:00:00.000",
            "2024-02-01 00:00:00.000",
        ),
        ("orders", 2, "loaddate", "COL_DIFF", "2024-01-02 00:00:00.000", None),
        ("orders", 2, "note", "COL_DIFF", "b", "x"),
        ("orders", 3, "loaddate", "R_MISS", "2024-01-03 00:00:00.000", None),
        ("orders", 3, "note", "R_MISS", "c", None),
    ],
    "warehouse_diff_summary": [("orders", 1, 0, 2, 0, "loaddate, note, shipdate")],
    "migration_signoff": [
        (1, "core", "Orders", 3, 1, 2, 3, 3, "data_differs"),
        (2, "dbo", "Log", None, 1, 1, None, None, "columns_differ"),
        (4, "core", "Legacy", 0, 0, 0, None, None, "missing"),
        (5, "core", "Items", 1, 1, 0, None, 0, "passed"),
    ],
    "import_profile_exports": [
        (*LEFT, *LOAD, TEN, 2),
        (*LEFT, *LOAD, SECOND, 5),
        (*LEFT, "legacy", "at", None, 7),
        (*RIGHT, *LOAD, MIDNIGHT, 2),
    ],
    "profile_export_totals": [
        (*LEFT, *LOAD, 2, 7, 0, TEN, SECOND),
        (*LEFT, "legacy", "at", 1, 7, 7, None, None),
        (*RIGHT, *LOAD, 1, 2, 0, MIDNIGHT, MIDNIGHT),
    ],
    "compare_profiles_by_timestamp": [
        (*LOAD, TEN, *LEFT_ONLY, 2, None, 2),
        (*LOAD, SECOND, *LEFT_ONLY, 5, None, 5),
        (*LOAD, MIDNIGHT, *RIGHT_ONLY, None, 2, 2),
    ],
    "compare_profiles_by_day": [
        (*LOAD, JAN[1], *BOTH, 2, 2, 0),
        (*LOAD, JAN[2], *LEFT_ONLY, 5, None, 5),
    ],
    "reconcile_export_files": [(0, "left", 2, 1, 4, 3, 1), (1, "right", 2, 0, 1, 1, 0)],
    "stream_profile_import": [
        (*LEFT, *LOAD, JAN[1], 1, 2),
        (*LEFT, *LOAD, JAN[2], 1, 5),
        (*LEFT, "legacy", "at", None, 1, 7),
        (*RIGHT, *LOAD, JAN[1], 1, 2),
    ],
    "stream_daily_reconciliation": [
        (*LOAD, JAN[1], 1, 1, None, 0),
        (*LOAD, JAN[2], 1, None, "SF", 1),
        (*LOAD, JAN[3], 1, None, "SF", 1),
        (*LOAD, None, None, 1, "SQL", 1),
        (*SHIP, SHIPPED.date(), 1, 1, None, 0),
    ],
    "stream_unreplicated_rows": [(n, "core", "Orders", n, LOADED) for n in (2, 3)],
}


def parse_table_name(qualified_name):
    return dict(
        zip(
            ("table_catalog", "table_schema", "table_name"),
            ["MAIN", *qualified_name.split()],
        )
    )


def columns(tables):
    for qualified_name, column_specs in tables.items():
        for position, (name, data_type, *length) in enumerate(
            map(str.split, column_specs), 1
        ):
            yield parse_table_name(qualified_name) | {
                "column_name": name,
                "ordinal_position": position,
                "is_nullable": "YES",
                "data_type": data_type,
                "character_maximum_length": int(length[0]) if length else None,
            }


@pytest.fixture(scope="module")
def migration(spark, tmp_path_factory):
    objects = enumerate(map(str.split, [*LEFT_OBJECTS, "core pk_orders PK"]), 1)
    return write_tables(
        tmp_path_factory.mktemp("migration"),
        left_objects=[
            dict(
                object_id=object_id,
                schema_name=schema,
                object_name=name,
                object_type=f"{object_type} ",
            )
            for object_id, (schema, name, object_type) in objects
        ],
        right_tables=[
            parse_table_name(qualified_name) | {"size_bytes": 16384 * len(column_specs)}
            for qualified_name, column_specs in RIGHT_COLUMNS.items()
        ],
        left_columns=columns(LEFT_COLUMNS),
        right_columns=columns(RIGHT_COLUMNS),
        left_rows=[make_warehouse_row(*row) for row in LEFT_ROWS],
        right_rows=[make_warehouse_row(*row) for row in RIGHT_ROWS],
        profile_lines=[
            dict(file_id=file_id, side=side, line_no=line_no, line_text=line)
            for file_id, (side, lines) in enumerate(PROFILE_FILES.items())
            for line_no, line in enumerate(lines, 1)
        ],
    )


@pytest.mark.parametrize("question", EXPECTED_RESULTS, ids=lambda case: case.split()[0])
def test_job_returns_expected_rows(spark, migration, question):
    job, *selected_columns = question.split()
    assert_same_rows(
        JOBS[job](spark, migration).select(selected_columns or "*"),
        EXPECTED_RESULTS[question],
    )
