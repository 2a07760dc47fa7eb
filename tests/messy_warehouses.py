"""Synthetic data for two warehouses, covering name collisions and boundary values."""

import random
from datetime import datetime, timedelta
from itertools import product

from tests.builders import make_warehouse_row

_CATALOGS = ["MAIN", "main ", "COPY", ""]
_SCHEMAS = ["core", "CORE ", "mart", "dbo", "sys", "INFORMATION_SCHEMA"]
_TABLES = ["a", "A ", "b", "Ärger", "ÄRGER", " a", "c.d", "ship 🚢", "ｚ", 'x, "y"', ""]
_COLUMNS = [
    *(
        "LoadDate",
        "LOADDATE ",
        "load_date_key",
        "ModifiedDate",
        "modified_date_utc",
        "createdate",
    ),
    *("reload_date", "due", "Due", "note", "é", "loadate", ""),
]
_LEFT_TYPES = [
    *("date", "DateTime ", "datetime2"),
    *("nvarchar", "binary", "decimal", "timestamp", "time"),
]
_RIGHT_TYPES = ["DATE", "timestamp_ntz ", "TIMESTAMP_LTZ", "TIMESTAMP_TZ", "TEXT"]
_TIMES = [
    None,
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999500),
    datetime(1969, 12, 31, 23, 59, 59, 999499),
    datetime(2024, 3, 9, 23, 59, 59, 999500),
    datetime(2024, 3, 10, 2, 30, 0, 120000),
    datetime(2024, 3, 11),
    datetime(2024, 3, 12, 8, 0, 0, 1),
    datetime(2024, 3, 14),
    datetime(9999, 12, 31, 23, 59, 59, 997001),
]
_TEXTS = [
    *(None, "", " ", "NULL", "x", "X  ", " x", 'a,"b"', '"', '""'),
    *("one\ntwo", "one\r\ntwo", "end\r"),
    *(
        "back\\",
        '\\"',
        "#hash",
        "\ufeffmark",
        "港口 🚢",
        "\n",
        "2024-03-11 00:00:00.000",
    ),
]
_VALUES = [
    *(
        "2023-01-01",
        " 2023-01-01 00:00:00.0004 ",
        "2023-01-01 23:59:59.999500001",
        '"2023-01-02"',
    ),
    *("", "null", " NULL ", "2024-03-10 02:30:00", "1969-12-31 23:59:59.9995"),
] * 4 + [
    *(
        "2023-02-29",
        "2023-1-1",
        "2023-01-01T00:00:00",
        "2023-01-01 24:00:00",
        "0000-01-01",
    ),
    *(
        "2023-01-01 10:00",
        "2023-01-01 00:00:00.0123456789",
        "2023-01-01 00:00:60",
        "٢٠٢٣-01-01",
    ),
]
_COUNTS = ["1", "2", "007", '"5"', "0", "9" * 15] * 6 + [
    "9" * 19,
    "-1",
    " 1",
    "1.0",
    "",
    "1,000",
]


def generate_messy_warehouses(seed):
    """Generate catalog metadata, table rows and profile exports for both warehouses."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_combinations(fraction, *options):
        return [names for names in product(*options) if rng.random() < fraction]

    def generate_columns(catalogs, types):
        for position, names in enumerate(
            sample_combinations(0.3, catalogs, _SCHEMAS, _TABLES[:-3], _COLUMNS)
        ):
            yield {
                **dict(
                    zip(
                        ("table_catalog", "table_schema", "table_name", "column_name"),
                        names,
                    )
                ),
                "ordinal_position": position * 7919 % 10007,
                "is_nullable": choice(["YES", "yes ", "NO"]),
                "data_type": choice(types),
                "character_maximum_length": choice([None, -1, 0, 10, 20]),
                "numeric_precision": choice([None, 18]),
                "numeric_scale": choice([None, 2]),
                "datetime_precision": choice([None, 3]),
                "collation_name": choice(
                    [None, "sql_latin1_general_cp1_ci_as ", "Other"]
                ),
                "column_comment": choice(_TEXTS),
            }

    def generate_rows(tables):
        def generate_cells(values):
            cells = [
                (choice([None, *_COLUMNS]), choice(values))
                for _ in range(rng.randint(0, 6))
            ]
            return choice([cells, cells, cells, None])

        for row_id in rng.sample(range(1, 5000), 900):
            loaded_at = datetime(2024, 3, 1) + timedelta(hours=12 * rng.randint(0, 40))
            row = make_warehouse_row(
                row_id,
                choice(tables),
                choice([None, 1, 1, *range(30)]),
                choice(
                    [None, loaded_at, loaded_at, loaded_at + timedelta(microseconds=1)]
                ),
                generate_cells(_TIMES),
                generate_cells(_TEXTS),
                choice(_SCHEMAS),
            )
            yield {**row, "table_catalog": choice(_CATALOGS)}

    def generate_profile_line(side):
        def quote_field(text):
            return '"' + text.replace('"', '""') + '"'

        columns = ["due", "Due ", "é", " "]
        names = [
            choice(_CATALOGS),
            choice(_SCHEMAS[:3]),
            choice(_TABLES),
            choice(columns),
        ]
        fields = [
            choice([quote_field, quote_field, str])(name)
            for name in names[side != "right" :]
        ]
        text = ",".join([*fields, choice(_VALUES), choice(_COUNTS)])
        malformed_lines = [None, "", "\r", f"{text}\r\r", text[:9], f'{text},"']
        return choice([text, f"{text}\r"] * 8 + malformed_lines)

    sides = [choice(["left", "right"] * 9 + ["LEFT"]) for _ in range(1500)]
    lines = [
        {
            "file_id": i // 50,
            "line_no": i % 50 + 1,
            "side": side,
            "line_text": generate_profile_line(side),
        }
        for i, side in enumerate(sides)
    ]
    objects = [
        {
            "object_id": object_id,
            "schema_name": schema,
            "object_name": name,
            "parent_object_id": 0,
            "object_type": choice(["U", "U ", " u", "V ", "PK"]),
            "type_desc": choice([" USER_TABLE ", None]),
            "create_date": choice(_TIMES[1:]),
            "modify_date": choice(_TIMES[1:]),
        }
        for object_id, (schema, name) in enumerate(
            sample_combinations(0.6, _SCHEMAS, _TABLES + ["a"])
        )
    ]
    partitions = [
        {
            "partition_id": partition_id,
            "object_id": rng.randrange(60),
            "index_id": choice([0, 1, 2]),
            "partition_number": 1,
            "row_count": choice([None, 0, 2**40]),
        }
        for partition_id in range(90)
    ]
    right_tables = [
        {
            **dict(zip(("table_catalog", "table_schema", "table_name"), names)),
            "table_owner": choice(_TEXTS),
            "table_type": "BASE TABLE",
            "row_count": choice([None, 3]),
            "size_bytes": choice(
                [None, 0, 524, 525, 65536, -65536, 2**63 - 1, 1_048_051, 1_573]
            ),
            "created": choice(_TIMES),
            "last_altered": choice(_TIMES),
            "table_comment": choice(_TEXTS),
        }
        for names in sample_combinations(0.25, _CATALOGS, _SCHEMAS, _TABLES + ["new"])
    ]
    return {
        "left_objects": objects,
        "left_partitions": partitions,
        "left_columns": list(generate_columns(["old"], _LEFT_TYPES)),
        "left_rows": list(generate_rows(_TABLES[:-1])),
        "right_tables": right_tables,
        "right_columns": list(generate_columns(_CATALOGS, _RIGHT_TYPES)),
        "right_rows": list(generate_rows(_TABLES[:-2] + _TABLES[-1:])),
        "profile_lines": lines + lines[:200],
    }
