"""Builders for small test inputs. All names, documents and rows are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from templatelens.sources.tables import SCHEMAS


def make_arrow_table(name, rows):
    """Build an Arrow input table from dictionaries, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(folder, **tables):
    """Append a Parquet file to each named input table in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        table_folder = Path(folder) / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_folder.iterdir()))
        pq.write_table(
            make_arrow_table(name, rows), table_folder / f"part-{part_number}.parquet"
        )
    return str(folder)


def make_submission(
    template_id, *resources, factory_id=1, parameters=None, **overrides
):
    """Build a ``factory_templates`` row whose body contains the given resources."""
    return {
        "template_id": template_id,
        "factory_id": factory_id,
        "description": f"export {template_id}",
        "exported_at": datetime(2024, 3, 1),
        "body": json.dumps({"parameters": parameters or {}, "resources": resources}),
        **overrides,
    }


def resource(kind, name, needs=(), **properties):
    """A resource as exports spell it; ``needs`` are paths such as ``datasets/orders``."""
    return {
        "name": f"[concat(parameters('factoryName'), '/{name}')]",
        "type": f"Microsoft.DataFactory/factories/{kind}",
        "apiVersion": "2018-06-01",
        "properties": properties,
        "dependsOn": [f"[concat(variables('factoryId'), '/{path}')]" for path in needs],
    }


def activity(name, activity_type, **settings):
    return {"name": name, "type": activity_type, "typeProperties": settings}


def expression(text):
    return {"value": text, "type": "Expression"}


def pointer(name, /, **parameters):
    """Build a reference to another resource."""
    return {"referenceName": name, "parameters": parameters}


def make_warehouse_row(
    row_id, table_name, row_key, loaded_at=None, dates=(), texts=(), schema="core"
):
    """Build a row for either warehouse; ``dates`` and ``texts`` are ``(column, value)`` pairs."""

    def make_cells(pairs):
        return pairs and [
            {"column_name": name, "cell_value": value} for name, value in pairs
        ]

    return {
        "row_id": row_id,
        "table_catalog": "MAIN",
        "table_schema": schema,
        "table_name": table_name,
        "row_key": row_key,
        "loaded_at": loaded_at,
        "date_cells": make_cells(dates),
        "text_cells": make_cells(texts),
    }
