"""Incrementally load CSV exports into typed tables, with schema inference and evolution.

A *delivery* is a new file, or folder of files, for a table. Its header may reorder, omit or add
columns, and its values may require wider types. Each delivery is parsed once: its raw strings are
stored as Parquet, and its column summaries are merged with those of earlier deliveries. If the
schema is unchanged, its rows are appended. Otherwise the table is rebuilt from the raw strings, so
``1.5`` stays ``1.5`` when a decimal column is widened to string.

In both cases, the rows and types match those of importing all deliveries at once.
"""

import uuid
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import identifier, literal, alias_expressions
from templatelens.operators.narrowest_types import ColumnSummary, summarize_columns
from templatelens.session import run_concurrently
from templatelens.sources import files
from templatelens.sources.store import Store
from templatelens.sources.untyped_csv import read_as_strings

ColumnSummaries = dict[str, ColumnSummary]

_HISTORY_SCHEMA = """delivery_no int, delivery string, column_no int, column_name string, change string,
    previous_type string, inferred_type string, row_count long, null_count long"""
_SUMMARY_SCHEMA = ", ".join(f"{field}: long" for field in ColumnSummary._fields)
_LEDGER_SCHEMA = f"{_HISTORY_SCHEMA}, load_id string, summary struct<{_SUMMARY_SCHEMA}>"


def import_deliveries(
    folder: str, store: Store, delimiter: str = ",", quote: str = '"'
) -> DataFrame:
    """Import every new ``<folder>/<table>/<delivery>`` in name order.

    Deliveries are identified by name and never reread. The :meth:`IncrementalTable.history` of all
    tables overwrites ``column_history`` and is returned. A malformed record fails the job; earlier
    deliveries stay committed, and a rerun resumes from there.
    """

    def list_visible_entries(path: str) -> list[str]:
        return sorted(
            name
            for name in files.list_entry_names(store.spark, path)
            if name[0] not in "._"
        )

    def update_table(name: str) -> DataFrame:
        table = IncrementalTable(store, name)
        for delivery in sorted(set(deliveries_by_table[name]) - table.deliveries()):
            path = f"{folder}/{name}/{delivery}"
            table.receive(
                delivery, read_as_strings(store.spark, path, delimiter, quote)
            )
        table.refresh()
        return table.history().selectExpr(f"{literal(name)} AS source_table", "*")

    deliveries_by_table = {
        name: entries
        for name in list_visible_entries(folder)
        if (entries := list_visible_entries(f"{folder}/{name}"))
    }
    if not deliveries_by_table:
        raise ValueError(f"{folder} must hold a folder of deliveries for each table")
    histories = run_concurrently(
        store.spark, *(partial(update_table, name) for name in deliveries_by_table)
    )
    return store.publish("column_history", reduce(DataFrame.union, histories))


class IncrementalTable:
    """A typed table backed by raw strings and a ledger of imported deliveries.

    Raw data is committed only once the ledger records its load ID, and typed rows use their last
    delivery number as the batch ID. A job can therefore fail after any write and be rerun safely.
    """

    def __init__(self, store: Store, name: str):
        self._spark = store.spark
        self._texts, self._ledger, self._rows = (
            store.table(f"delivered/{name}/{part}")
            for part in ("texts", "ledger", "rows")
        )

    def read(self) -> DataFrame:
        """Return the typed rows as of the last :meth:`refresh`."""
        return self._rows.read()

    def deliveries(self) -> set[str]:
        """Return the names of the deliveries received so far."""
        if not self._ledger.exists():
            return set()
        return {
            name
            for (name,) in self._ledger.read().select("delivery").distinct().collect()
        }

    def history(self) -> DataFrame:
        """Return the previous type, new type and counts of every column known at each delivery.

        ``change`` is ``added``, ``absent`` (from this delivery), ``retyped`` or ``kept``.
        """
        return self._ledger.read().drop("load_id", "summary")

    def receive(self, delivery: str, raw_df: DataFrame) -> None:
        """Store a delivery's raw columns. Names are case-insensitive and keep their first spelling."""
        delivery_no = self._ledger.next_batch_id()
        load_id = f"{delivery_no:010d}-{uuid.uuid4().hex}"
        previous_summaries = self._columns_after(delivery_no - 1)
        known_names = {name.lower() for name in previous_summaries}
        incoming_columns = {name.lower(): identifier(name) for name in raw_df.columns}
        names = [
            *previous_summaries,
            *(name for name in raw_df.columns if name.lower() not in known_names),
        ]
        fields = f"array({', '.join(incoming_columns.get(name.lower(), 'NULL') for name in names)})"
        stored_df = self._texts.append(
            raw_df.selectExpr(
                *alias_expressions(load_id=literal(load_id), fields=fields)
            )
        )
        entries = []
        for column_no, (name, summary) in enumerate(
            summarize_columns(_fields_to_columns(stored_df, names)).items(), 1
        ):
            merged = previous_summaries.get(name, ColumnSummary()).merge(summary)
            types = (
                previous_summaries[name].narrowest
                if name in previous_summaries
                else None
            ), merged.narrowest
            entries.append(
                {
                    "delivery_no": delivery_no,
                    "delivery": delivery,
                    "column_no": column_no,
                    "column_name": name,
                    "change": (
                        _classify_type_change(*types)
                        if name.lower() in incoming_columns
                        else "absent"
                    ),
                    "previous_type": types[0],
                    "inferred_type": types[1],
                    "row_count": summary.n_values + summary.n_nulls,
                    "null_count": summary.n_nulls,
                    "load_id": load_id,
                    "summary": merged._asdict(),
                }
            )
        entries_df = self._spark.createDataFrame(
            pa.Table.from_pylist(entries), _LEDGER_SCHEMA
        )
        self._ledger.append(entries_df.coalesce(1), delivery_no)

    def refresh(self) -> None:
        """Append pending deliveries to the typed table, or rebuild it if the schema has changed."""
        first = self._rows.next_batch_id()
        last = self._ledger.next_batch_id() - 1
        if first > last:
            return
        current_types, target_types = (
            _inferred_types(self._columns_after(delivery_no))
            for delivery_no in (first - 1, last)
        )
        if current_types == target_types:
            self._rows.append(self._typed(target_types, first), last)
        else:
            self._rows.rebuild(self._typed(target_types, 0), last)

    def _columns_after(self, delivery_no: int) -> ColumnSummaries:
        if delivery_no < 0:
            return {}
        entries_df = self._ledger.read().filter(F.col("delivery_no") == delivery_no)
        entries = sorted(
            entries_df.select("column_no", "column_name", "summary").collect()
        )
        return {name: ColumnSummary(*summary) for _, name, summary in entries}

    def _typed(self, types: dict[str, str], first_delivery_no: int) -> DataFrame:
        """Cast the rows from ``first_delivery_no`` onward. Only footers of earlier files are read."""
        entries_df = self._ledger.read().filter(
            F.col("delivery_no") >= first_delivery_no
        )
        load_ids = [
            load_id for (load_id,) in entries_df.select("load_id").distinct().collect()
        ]
        raw_df = _fields_to_columns(
            self._texts.read().filter(F.col("load_id").isin(load_ids)), list(types)
        )
        casts = {
            name: f"CAST({identifier(name)} AS {dtype})"
            for name, dtype in types.items()
        }
        return raw_df.selectExpr(*alias_expressions(**casts))


def _fields_to_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Expand ``fields`` into columns. New columns go last, so older arrays are just shorter."""
    return df.selectExpr(
        *alias_expressions(
            **{name: f"get(fields, {i})" for i, name in enumerate(names)}
        )
    )


def _inferred_types(summaries: ColumnSummaries) -> dict[str, str]:
    return {name: summary.narrowest for name, summary in summaries.items()}


def _classify_type_change(previous_type: str | None, inferred_type: str) -> str:
    if previous_type is None:
        return "added"
    return "kept" if previous_type == inferred_type else "retyped"
