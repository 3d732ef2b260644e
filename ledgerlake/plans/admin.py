"""Changes that an operator makes by hand to the warehouse's layer tables.

An operator may create a scratch table or drop one, add, rename or drop columns, insert rows and fix some:

    tables = LayerTables(warehouse)
    tables.update_where("control.layer_cursor", {"is_active": F.lit(0)}, F.col("layer_name") == "raw_data")
    tables.append_rows("gold.paused", tables.read("control.layer_cursor").where("is_active = 0").select("layer_name"))

Tables are named ``<layer>.<table>`` with the layer ``bronze``, ``silver``, ``gold``, ``log`` or ``control``
(``control.layer_cursor`` is the cursor). Plain Parquet changes nothing in place, so each change is a DataFrame
whose rows are written the way the layer is kept:

* tables replaced whole (silver, gold, control, and tables created here) get a new version, so readers see the
  old rows or the new ones; a drop writes an empty version and deletes nothing;
* append-only tables (bronze, and the ledger and audit log under ``log``) take appended rows only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import AUDIT_SCHEMA, LEDGER_SCHEMA, TABLE_NAMES, bronze_schema
from ..sources import tables
from .warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold", "log", "control")


class ChangeRefused(ValueError):
    """The change may not be made, or does not fit the table."""


@dataclass(frozen=True)
class _Place:
    name: str
    path: str
    append_schema: T.StructType | None = None  # declared schema of an append-only table
    partition_by: tuple[str, ...] = ()


class LayerTables:
    """The layer tables of a warehouse, to read and to change by hand."""

    def __init__(self, wh: Warehouse) -> None:
        self.wh, self.spark = wh, wh.spark

    def _place(self, name: str, change: bool = False) -> _Place:
        layer, _, table = name.lower().partition(".")
        if layer not in LAYERS or not table.isidentifier():
            raise ChangeRefused(f"name the table as layer.table, with a layer of {', '.join(LAYERS)}; not {name}")
        append_only = {
            **{f"bronze.{t}": _Place(name, self.wh.bronze_path(t), bronze_schema(t), ("_load_date", "file_name")) for t in TABLE_NAMES},
            "log.file_process_status": _Place(name, self.wh.ledger_path, LEDGER_SCHEMA),
            "log.logging_table": _Place(name, self.wh.audit_path, AUDIT_SCHEMA),
        }
        place = append_only.get(f"{layer}.{table}")
        if place and change:
            raise ChangeRefused(f"{name} is append-only; append a correcting row instead")
        path = self.wh.cursor_path if (layer, table) == ("control", "layer_cursor") else f"{self.wh.root}/{layer}/{table}"
        return place or _Place(name, path)

    def _rows(self, place: _Place) -> DataFrame:
        if place.append_schema is not None:
            return tables.read_or_empty(self.spark, place.path, place.append_schema)
        current = tables.read_current(self.spark, place.path)
        if current is None:
            raise ChangeRefused(f"{place.name} does not exist")
        return current

    def _replace(self, place: _Place, rows: DataFrame) -> DataFrame:
        tables.write_version(rows, place.path)
        return self._rows(place)

    def read(self, name: str) -> DataFrame:
        """The table's current rows."""
        return self._rows(self._place(name))

    def create(self, name: str, schema: T.StructType | str) -> DataFrame:
        """An empty table; refused where one of that name is present."""
        place = self._place(name, change=True)
        if tables.is_present(self.spark, place.path):
            raise ChangeRefused(f"{name} exists")
        return self._replace(place, self.spark.createDataFrame([], schema))

    def drop(self, name: str) -> None:
        """Makes the table absent; its earlier versions stay on disk."""
        place = self._place(name, change=True)
        self._rows(place)
        tables.write_drop(self.spark, place.path)

    def add_columns(self, name: str, schema: T.StructType | str) -> DataFrame:
        """Adds columns, null in all present rows; those that exist are kept as they are."""
        place = self._place(name, change=True)
        rows = self._rows(place)
        known = {c.lower() for c in rows.columns}
        added = self.spark.createDataFrame([], schema).schema
        return self._replace(place, rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in added if f.name.lower() not in known}))

    def rename_column(self, name: str, old: str, new: str) -> DataFrame:
        place = self._place(name, change=True)
        rows = self._rows(place)
        self._check_columns(rows, [old])
        if old.lower() != new.lower() and new.lower() in {c.lower() for c in rows.columns}:
            raise ChangeRefused(f"{name} has a column {new}")
        return self._replace(place, rows.withColumnRenamed(old, new))

    def drop_columns(self, name: str, *columns: str) -> DataFrame:
        place = self._place(name, change=True)
        rows = self._rows(place)
        self._check_columns(rows, columns)
        return self._replace(place, rows.drop(*columns))

    def append_rows(self, name: str, rows: DataFrame) -> DataFrame:
        """Adds ``rows``, matched by column name and cast to the table's types; columns they lack are null."""
        place = self._place(name)
        current = self._rows(place)
        self._check_columns(current, rows.columns)
        given = {c.lower() for c in rows.columns}
        fitted = rows.select(*[(F.col(f"`{f.name}`") if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in current.schema])
        if place.append_schema is None:
            return self._replace(place, current.unionByName(fitted))
        tables.append(fitted, place.path, place.partition_by)
        return self._rows(place)

    def update_where(self, name: str, values: Mapping[str, Column], condition: Column) -> DataFrame:
        """Sets columns in the rows that meet ``condition``; where it is null, a row stays as it is.

        All values are taken from the row as it was before.
        """
        place = self._place(name, change=True)
        rows = self._rows(place)
        self._check_columns(rows, values)
        new = {c.lower(): v for c, v in values.items()}
        changed = [F.when(condition, new[f.name.lower()].cast(f.dataType)).otherwise(F.col(f"`{f.name}`")).alias(f.name) if f.name.lower() in new else F.col(f"`{f.name}`") for f in rows.schema]
        return self._replace(place, rows.select(*changed))

    @staticmethod
    def _check_columns(table: DataFrame, asked: Iterable[str]) -> None:
        unknown = {c.lower() for c in asked} - {c.lower() for c in table.columns}
        if unknown:
            raise ChangeRefused(f"no columns {sorted(unknown)}")


def run_pause_raw_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pauses the raw-data layer in a new warehouse seeded with the landing folder's cursor, ledger and audit
    log, and returns the changed cursor."""
    from ..sources.drops import Landing
    from .jobs import new_warehouse

    changes = LayerTables(new_warehouse(spark, Landing(spark, base_dir)))
    return changes.update_where("control.layer_cursor", {"is_active": F.lit(0)}, F.col("layer_name") == "raw_data")
