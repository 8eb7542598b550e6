"""Managed tables in any catalog and table format, written only through Spark's own ``CREATE`` and ``INSERT``.

Unlike :mod:`lapforge.sources.tables`, they have no internal metadata columns. Atomicity depends on the format:
writes to transactional formats are atomic, while plain files have only the guarantees of Spark's output committer.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lapforge.schemas import to_struct_type
from lapforge.sources.sql_text import (
    format_column_definitions,
    quote_identifier,
    quote_literal,
)
from lapforge.sources.tables import TableSpec
from lapforge.sources.warehouse import SchemaNames

# One edge-case value for each data type that the tables use, chosen to expose lossy formats.
_EDGE_CASE_LITERALS = {
    "string": r"' a,\"b\n'",
    "int": "-2147483648",
    "bigint": "9007199254740993",
    "double": "double('NaN')",
    "boolean": "false",
    "timestamp": "timestamp_micros(1234567)",
    "array<string>": "array('')",
}
# Disable ORC dictionary encoding: it costs a tree lookup per string, and compression handles repeated values anyway.
_OPTIONS_BY_FORMAT = {"orc": "OPTIONS ('orc.dictionary.key.threshold' = '0')"}


class UnsupportedTargetError(ValueError):
    """Raised when the catalog or table format cannot store the warehouse tables."""


@dataclass(frozen=True)
class ManagedTable:
    """A catalog table identified by its fully qualified name."""

    spark: SparkSession
    spec: TableSpec
    name: str

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._aligned(rows).write.insertInto(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite all rows, matching columns by name."""
        self._aligned(rows).write.insertInto(self.name, overwrite=True)

    def storage(self) -> tuple[str, bool]:
        """Return the lowercase format name and whether the table is managed, as reported by the catalog."""
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        return details.get("Provider", "").lower(), details.get("Type") == "MANAGED"

    def _aligned(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.read().columns)


@dataclass(frozen=True)
class ManagedWarehouse:
    """A warehouse of managed tables, each stored in its layer's schema.

    Attributes:
        catalog: Catalog to use. Defaults to the session's current catalog.
        table_format: Table format, such as ``orc`` or ``iceberg``. If unset, the catalog's default applies.
        names: Schema names for the layers.
        location: Base directory for newly created schemas. If unset, the catalog's default applies.
    """

    spark: SparkSession
    catalog: str | None = None
    table_format: str | None = None
    names: SchemaNames = SchemaNames()
    location: str | None = None

    def table(self, spec: TableSpec) -> ManagedTable:
        """Return a handle to the table, which may not exist until :meth:`prepare` has run."""
        return ManagedTable(
            self.spark,
            spec,
            quote_identifier(self.catalog, self.names.of(spec.layer), spec.name),
        )

    def prepare(self, specs: Sequence[TableSpec]) -> None:
        """Validate existing tables and create missing ones as empty tables, or raise :class:`UnsupportedTargetError`."""
        try:
            missing_specs = [
                spec
                for spec in specs
                if not self.spark.catalog.tableExists(self.table(spec).name)
            ]
            for spec in specs:
                if spec not in missing_specs:
                    self._require_as_declared(self.table(spec))
            if missing_specs:
                self._try_out_format(missing_specs[0].layer)
            for spec in missing_specs:
                self._create(spec)
        except (PySparkException, Py4JJavaError) as error:
            raise self._unusable(str(error).splitlines()[0]) from error

    def _try_out_format(self, layer: str | None) -> None:
        """Use a temporary probe table to verify that the format round-trips every data type and edge-case value."""
        column_types = {
            f"value_{index}": data_type
            for index, data_type in enumerate(_EDGE_CASE_LITERALS)
        }
        probe_table = self._create(
            TableSpec(
                layer,
                f"format_trial_{uuid.uuid4().hex}",
                "Tries out the format.",
                column_types,
            )
        )
        try:
            values_sql = f"({', '.join(_EDGE_CASE_LITERALS.values())}), (''{', NULL' * (len(column_types) - 1)})"
            expected_rows = (
                self.spark.sql(f"VALUES {values_sql}").toDF(*column_types).coalesce(1)
            )
            probe_table.append(expected_rows)
            self._require_as_declared(probe_table)
            if sorted(map(str, probe_table.read().collect())) != sorted(
                map(str, expected_rows.collect())
            ):
                raise self._unusable(
                    "it doesn't give back the values that it was given"
                )
        finally:
            self.spark.sql(f"DROP TABLE {probe_table.name}")

    def _create(self, spec: TableSpec) -> ManagedTable:
        schema = self.names.of(spec.layer)
        table = self.table(spec)
        location_clause = (
            f"LOCATION {quote_literal(f'{self.location}/{schema}')}"
            if self.location
            else ""
        )
        using_clause = (
            f"USING {quote_identifier(self.table_format)}" if self.table_format else ""
        )
        options_clause = _OPTIONS_BY_FORMAT.get((self.table_format or "").lower(), "")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.catalog, schema)} {location_clause}"
        )
        columns = format_column_definitions(spec.layout)
        comment = quote_literal(spec.description)
        self.spark.sql(
            f"CREATE TABLE {table.name} ({columns}) {using_clause} {options_clause} COMMENT {comment}"
        )
        return table

    def _require_as_declared(self, table: ManagedTable) -> None:
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in to_struct_type(table.spec.layout)
        }
        actual_format, _ = table.storage()
        if dict(table.read().dtypes) != expected_types:
            raise self._unusable(
                f"{table.name} has other columns or types than it should"
            )
        if self.table_format and actual_format != self.table_format.lower():
            raise self._unusable(f"{table.name} is in the format {actual_format}")

    def _unusable(self, reason: str) -> UnsupportedTargetError:
        catalog = self.catalog or "of the session"
        table_format = self.table_format or "of the catalog"
        return UnsupportedTargetError(
            f"The catalog {catalog} can't be used with the format {table_format}: {reason}"
        )
