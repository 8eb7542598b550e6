"""The warehouse: catalog schemas and storage location for the tables of all layers."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapforge.folders import qualify_path
from lapforge.operators.lineage import register_cleanup, new_scratch_dir
from lapforge.sources.sql_text import quote_identifier
from lapforge.sources.tables import Table, TableSpec, UpsertTable

SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class SchemaNames:
    """Resolves schema names: ``prefix`` plus the layer name or its ``renamed`` override, or ``default`` if blank."""

    renamed: Mapping[str, str | None] = field(default_factory=dict)
    default: str = "default"
    prefix: str = ""

    def of(self, layer: str | None) -> str:
        """Return the schema name for a layer."""
        base_name = self.renamed.get(layer, layer) or ""
        return self.prefix + (base_name.strip() or self.default)


@dataclass
class Warehouse:
    """Places each table in the schema named after its layer.

    Attributes:
        location: Folder for the tables and stream checkpoints, on storage that all executors share.
        catalog: Catalog to use instead of the session's current one. Custom partition locations
            require Spark's session catalog; for other catalogs, see :mod:`lapforge.plans.deploy`.
        schemas: Schema name overrides by layer. A layer mapped to ``None`` or a blank name uses the default schema.
        default_schema: Schema for tables that have no layer.
        prefix: Prepended to every schema name, so that several warehouses can share a catalog.
        seeds: Initial rows per table, read in place; for example an archive of earlier raw loads.
    """

    spark: SparkSession
    location: str
    catalog: str | None = None
    schemas: Mapping[str, str | None] = field(default_factory=dict)
    default_schema: str = "default"
    prefix: str = ""
    seeds: Mapping[TableSpec, DataFrame] = field(default_factory=dict)
    _tables: dict[TableSpec, Table] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        catalog = self.catalog or self.spark.catalog.currentCatalog()
        if catalog.lower() != SESSION_CATALOG:
            raise ValueError(
                f"These tables need {SESSION_CATALOG}. For a warehouse in {catalog}, deploy it there."
            )
        self.location = qualify_path(self.spark, self.location)

    def table(self, spec: TableSpec) -> Table:
        """Return the table, which need not exist yet. A spec with an upsert key gives an :class:`UpsertTable`."""
        return self._tables.setdefault(spec, self._open(spec))

    def schema_name(self, layer: str | None) -> str:
        """Return the schema name for a layer."""
        return SchemaNames(self.schemas, self.default_schema, self.prefix).of(layer)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location where a stream persists its offsets and state across restarts."""
        return f"{self.location}/{self.prefix}streams/{stream_name}"

    def _open(self, spec: TableSpec) -> Table:
        name = self.schema_name(spec.layer)
        schema = quote_identifier(self.catalog, name)
        if spec.upsert_key:
            return UpsertTable(self.spark, spec, schema, f"{self.location}/{name}")
        return Table(
            self.spark, spec, schema, f"{self.location}/{name}", self.seeds.get(spec)
        )


def create_sandbox(
    spark: SparkSession, seeds: Mapping[TableSpec, DataFrame] | None = None
) -> Warehouse:
    """Create a warehouse in the shared checkpoint folder, for running jobs without affecting real tables.

    Within a :func:`~lapforge.operators.lineage.scratch_scope`, its schemas and files are removed when the scope exits.
    """
    prefix = f"sandbox_{uuid.uuid4().hex[:12]}_"
    warehouse = Warehouse(
        spark, new_scratch_dir(spark), SESSION_CATALOG, prefix=prefix, seeds=seeds or {}
    )
    register_cleanup(partial(_drop_schemas, spark, prefix))
    return warehouse


def _drop_schemas(spark: SparkSession, prefix: str) -> None:
    for (schema,) in spark.sql(
        f"SHOW SCHEMAS IN {SESSION_CATALOG} LIKE '{prefix}*'"
    ).collect():
        spark.sql(f"DROP SCHEMA {quote_identifier(SESSION_CATALOG, schema)} CASCADE")
