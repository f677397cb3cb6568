"""The warehouse's SQL catalog: one schema per layer, with tables stored under a common root path."""

import atexit
import re
import threading
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlake.functions.sql import literal, quoted
from tickerlake.operators.reshape import union_relations
from tickerlake.session import new_scratch_path
from tickerlake.sources.filesystem import qualify_path, require_path_exists
from tickerlake.sources.stored import CompactionResult, StoredTable

LOAD_COLUMN = "load_batch"


class Warehouse:
    """Publishes relations as ``<schema_prefix><layer>.<name>``.

    Tables are external and their data is written before the catalog is updated, so readers never see a
    partial write and no catalog operation deletes data.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = qualify_path(spark, str(root))
        self.schema_prefix = schema_prefix
        self._created_layers: set[str] = set()
        self._creating = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory, with uniquely named schemas dropped on exit."""
        warehouse = cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

        def drop_scratch_schemas() -> None:
            if spark.sparkContext._jsc is not None:
                for layer in warehouse._created_layers:
                    spark.sql(
                        f"DROP SCHEMA IF EXISTS {warehouse.schema(layer)} CASCADE"
                    )

        # The in-memory catalog is discarded with the session, so it needs no cleanup.
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_scratch_schemas)
        return warehouse

    def schema(self, layer: str) -> str:
        """Return the layer's quoted schema name, creating the schema on first use."""
        schema = quoted(self.schema_prefix + layer)
        with self._creating:
            if layer not in self._created_layers:
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(f'{self.root}/{layer}')}"
                )
                self._created_layers.add(layer)
        return schema

    def relation(self, layer: str, name: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self.schema(layer)}.{quoted(name)}"

    def stored(self, layer: str, name: str, schema: str | None = None) -> StoredTable:
        """Return the :class:`StoredTable` that manages a table's data files."""
        return StoredTable(self.spark, f"{self.root}/{layer}/{name}", schema)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a published relation, falling back to its files if the catalog did not persist across sessions."""
        relation = self.relation(layer, name)
        if self.spark.catalog.tableExists(relation):
            return self.spark.table(relation)
        return self.stored(layer, name).read()

    def attach(self, layer: str, name: str, schema: str, path: str) -> None:
        """Register existing Parquet data in place as an external table. A schema change recreates the table."""
        require_path_exists(self.spark, path)
        relation = self.relation(layer, name)
        location = literal(qualify_path(self.spark, path))
        if (
            self._columns(layer, name).simpleString()
            == StructType.fromDDL(schema).simpleString()
        ):
            self.spark.sql(f"ALTER TABLE {relation} SET LOCATION {location}")
        else:
            self._unregister(relation)
            self.spark.sql(
                f"CREATE TABLE {relation} ({schema}) USING parquet LOCATION {location}"
            )

    def attach_loads(self, layer: str, name: str, schema: str) -> None:
        """Publish an append-only stored table, with one catalog partition per completed load."""
        relation = self.relation(layer, name)
        stored_table = self.stored(layer, name)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {relation} ({schema}, {LOAD_COLUMN} string)
                USING parquet PARTITIONED BY ({LOAD_COLUMN}) LOCATION {literal(stored_table.path)}"""
        )

        def format_partition_spec(load_dir: str) -> str:
            return f"PARTITION ({LOAD_COLUMN} = {literal(load_dir.rpartition('/')[2])})"

        if superseded_dirs := stored_table.superseded():
            self.spark.sql(
                f"ALTER TABLE {relation} DROP IF EXISTS {', '.join(map(format_partition_spec, superseded_dirs))}"
            )
        if partitions := [
            f"{format_partition_spec(load_dir)} LOCATION {literal(load_dir)}"
            for load_dir in stored_table.versions()
        ]:
            self.spark.sql(
                f"ALTER TABLE {relation} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def publish_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written data."""
        stored_table = self.stored(layer, name)
        published_df = stored_table.replace(df)
        self.attach(
            layer, name, published_df.schema.toDDL(), stored_table.versions()[-1]
        )
        return published_df

    def publish_view(
        self, layer: str, name: str, select_list: Sequence[str], source: str
    ) -> DataFrame:
        """Create or replace a view that projects the relation ``source``."""
        relation = self.relation(layer, name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {relation} AS SELECT {', '.join(select_list)} FROM {source}"
        )
        return self.spark.table(relation)

    def exists(self, layer: str, name: str) -> bool:
        """Return whether the relation exists in the catalog or in storage."""
        return (
            self.spark.catalog.tableExists(self.relation(layer, name))
            or self.stored(layer, name).exists()
        )

    def create_like(self, layer: str, name: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df``, unless the table already exists."""
        if not self.exists(layer, name):
            self.publish_table(layer, name, template_df.drop(LOAD_COLUMN).limit(0))

    def insert(self, layer: str, name: str, df: DataFrame) -> None:
        """Atomically append ``df``, matching columns by name. Tables not partitioned by load are fully rewritten."""
        existing_df = self.read(layer, name).drop(LOAD_COLUMN)
        new_df = existing_df.limit(0).unionByName(df).to(existing_df.schema)
        if LOAD_COLUMN in self._columns(layer, name).names:
            self.stored(layer, name).append(new_df)
            self.attach_loads(layer, name, existing_df.schema.toDDL())
        else:
            self.publish_table(layer, name, existing_df.union(new_df))

    def truncate(self, layer: str, name: str) -> None:
        """Remove all rows from a table, preserving its schema."""
        self.stored(layer, name).replace(
            self.read(layer, name).drop(LOAD_COLUMN).limit(0)
        )
        self._follow_files(layer, name)

    def compact(self, layer: str, name: str) -> CompactionResult:
        """Compact a stored table into fewer files without changing its rows."""
        compaction = self.stored(layer, name).compact()
        if compaction.files_after and self._columns(layer, name).names:
            self._follow_files(layer, name)
        return compaction

    def drop(self, layer: str, name: str) -> None:
        """Drop a table if it exists. Its data files are left for a retention policy to delete."""
        self._unregister(self.relation(layer, name))
        self.stored(layer, name).drop()

    def find(
        self, layer_pattern: str, name_pattern: str, exclude: str = ""
    ) -> dict[tuple[str, str], DataFrame]:
        """Find relations whose layer and name match the LIKE patterns, skipping names that match ``exclude``.

        Matching is case-insensitive. Results are keyed by ``(layer, name)``.
        """
        prefix, relations = self.schema_prefix.lower(), {}
        schemas = sorted(
            schema
            for (schema,) in self.spark.sql("SHOW SCHEMAS").collect()
            if schema.startswith(prefix)
        )
        for schema in schemas:
            if _matches_like_pattern(
                layer := schema.removeprefix(prefix), layer_pattern
            ):
                for _, name, is_temporary in sorted(
                    self.spark.sql(f"SHOW TABLES IN {quoted(schema)}").collect()
                ):
                    if (
                        _matches_like_pattern(name, name_pattern)
                        and not _matches_like_pattern(name, exclude)
                        and not is_temporary
                    ):
                        relations[layer, name] = self.spark.table(
                            f"{quoted(schema)}.{quoted(name)}"
                        )
        return relations

    def read_matching(
        self,
        layer_pattern: str,
        name_pattern: str,
        exclude: str = "",
        include: Collection[str] = (),
    ) -> DataFrame:
        """Union the relations from :meth:`find` by column name, adding ``source_schema`` and ``source_table``."""
        relations = {
            f"{layer}.{name}": df
            for (layer, name), df in self.find(
                layer_pattern, name_pattern, exclude
            ).items()
        }
        return union_relations(
            relations, include=include, source_column="_source"
        ).selectExpr(
            "split_part(_source, '.', 1) AS source_schema",
            "split_part(_source, '.', 2) AS source_table",
            "* EXCEPT (_source)",
        )

    def _columns(self, layer: str, name: str) -> StructType:
        """Return the table's schema from the catalog, or an empty schema if it is not registered."""
        relation = self.relation(layer, name)
        return (
            self.spark.table(relation).schema
            if self.spark.catalog.tableExists(relation)
            else StructType()
        )

    def _unregister(self, relation: str) -> None:
        if self.spark.catalog.tableExists(relation):
            if self.spark.catalog.getTable(relation).tableType != "EXTERNAL":
                raise ValueError(
                    f"{relation} is not an external table; dropping it could delete its data"
                )
            self.spark.sql(f"DROP TABLE {relation}")

    def _follow_files(self, layer: str, name: str) -> None:
        """Sync the table's catalog location or partitions after its files have been rewritten."""
        stored_table = self.stored(layer, name)
        if LOAD_COLUMN in self._columns(layer, name).names:
            self.attach_loads(layer, name, stored_table.read().schema.toDDL())
        else:
            self.attach(
                layer,
                name,
                stored_table.read().schema.toDDL(),
                stored_table.versions()[-1],
            )


def _matches_like_pattern(name: str, pattern: str) -> bool:
    regex = re.escape(pattern).replace("%", ".*").replace("_", ".")
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
