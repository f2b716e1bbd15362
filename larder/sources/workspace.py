"""Name-based access to the directories and tables shared by the jobs of a pipeline."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.functions.sql_text import string_literal
from larder.runtime import cut_lineage, make_scratch_path
from larder.sources.delimited import scan_csv
from larder.sources.keyed_table import KeyedTable, TableLayout, normalize_catalog_name
from larder.sources.storage import Location, create_overwrite_writer


@dataclass(frozen=True)
class Workspace:
    """A ``root`` directory on shared storage and a ``namespace`` in the catalog."""

    spark: SparkSession
    root: str
    namespace: str = "products"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Return an empty workspace in the cluster's shared scratch space, for a one-off run."""
        return cls(
            spark, make_scratch_path(spark, "workspace"), f"scratch_{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Resolve ``name`` against the root. Absolute paths and URIs are returned unchanged."""
        is_absolute = name.startswith("/") or ":/" in name
        return name if is_absolute else f"{self.root.rstrip('/')}/{name}"

    def location(self, name: str) -> Location:
        return Location(self.spark, self.path(name))

    def require_apart(self, source: str | DataFrame, output: str) -> None:
        """Raise if overwriting the directory ``output`` would delete the job's own input files."""
        output_prefix = f"{self.location(output).path}/"
        if isinstance(source, str) and f"{self.location(source).path}/".startswith(
            output_prefix
        ):
            raise ValueError(f"the output {output} would replace the input {source}")

    def ensure_table(self, name: str, layout: TableLayout) -> KeyedTable:
        """Return the keyed table, creating it and the namespace if they do not exist."""
        self._ensure_namespace()
        return KeyedTable(
            self.spark, self.namespace, name, layout, self._table_path(name)
        )

    def attach_table(self, name: str, source: str = "parquet", **options) -> None:
        """Register an external table in the catalog without copying its data.

        ``source`` is any Spark format or connector; ``options`` are passed to ``createTable``.
        """
        self._ensure_namespace()
        self.spark.catalog.createTable(self._qualified(name), source=source, **options)

    def scan_table(self, name: str, many_passes: bool = False) -> DataFrame:
        """Read an existing keyed or external table.

        With ``many_passes``, unmerged upserts are resolved once and materialized in scratch space
        instead of being resolved on every pass.
        """
        layout = TableLayout.stored_at(Location(self.spark, self._table_path(name)))
        if layout is None:
            return self.spark.table(self._qualified(name))
        table = self.ensure_table(name, layout)
        return (
            cut_lineage(table.read())
            if many_passes and not table.is_merged()
            else table.read()
        )

    def require_finished(self, name: str) -> None:
        """Raise unless ``name`` is a file, a glob, a plain directory or completed Spark output."""
        source = self.location(name)
        if re.search(r"[*?[{]", name) or source.is_file() or source.is_complete():
            return
        if not source.names("[!_.]*") or source.names("{part-*,_temporary}"):
            raise FileNotFoundError(f"{self.path(name)} is absent or unfinished")

    def scan_stage(
        self, name: str, schema: StructType | None = None, index: str | None = None
    ) -> DataFrame:
        """Read a CSV file or an upstream stage's output directory, which must be complete."""
        self.require_finished(name)
        return scan_csv(self.spark, self.path(name), schema, index=index)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite the Parquet directory ``name`` with ``df`` and read it back."""
        create_overwrite_writer(df, self.location(name)).save(format="parquet")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def set_aside(self, df: DataFrame, name: str) -> DataFrame:
        """Write rejected rows to the quarantine directory for review and read them back."""
        parts = (part for part in re.split("[/:]", name) if part.strip("."))
        return self.store(df, "/".join(["quarantine", *parts]))

    def _ensure_namespace(self) -> None:
        name = normalize_catalog_name(self.namespace)
        path_literal = string_literal(self.location(f"tables/{name}").path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {path_literal}")

    def _qualified(self, name: str) -> str:
        return (
            f"{normalize_catalog_name(self.namespace)}.{normalize_catalog_name(name)}"
        )

    def _table_path(self, name: str) -> str:
        return self.path(
            f"tables/{normalize_catalog_name(self.namespace)}/{normalize_catalog_name(name)}"
        )
