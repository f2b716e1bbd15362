"""Merge-on-read catalog tables with a primary key, backed by plain Parquet.

Parquet tables do not support ``MERGE``, and the cost of a full rewrite on every load grows with
table size. A keyed table therefore uses two ordinary catalog objects: the Parquet table
``<name>_writes``, with one partition per upsert, and the view ``<name>``, with each key's current
row. Upsert cost scales with batch size, and partitions are compacted once they are large enough to
justify the rewrite. Between compactions, a read scans the latest snapshot and shuffles only the
rows that match a Bloom filter of the changed keys.

A partition is added to the view only after it is fully written, so a failed upsert has no effect.
Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import StructType

from larder.functions.sql_text import quoted, string_literal
from larder.operators.columns import conform_to_schema
from larder.operators.lookup import bloom_join_sql
from larder.operators.ranking import latest_per_key
from larder.sources.storage import Location, create_overwrite_writer

# Compact once there are COMPACTION_THRESHOLD change partitions totaling at least half the snapshot
# size, or once there are so many that listing them would slow every upsert.
COMPACTION_THRESHOLD = 8
MAX_UNCOMPACTED_WRITES = 256

_LAYOUT_FILE = "_layout.json"
_SNAPSHOT, _CHANGES = "snapshot", "changes"
# A snapshot of unversioned rows, which any later write supersedes.
_SEED = f"seed-{_SNAPSHOT}"


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key and version columns of a keyed table.

    For each ``key``, the row with the highest ``version`` is kept, with nulls sorting lowest.
    If versions are equal or there are no version columns, the later upsert takes precedence.
    """

    schema: StructType
    key: str = "id"
    version: tuple[str, ...] = ()

    def to_json(self) -> dict:
        columns = [[field.name, field.dataType.simpleString()] for field in self.schema]
        return {"columns": columns, "key": self.key, "version": list(self.version)}

    @classmethod
    def stored_at(cls, location: Location) -> "TableLayout | None":
        """Load the table layout saved at ``location``, or return None if there is none."""
        if (metadata := (location / _LAYOUT_FILE).find_json()) is None:
            return None
        ddl = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in metadata["columns"]
        )
        return cls(StructType.fromDDL(ddl), metadata["key"], tuple(metadata["version"]))


def normalize_catalog_name(name: str) -> str:
    """Validate a namespace or table name and return it in lowercase."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name.lower()


class KeyedTable:
    """A table with one row per key. The constructor registers it without modifying stored rows.

    The data at ``location`` is the source of truth: a session with an empty catalog recovers the
    table by registering it. The namespace must exist; ``Workspace.ensure_table`` guarantees this.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        layout: TableLayout,
        location: str,
    ):
        self.spark = spark
        self.layout = layout
        self.name = (
            f"{normalize_catalog_name(namespace)}.{normalize_catalog_name(name)}"
        )
        self._location = Location(spark, location)
        self._declare()
        self._publish(self._live_folders())

    def read(self) -> DataFrame:
        """Return the current rows. Later upserts do not affect the returned DataFrame."""
        return self.spark.sql(self._current_rows(self._readable_folders()))

    def read_for_join(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, plus Bloom filter false positives.

        Only rows that pass the filter are shuffled.
        """
        writes_sql = self._writes(self._readable_folders())
        candidates_sql = bloom_join_sql(
            self.spark, writes_sql, "SEMI", "TABLE {wanted}", self.layout.key
        )
        return keys_df.sparkSession.sql(
            self._newest(candidates_sql), wanted=keys_df.select(self.layout.key)
        )

    def is_merged(self) -> bool:
        """Return whether the table is fully compacted, so that reads need no shuffle."""
        return len(self._live_folders()) <= 1

    def next_write_no(self) -> int:
        """Return the zero-based sequence number of the next upsert."""
        return _next_write_no(self._live_folders())

    def upsert(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Replace rows with existing keys and insert the rest. A null key raises an error.

        Input rows with the same key and version are deduplicated, keeping the highest ``order_by``.
        """
        required_cols = dict.fromkeys([*self.layout.schema.names, *order_by])
        order_cols = list(dict.fromkeys([*self.layout.version, *order_by]))
        self.upsert_distinct(
            latest_per_key(df.select(*required_cols), [self.layout.key], order_cols)
        )

    def upsert_distinct(
        self, df: DataFrame, remove_where: Column | None = None
    ) -> None:
        """Upsert rows whose keys are known to be unique, skipping the deduplication shuffle.

        Keys of the rows matching ``remove_where`` are deleted from the table.
        """
        live_folders = self._live_folders()
        if not live_folders and remove_where is not None:
            df = df.filter(~remove_where.eqNullSafe(True))
            remove_where = None
        write_type = _CHANGES if live_folders else _SNAPSHOT
        live_folders.append(
            self._write(df, remove_where, _next_write_no(live_folders), write_type)
        )
        self._publish(live_folders)
        if self._is_worth_merging(live_folders):
            self.merge_writes()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, whose keys must be unique."""
        # A void column can only contain nulls.
        version_types = {
            dtype for name, dtype in df.dtypes if name in self.layout.version
        }
        write_type = _SEED if version_types == {"void"} else _SNAPSHOT
        self._publish([self._write(df, None, self.next_write_no(), write_type)])

    def merge_writes(self) -> None:
        """Compact the current rows into a single snapshot."""
        if not self.is_merged():
            self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """List directories older than the latest snapshot, safe to expire once readers finish."""
        live_folders = self._live_folders()
        superseded = [
            folder
            for folder in self._folders()
            if live_folders and folder < live_folders[0]
        ]
        return [f"{self._location.path}/{folder}" for folder in superseded]

    def _declare(self) -> None:
        """Create the layout file and table if missing, and raise on a conflicting definition."""
        layout = self.layout.to_json()
        layout_file = self._location / _LAYOUT_FILE
        stored_layout = layout_file.find_json()
        if stored_layout is None:
            layout_file.write_json(layout)
        elif stored_layout != layout:
            raise ValueError(
                f"{self._location.path} holds a table of another layout: {stored_layout}"
            )

        declaration = json.dumps({**layout, "location": self._location.path})
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}_writes"
            f" ({self.layout.schema.toNullable().toDDL()}, _removed BOOLEAN, _write_no INT)"
            " USING parquet PARTITIONED BY (_write_no)"
            f" LOCATION {string_literal(self._location.path)}"
            f" TBLPROPERTIES ('declaration' = {string_literal(declaration)})"
        )
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name}_writes ('declaration')"
        ).collect()
        if properties[0].value != declaration:
            raise ValueError(
                f"{self.name} is already declared as {properties[0].value}"
            )

    def _folders(self) -> list[str]:
        return self._location.names("[0-9]*")

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot and the committed changes after it, oldest first."""
        live_folders = []
        for folder in reversed(self._folders()):
            if (self._location / folder).is_complete():
                live_folders.insert(0, folder)
                if folder.endswith(_SNAPSHOT):
                    break
        return live_folders

    def _readable_folders(self) -> list[str]:
        """List the live directories, first syncing the catalog with writes from other sessions."""
        live_folders = self._live_folders()
        if live_folders != self._published:
            self._publish(live_folders)
        return live_folders

    def _is_worth_merging(self, live_folders: Sequence[str]) -> bool:
        n_changes = len(live_folders) - 1
        if n_changes < COMPACTION_THRESHOLD:
            return False
        snapshot_size, *change_sizes = (
            (self._location / folder).size() for folder in live_folders
        )
        return (
            n_changes >= MAX_UNCOMPACTED_WRITES
            or 2 * sum(change_sizes) >= snapshot_size
        )

    def _write(
        self, df: DataFrame, remove_where: Column | None, write_no: int, write_type: str
    ) -> str:
        key = self.layout.key
        is_removed = (
            lit(False) if remove_where is None else remove_where.eqNullSafe(True)
        )
        non_null_key = coalesce(
            key, raise_error(lit(f"null {key} written to {self.name}"))
        )
        validated_df = df.withColumns({key: non_null_key, "_removed": is_removed})
        output_df = conform_to_schema(
            validated_df, StructType([*self.layout.schema]).add("_removed", "boolean")
        )
        folder = f"{write_no:09d}-{write_type}"
        create_overwrite_writer(output_df, self._location / folder).save(
            format="parquet"
        )
        return folder

    def _publish(self, live_folders: Sequence[str]) -> None:
        """Register the given directories as partitions and atomically repoint the view at them."""
        if live_folders:
            partitions = " ".join(
                f"PARTITION (_write_no = {_parse_write_no(folder)})"
                f" LOCATION {string_literal(f'{self._location.path}/{folder}')}"
                for folder in live_folders
            )
            self.spark.sql(
                f"ALTER TABLE {self.name}_writes ADD IF NOT EXISTS {partitions}"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS {self._current_rows(live_folders)}"
        )
        self._published = list(live_folders)

    def _current_rows(self, live_folders: Sequence[str]) -> str:
        """Build SQL that selects the current row for each key from the given directories."""
        columns = ", ".join(map(quoted, self.layout.schema.names))
        if len(live_folders) <= 1:
            return f"SELECT {columns} FROM ({self._writes(live_folders)})"
        snapshot_sql = self._writes(live_folders[:1])
        changes_sql = self._writes(live_folders[1:])
        unchanged_sql = bloom_join_sql(
            self.spark, snapshot_sql, "ANTI", changes_sql, self.layout.key
        )
        candidates_sql = bloom_join_sql(
            self.spark, snapshot_sql, "SEMI", changes_sql, self.layout.key
        )
        if len(live_folders) == 2 and live_folders[0].endswith(_SEED):
            # These changes always supersede the seed rows, so only their keys need to be shuffled.
            tombstones_sql = self._as_removals(changes_sql)
            retained_sql = self._newest(
                f"{candidates_sql} UNION ALL {tombstones_sql}", by_version=False
            )
            resolved_sql = f"{retained_sql} UNION ALL SELECT {columns} FROM ({changes_sql}) WHERE NOT _removed"
        else:
            resolved_sql = self._newest(f"{changes_sql} UNION ALL {candidates_sql}")
        return f"SELECT {columns} FROM ({unchanged_sql}) UNION ALL {resolved_sql}"

    def _as_removals(self, writes_sql: str) -> str:
        """Build SQL that produces a tombstone for each key in ``writes_sql``."""
        names = self.layout.schema.names
        key = self.layout.key
        tombstone_cols = ", ".join(
            quoted(name) if name == key else "NULL" for name in names
        )
        return (
            f"SELECT {tombstone_cols}, true AS _removed, _write_no FROM ({writes_sql})"
        )

    def _writes(self, folders: Sequence[str]) -> str:
        first, last = (
            (_parse_write_no(folders[0]), _parse_write_no(folders[-1]))
            if folders
            else (0, -1)
        )
        return f"SELECT * FROM {self.name}_writes WHERE _write_no BETWEEN {first} AND {last}"

    def _newest(self, source_sql: str, by_version: bool = True) -> str:
        # Keys are unique within a write, so the rows per key are bounded by the number of writes.
        version_cols = self.layout.version if by_version else ()
        order_sql = ", ".join(f"{quoted(c)} DESC" for c in (*version_cols, "_write_no"))
        row_number_sql = f"row_number() OVER (PARTITION BY {quoted(self.layout.key)} ORDER BY {order_sql})"
        columns = ", ".join(map(quoted, self.layout.schema.names))
        ranked_sql = f"SELECT *, {row_number_sql} AS _age FROM ({source_sql})"
        return f"SELECT {columns} FROM ({ranked_sql}) WHERE _age = 1 AND NOT _removed"


def _parse_write_no(folder: str) -> int:
    return int(folder.partition("-")[0])


def _next_write_no(live_folders: Sequence[str]) -> int:
    return _parse_write_no(live_folders[-1]) + 1 if live_folders else 0
