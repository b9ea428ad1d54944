"""Catalog registration of lake tables for SQL clients. These operations never modify data files."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickflow.sources.folders import Location

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VIEW_COMMENT_PREFIX = "The rows that a stream has committed to "
_PARTITIONS_PER_STATEMENT = 500


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder: str) -> str:
    levels = (level.split("=") for level in folder.split("/"))
    values = (
        f"{name} = {'NULL' if value == NULL_PARTITION else _sql_literal(value)}"
        for name, value in levels
    )
    return f"PARTITION ({', '.join(values)})"


@dataclass(frozen=True)
class CatalogEntry:
    """A catalog table or view called ``name``, backed by the files in ``location``."""

    spark: SparkSession
    name: str
    location: Location

    def exists(self) -> bool:
        """Return whether the name is registered and points to this location."""
        return self._served_from() == self.location.absolute

    def check(self) -> None:
        """Raise if the name is registered with a different location."""
        if (registered_path := self._served_from()) not in (
            None,
            self.location.absolute,
        ):
            raise ValueError(
                f"The catalog's {self.name} serves {registered_path}, not {self.location.absolute}."
            )

    def release(self) -> None:
        """Drop the entry if it points to another lake. Raise for managed tables and third-party views."""
        if self._served_from() not in (None, self.location.absolute):
            details = self._details()
            if details["type"] != "EXTERNAL" and not details.get(
                "comment", ""
            ).startswith(_VIEW_COMMENT_PREFIX):
                raise ValueError(
                    f"The catalog's {self.name} was not published from a lake."
                )
            self.spark.sql(
                f"DROP {'VIEW' if details['type'] == 'VIEW' else 'TABLE'} {self.name}"
            )

    def create_table(
        self, schema: StructType, partition_columns: Sequence[str], format: str
    ) -> None:
        """Create an external table and register its existing partitions."""
        self._create_database()
        self.location.make_folder()
        partitioned_by = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        table_ddl = f"{self.name} ({schema.toNullable().toDDL()}) USING {format} {partitioned_by}"
        self.spark.sql(
            f"CREATE TABLE {table_ddl} LOCATION {_sql_literal(self.location.absolute)}"
        )
        self.catch_up(bool(partition_columns))

    def create_view(self, schema: StructType, format: str, has_files: bool) -> None:
        """Create or update a view over a streaming file sink.

        A table would cache the sink's file list on its first query, whereas a view rereads the sink's metadata
        log each time. Spark can't query an empty directory by path, so without files the view is defined as empty.
        """
        self._create_database()
        columns = (
            f"CAST({field.name if has_files else 'NULL'} AS {field.dataType.simpleString()})"
            for field in schema
        )
        select_list = ", ".join(
            f"{column} AS {name}" for column, name in zip(columns, schema.names)
        )
        source = (
            f"FROM {format}.`{self.location.absolute.replace('`', '``')}`"
            if has_files
            else "WHERE false"
        )
        comment = _sql_literal(_VIEW_COMMENT_PREFIX + self.location.absolute)
        statement = (
            f"ALTER VIEW {self.name}"
            if self.exists()
            else f"CREATE VIEW {self.name} COMMENT {comment}"
        )
        self.spark.sql(f"{statement} AS SELECT {select_list} {source}")

    def add_partitions(self, folders: Iterable[str]) -> None:
        """Register the given partitions and refresh the table, without listing other directories."""
        partitions = [
            _partition_clause(folder) for folder in sorted(set(folders)) if folder
        ]
        for start in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(partitions[start : start + _PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.name)

    def catch_up(self, partitioned: bool) -> None:
        """Recover partitions and refresh the table to pick up external writes. This lists the whole table."""
        if partitioned:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _create_database(self) -> None:
        # No table is stored under the database location, so dropping the database deletes no data.
        database = self.name.rpartition(".")[0]
        parent_dir = self.location.absolute.rpartition("/")[0]
        if database:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(f'{parent_dir}/_database')}"
            )

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _served_from(self) -> str | None:
        """Return the location registered for this name, or ``None`` if the name is not in the catalog."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        details = self._details()
        if registered_path := details.get("location"):
            return Location(self.spark, unquote(registered_path)).absolute
        return details.get("comment", "").partition(_VIEW_COMMENT_PREFIX)[2] or "a view"
