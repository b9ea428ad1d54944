"""Tables stored as plain partitioned directories in Spark's built-in file formats.

Every write can be retried after a crash. Each table supports only one writer at a time.
"""

import re
import secrets
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    every,
    ifnull,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickflow.operators.cleaning import deduplicate
from tickflow.session import pin
from tickflow.sources.catalog import NULL_PARTITION, CatalogEntry
from tickflow.sources.folders import Location

Partitions = Mapping[str, Callable[[], Column]]

_LOOKUPS_PER_THREAD, _MAX_LOOKUP_THREADS = 32, 32
# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return inserted (``added``) and updated rows and deleted (``gone``) keys, comparing the columns of ``old``."""
    values = struct(*[name for name in old.columns if name not in keys])
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    change_flags = isnull("old").alias("added"), isnull("new").alias("gone")
    return joined.filter("old IS DISTINCT FROM new").select(
        *keys, "new.*", *change_flags
    )


def _filter_newer_rows(
    stored: DataFrame, rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return ``rows`` with a new key or a newer version than in ``stored``; ``_displaces`` flags the updates."""
    key = struct(*keys)
    version = struct(*newest_by)
    stored_version = col("_standing")
    joined = rows.join(
        stored.select(key.alias("_key"), version.alias("_standing")),
        key == col("_key"),
        "left",
    )
    newer_rows = joined.filter(stored_version.isNull() | (version > stored_version))
    return newer_rows.select(
        *rows.columns, stored_version.isNotNull().alias("_displaces")
    )


def _partition_path(values: Mapping[str, Column]) -> Column:
    string_values = {
        name: ifnull(value.cast("string"), lit(NULL_PARTITION))
        for name, value in values.items()
    }
    return concat_ws(
        "/", *[concat(lit(f"{name}="), value) for name, value in string_values.items()]
    )


@dataclass(frozen=True)
class Table:
    """A directory of data files with a declared schema.

    ``partitions`` maps each partition column to the expression that computes it. A table with a
    ``name`` can be registered in the catalog. Each write then registers its partitions through the
    ``clients`` session, which defaults to ``spark``. ``sink`` marks the table as a streaming file sink.

    Methods that look up the partitions of ``rows`` evaluate them twice, so materialize costly inputs with ``pin``.
    """

    spark: SparkSession
    path: str
    ddl: str
    partitions: Partitions = field(default_factory=dict)
    format: str = "parquet"
    name: str | None = None
    clients: SparkSession | None = None
    sink: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def entry(self) -> CatalogEntry:
        return CatalogEntry(self.clients or self.spark, self.name, self.location)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def empty(self) -> DataFrame:
        null_columns = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.schema
        ]
        return self.spark.range(0).limit(0).selectExpr(*null_columns)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``where``, which may reference partition columns.

        Return an empty DataFrame if the table has never been written.
        """
        return self._load([self.path] if self.location.exists() else [], where)

    def read_partitions_of(
        self, rows: DataFrame, levels: int | None = None
    ) -> DataFrame:
        """Read the partitions that ``rows`` belong to, optionally matching only the first ``levels`` levels.

        Only those directories are listed, so the cost doesn't grow with the table.
        """
        return self.read_folders(self.folders_of(rows, levels))

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read existing partition ``folders``, given as paths relative to the table root."""
        return self._load(
            [f"{self.path}/{folder}".rstrip("/") for folder in sorted(folders)]
        )

    def folders_of(self, rows: DataFrame, levels: int | None = None) -> list[str]:
        """Return the existing partition paths for ``rows``, optionally truncated to the first ``levels`` levels."""
        return [
            folder
            for folder, exists in self._look_up_folders(rows, levels).items()
            if exists
        ]

    def subfolders(self, parents: Iterable[str]) -> list[str]:
        """List the partition directories directly under ``parents``."""
        children = (
            (parent, name)
            for parent in parents
            for name in (self.location / parent).names()
        )
        return [
            f"{parent}/{name}".lstrip("/") for parent, name in children if "=" in name
        ]

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join ``rows`` with the keys stored in their partitions, deduplicating those keys before the shuffle."""
        return self._not_in(self.folders_of(rows), rows, keys)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``rows`` and read it back.

        A partitioned table changes only after all new files are written, so a failed rebuild leaves it intact.
        """
        self._refuse_foreign_data()
        self.finish_interrupted_merges()
        folders = [""]
        for _ in self.partitions:
            folders = self.subfolders(folders)
        old_files = {folder: self._some_file(folder) for folder in folders if folder}
        self._overwrite(rows)
        self.empty_folders(
            folder
            for folder, file in old_files.items()
            if file and self.location.holds(file)
        )
        return self.read()

    def empty_partitions_of(self, rows: DataFrame) -> None:
        """Truncate the partitions that ``rows`` belong to."""
        self.finish_interrupted_merges()
        self.empty_folders(self.folders_of(rows))

    def empty_folders(self, folders: Iterable[str]) -> None:
        """Truncate the given partition ``folders``, skipping any that don't exist."""
        existing = list(filter(self.location.holds, folders))
        for folder in existing:
            empty_df = self.empty().drop(*self.partitions)
            empty_df.write.format(self.format).mode("overwrite").save(
                f"{self.path}/{folder}"
            )
        if existing and self.is_registered():
            self.entry.add_partitions(existing)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions that ``rows`` belong to."""
        if not self.partitions:
            self._refuse_foreign_data()
        self._overwrite(self.clustered(rows))

    def swap_partitions(self, rows: DataFrame, folders: Iterable[str] = ()) -> None:
        """Overwrite partitions like :meth:`replace_partitions`, for ``rows`` derived from this table.

        Any of ``folders`` that receive no rows are truncated. Swapping a partition is not atomic, so the rows
        are written to a staging directory first, and the next write completes an interrupted swap.
        """
        staged = self._staged(uuid.uuid4().hex)
        staged._write(self.clustered(rows), "error")
        (staged.location / "_READY").touch()
        self._overwrite(staged.read())
        self.empty_folders(
            folder for folder in folders if not staged.location.holds(folder)
        )
        (staged.location / "_READY").remove()
        staged.location.remove()

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files without modifying existing ones."""
        if self.location.holds("_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream, whose readers would not see a batch append."
            )
        # A unique attempt ID makes the committer ignore task output left by a crashed job.
        self._write(
            rows,
            "append",
            {"mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))},
        )

    def append_unseen(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows with new keys, making the load idempotent."""
        folders = self.folders_of(rows)
        self.append(self._not_in(folders, rows, keys))
        # A previous attempt may have failed before registering its partitions in the catalog.
        if folders and self.is_registered():
            self.entry.add_partitions(folders)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        remove: Column | None = None,
    ) -> None:
        """Insert new keys and update existing ones, rewriting only the affected partitions.

        With ``newest_by``, the stored or incoming row with the greatest values in those columns is kept, so
        merge order doesn't matter. Without it, ``rows`` must have unique keys and always replace stored rows,
        and rows matching ``remove`` delete their key. A key must determine its partition.
        """
        self.finish_interrupted_merges()
        affected_folders = self._look_up_folders(rows)
        existing_folders = [
            folder for folder, exists in affected_folders.items() if exists
        ]
        incoming = new_partition_rows = (
            rows if remove is None else rows.filter(~remove)
        ).selectExpr(*self.columns)
        if 0 < len(existing_folders) < len(affected_folders):
            partition_exists = self._folder().isin(existing_folders)
            incoming, new_partition_rows = incoming.filter(
                partition_exists
            ), incoming.filter(~partition_exists)
        if len(existing_folders) < len(affected_folders) or not self.location.exists():
            self.replace_partitions(
                deduplicate(new_partition_rows, keys, newest_by)
                if newest_by
                else new_partition_rows
            )
        if not existing_folders:
            return
        stored = self.read_folders(existing_folders)
        if newest_by:
            self.swap_partitions(
                deduplicate(stored.unionByName(incoming), keys, newest_by)
            )
        else:
            self.swap_partitions(
                stored.join(rows, list(keys), "left_anti").unionByName(incoming),
                existing_folders,
            )

    def absorb(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str],
        max_writes: int = 32,
    ) -> None:
        """Merge ``rows`` like :meth:`upsert`, optimized for insert-heavy workloads such as streams.

        New keys are appended, and rows that are no newer than the stored version are skipped. A partition is
        rewritten only if one of its rows is updated, or to compact the files from ``max_writes`` appends.
        """
        self.finish_interrupted_merges()
        incoming = deduplicate(rows.selectExpr(*self.columns), keys, newest_by)
        folders = self.folders_of(rows)
        if not folders:
            self.replace_partitions(incoming)
            return
        newer_rows = pin(
            _filter_newer_rows(self.read_folders(folders), incoming, keys, newest_by)
        )
        changed = dict(
            newer_rows.groupBy(self._folder()).agg(F.max("_displaces")).collect()
        )
        to_rewrite = [
            folder
            for folder, has_updates in changed.items()
            if has_updates or self._writes(folder) >= max_writes
        ]
        needs_rewrite = self._folder().isin(to_rewrite)
        if len(to_rewrite) < len(changed):
            self.append(self.clustered(newer_rows.filter(~needs_rewrite)))
        if to_rewrite:
            combined = self.read_folders(to_rewrite).unionByName(
                newer_rows.filter(needs_rewrite).drop("_displaces")
            )
            self.swap_partitions(deduplicate(combined, keys, newest_by))
        # A previous attempt may have failed before registering its partitions in the catalog.
        if (unchanged := set(folders) - set(changed)) and self.is_registered():
            self.entry.add_partitions(unchanged)

    def exchange(
        self, old: DataFrame, new: DataFrame, keys: Sequence[str], max_writes: int = 32
    ) -> None:
        """Replace the stored rows ``old`` with ``new``. Every stored row with a key in ``new`` must be in ``old``.

        Unchanged partitions keep their files, and insert-only changes are appended. A partition is rewritten
        only if a row is updated or deleted, or to compact the files from ``max_writes`` appends.
        """
        changes = pin(diff_rows(old.select(self.columns), new, keys))
        self.finish_interrupted_merges()
        changed = changes.groupBy(self._folder()).agg(every("added")).collect()
        to_append = [
            folder
            for folder, insert_only in changed
            if insert_only and 0 < self._writes(folder) < max_writes
        ]
        if to_append:
            can_append = self._folder().isin(to_append)
            self.append(self.clustered(changes.filter(can_append)))
            changes = changes.filter(~can_append)
        self.upsert(changes, keys, remove=col("gone"))

    def finish_interrupted_merges(self) -> None:
        """Complete any interrupted partition swaps. Writes call this automatically."""
        for merge_id in Location(self.spark, f"{self.path}.merges").names():
            staged = self._staged(merge_id)
            if staged.location.holds("_READY") and not staged.location.holds(
                "_APPLIED"
            ):
                self._overwrite(staged.read())
                (staged.location / "_APPLIED").touch()

    def register(self, catch_up: bool = False) -> None:
        """Register the table in the catalog, raising if its name already points to other data.

        A registered table is listed again only if ``catch_up`` is set, to pick up writes made via other catalogs.
        """
        self.entry.check()
        schema = self.with_partition_columns(self.empty()).schema
        if self.sink:
            self.entry.create_view(schema, self.format, self.has_files())
        elif not self.entry.exists():
            self.entry.create_table(schema, list(self.partitions), self.format)
        elif catch_up:
            self.entry.catch_up(bool(self.partitions))

    def is_registered(self) -> bool:
        return bool(self.name) and self.entry.exists()

    def has_files(self) -> bool:
        return not self.read().isEmpty()

    def with_partition_columns(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from ``rows`` and add the partition columns."""
        return rows.selectExpr(*self.columns).withColumns(
            {name: expr() for name, expr in self.partitions.items()}
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster ``rows`` by partition to produce well-sized files, splitting large partitions.

        Rebalancing requires adaptive query execution, which Spark disables in stateful streams. The fallback
        is range partitioning, which needs an extra sampling pass.
        """
        if not self.partitions:
            return rows
        output_df = self.with_partition_columns(rows)
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return output_df.hint("rebalance", *self.partitions)
        return output_df.repartitionByRange(*self.partitions, xxhash64(*self.columns))

    def _refuse_foreign_data(self) -> None:
        """Raise if the directory has unrelated files, so a mistyped root or name collision can't destroy them."""
        allowed_prefixes = (
            "part-",
            "_",
            ".",
            *[f"{name}=" for name in self.partitions],
        )
        if unexpected := [
            name
            for name in self.location.names()
            if not name.startswith(allowed_prefixes)
        ]:
            raise ValueError(
                f"{self.path} holds {unexpected[0]!r}, which is no part of this table."
            )

    def _folder(self, levels: int | None = None) -> Column:
        """Return an expression for a row's relative partition path."""
        return _partition_path(
            {name: expr() for name, expr in list(self.partitions.items())[:levels]}
        )

    def _look_up_folders(
        self, rows: DataFrame, levels: int | None = None
    ) -> dict[str, bool]:
        """Map each partition path of ``rows`` to whether it exists; empty if the table has never been written."""
        if not self.location.exists():
            return {}
        if not self.partitions:
            return {"": True}
        folders = sorted(
            folder
            for (folder,) in rows.select(self._folder(levels)).distinct().collect()
        )
        for folder in folders:
            if not re.fullmatch(r"\w+=[\w.+-]+(/\w+=[\w.+-]+)*", folder, re.ASCII):
                raise ValueError(
                    f"Partition values must be dates, numbers or plain words, not {folder!r}."
                )
        # Bad timestamps can spread rows over many partitions, and each lookup may be an object store request.
        with ThreadPoolExecutor(
            min(len(folders) // _LOOKUPS_PER_THREAD + 1, _MAX_LOOKUP_THREADS)
        ) as pool:
            return dict(zip(folders, pool.map(self.location.holds, folders)))

    def _not_in(
        self, folders: Sequence[str], rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        existing_keys = self.read_folders(folders).select(*keys).distinct()
        return rows.join(existing_keys, list(keys), "left_anti") if folders else rows

    def _writes(self, folder: str) -> int:
        """Count the distinct writes that have files in a partition directory."""
        return len(
            {
                match[1]
                for name in (self.location / folder).names()
                if (match := _WRITE_ID_PATTERN.match(name))
            }
        )

    def _some_file(self, folder: str) -> str | None:
        names = (self.location / folder).names()
        return next(
            (f"{folder}/{name}" for name in names if name.startswith("part-")), None
        )

    def _load(self, paths: Sequence[str], where: Column | None = None) -> DataFrame:
        if not paths:
            return self.empty()
        reader = self.spark.read.format(self.format).schema(self.ddl)
        rows = reader.options(basePath=self.path, pathGlobFilter="part-*").load(
            list(paths)
        )
        if where is not None:
            # A table without files has no partition columns to filter on.
            has_partitions = set(self.partitions) <= set(rows.columns)
            rows = (
                rows if has_partitions else self.with_partition_columns(rows)
            ).filter(where)
        return rows.selectExpr(*self.columns)

    def _write(
        self, rows: DataFrame, mode: str, options: Mapping[str, str] | None = None
    ) -> None:
        """Write ``rows`` and update any catalog entry, using an observation to collect partitions in the same pass."""
        output_df = self.with_partition_columns(rows)
        observation = Observation()
        registered = self.is_registered()
        if registered:
            folder = _partition_path({name: col(name) for name in self.partitions})
            output_df = output_df.observe(
                observation, collect_set(folder).alias("folders")
            )
        output_df.write.save(
            self.path,
            self.format,
            mode,
            list(self.partitions) or None,
            **(options or {}),
        )
        if registered:
            self.entry.add_partitions(observation.get["folders"])

    def _overwrite(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def _staged(self, merge_id: str) -> "Table":
        return replace(self, path=f"{self.path}.merges/{merge_id}", name=None)
