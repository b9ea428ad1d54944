"""Tests for table writes and recovery from a crash mid-write."""

import re
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, trunc, year
from pyspark.sql.catalog import Catalog

from tests.support import assert_rows, create_df, read_part_files, write_files
from tickflow import session
from tickflow.session import with_settings
from tickflow.sources.tables import Table

SCHEMA = "key string, day date, version int"
MAY, JUNE = "2024-05-01", "2024-06-01"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), SCHEMA, {"month": lambda: trunc("day", "month")}
    )


def upsert_rows(table, *rows):
    table.upsert(create_df(table.spark, SCHEMA, rows), ["key"], newest_by=["version"])


def absorb(table, *rows, **options):
    table.absorb(create_df(table.spark, SCHEMA, rows), ["key"], ["version"], **options)


def list_partition_files(table, month):
    return set(read_part_files(f"{table.path}/month={month}"))


def test_unwritten_table_is_empty(table):
    assert_rows(table.read(), [])
    upsert_rows(table)
    assert_rows(table.read(col("month") > MAY), [])


def test_upsert_keeps_latest_row_and_skips_unaffected_partitions(table):
    upsert_rows(
        table, ("a", MAY, 2), ("a", MAY, 1), ("b", JUNE, 1), ("undated", None, 1)
    )
    june_files = read_part_files(f"{table.path}/month={JUNE}")
    upsert_rows(table, ("a", MAY, 1), ("c", MAY, 1), ("undated", None, 2))
    assert_rows(
        table.read(),
        [("a", MAY, 2), ("b", JUNE, 1), ("c", MAY, 1), ("undated", None, 2)],
    )
    assert june_files and read_part_files(f"{table.path}/month={JUNE}") == june_files
    assert not read_part_files(f"{table.path}.merges")


def test_absorb_rewrites_only_partitions_with_updated_rows(table):
    july = "2024-07-01"
    absorb(
        table,
        ("a", MAY, 1),
        ("b", JUNE, None),
        ("c", JUNE, 1),
        ("d", july, 2),
        (None, None, 1),
    )
    before = {month: list_partition_files(table, month) for month in (MAY, JUNE, july)}
    batch = [
        ("late", MAY, 1),
        ("late", MAY, 2),
        ("a", MAY, 1),
        ("b", JUNE, 1),
        ("d", july, None),
        (None, None, 2),
    ]
    absorb(table, *batch)
    assert_rows(
        table.read(),
        [
            ("a", MAY, 1),
            ("late", MAY, 2),
            ("b", JUNE, 1),
            ("c", JUNE, 1),
            ("d", july, 2),
            (None, None, 2),
        ],
    )
    assert before[MAY] < list_partition_files(table, MAY) and before[
        july
    ] == list_partition_files(table, july)
    assert not before[JUNE] & list_partition_files(table, JUNE)
    merged_files = read_part_files(table.path)
    absorb(table, *batch)
    absorb(table)
    assert read_part_files(table.path) == merged_files


@pytest.mark.parametrize("partitioned", [True, False])
def test_appended_files_are_compacted(table, partitioned):
    table = table if partitioned else replace(table, partitions={})
    file_counts = []
    for key in "abcd":
        absorb(table, (key, MAY, 1), max_writes=2)
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 1, 2]
    assert_rows(table.read(), [(key, MAY, 1) for key in "abcd"])


def test_absorb_retry_completes_partial_append(spark, table):
    catalog_table = replace(table, name="served.arrivals")
    absorb(catalog_table, ("a", MAY, 1))
    catalog_table.register()
    # Simulate a first attempt that committed one of its two files without updating the catalog.
    table.append(create_df(spark, SCHEMA, [("b", JUNE, 1)]))
    absorb(catalog_table, ("b", JUNE, 1), ("c", MAY, 1))
    assert_rows(spark.table("served.arrivals"), [("a",), ("b",), ("c",)], "key")


def test_upsert_without_ordering_prefers_incoming_rows(spark, table):
    upsert_rows(table, ("a", MAY, 2), ("b", MAY, 2))
    table.upsert(create_df(spark, SCHEMA, [("a", MAY, 1)]), ["key"])
    assert_rows(table.read(), [("a", MAY, 1), ("b", MAY, 2)])


def test_upsert_recovers_from_crash_during_partition_overwrite(table, monkeypatch):
    def drop_partition_and_fail(self, rows):
        shutil.rmtree(f"{self.path}/month={MAY}")
        raise RuntimeError("lost")

    upsert_rows(table, ("a", MAY, 1), ("b", MAY, 1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(Table, "_overwrite", drop_partition_and_fail)
        upsert_rows(table, ("a", MAY, 2))
    upsert_rows(table, ("b", MAY, 3))
    upsert_rows(table, ("c", JUNE, 1))
    assert_rows(table.read(), [("a", MAY, 2), ("b", MAY, 3), ("c", JUNE, 1)])


def test_append_ignores_uncommitted_files_from_failed_write(spark, table):
    table.append(create_df(spark, SCHEMA, [("a", MAY, 1)]))
    [committed_file] = read_part_files(table.path)
    uncommitted_file = Path(
        table.path,
        "_temporary/0/task_202401010000_0001_m_000000",
        committed_file.parent.name,
        "part-left.parquet",
    )
    uncommitted_file.parent.mkdir(parents=True)
    shutil.copy(committed_file, uncommitted_file)
    table.append_unseen(
        create_df(spark, SCHEMA, [("a", MAY, 9), ("b", MAY, 1)]), ["key"]
    )
    assert_rows(table.read(), [("a", MAY, 1), ("b", MAY, 1)])


def test_catalog_table_supports_sql_and_full_overwrite(spark, tmp_path):
    def make_table():
        return Table(
            spark,
            str(tmp_path / "days"),
            SCHEMA,
            {"year": lambda: year("day")},
            name="served.days",
        )

    make_table().replace(create_df(spark, SCHEMA, [("old", "2020-01-01", 1)]))
    make_table().register()
    make_table().replace(create_df(spark, SCHEMA, [("a", MAY, 1)]))
    upsert_rows(make_table(), ("b", "2025-01-01", 1))
    assert_rows(spark.sql("SELECT key FROM served.days"), [("a",), ("b",)])
    spark.sql("DROP TABLE served.days")
    make_table().register()
    assert_rows(spark.sql("SELECT key FROM served.days WHERE year = 2025"), [("b",)])


def test_writes_register_only_their_own_partitions(spark, table, monkeypatch):
    catalog_table = replace(table, name="served.months")
    catalog_table.register()
    monkeypatch.setattr(Catalog, "recoverPartitions", None)
    table.append(create_df(spark, SCHEMA, [("unannounced", "2020-01-01", 1)]))
    catalog_table.append(catalog_table.empty())
    catalog_table.append(
        create_df(spark, SCHEMA, [("a", MAY, 1), ("undated", None, 1)])
    )
    catalog_table.replace_partitions(create_df(spark, SCHEMA, [("b", JUNE, 1)]))
    upsert_rows(catalog_table, ("a", MAY, 2), ("c", "2024-07-01", 1))
    assert_rows(
        spark.table("served.months"),
        [("a", 2), ("undated", 1), ("b", 1), ("c", 1)],
        "key version",
    )
    monkeypatch.undo()
    catalog_table.register(catch_up=True)
    assert spark.table("served.months").count() == 5


def test_exchange_deletes_keys_and_skips_unchanged_partitions(spark, table):
    upsert_rows(
        table,
        ("same", MAY, 1),
        ("gone", JUNE, 1),
        ("changed", "2024-07-01", 1),
        ("outside", "2024-07-01", 1),
    )
    may_files = read_part_files(f"{table.path}/month={MAY}")
    new_rows = [
        ("same", MAY, 1),
        ("changed", "2024-07-01", None),
        ("new", "2024-08-01", None),
    ]
    table.exchange(
        table.read().filter("key <> 'outside'"),
        create_df(spark, SCHEMA, new_rows),
        ["key", "day"],
    )
    assert_rows(table.read(), [*new_rows, ("outside", "2024-07-01", 1)])
    assert read_part_files(f"{table.path}/month={MAY}") == may_files


def test_exchange_appends_to_insert_only_partitions_until_compaction(spark, table):
    def exchange_and_list_files(*rows):
        table.exchange(
            table.read(), create_df(spark, SCHEMA, rows), ["key", "day"], max_writes=2
        )
        assert_rows(table.read(), rows)
        return set(table.read_folders([f"month={MAY}"]).inputFiles())

    initial_files = exchange_and_list_files(("a", MAY, 1), ("z", JUNE, 1))
    files_after_append = exchange_and_list_files(
        ("a", MAY, 1), ("b", MAY, None), ("y", JUNE, 1), ("z", JUNE, 2)
    )
    compacted_files = exchange_and_list_files(
        ("a", MAY, 1), ("b", MAY, None), ("c", MAY, 1), ("x", JUNE, 1)
    )
    assert (
        initial_files < files_after_append and not files_after_append & compacted_files
    )


def test_refuses_to_replace_unrelated_files_and_tables(spark, table, tmp_path):
    write_files(table.path, {"notes.txt": "keep"})
    with pytest.raises(ValueError, match="notes.txt"):
        table.replace(table.empty())
    spark.range(1).write.saveAsTable("default.managed_elsewhere")
    conflicting_table = Table(
        spark, str(tmp_path / "new"), SCHEMA, name="default.managed_elsewhere"
    )
    with pytest.raises(ValueError, match="serves"):
        conflicting_table.register()
    with pytest.raises(ValueError, match="not published"):
        conflicting_table.entry.release()
    assert (
        Path(table.path, "notes.txt").exists()
        and spark.table("default.managed_elsewhere").count() == 1
    )


def test_existing_keys_are_deduplicated_before_shuffle(spark, table):
    table.append(create_df(spark, SCHEMA, [("a", MAY, n) for n in range(5)]))
    plan = (
        table.unseen(create_df(spark, SCHEMA, [("a", MAY, 9)]), ["key"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*HashAggregate\(keys=\[key", plan
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcast_hint_applies_only_within_row_limit(spark):
    df = spark.range(3)
    assert session.broadcast_if_small(df, max_rows=2) is df
    assert session.broadcast_if_small(df, max_rows=3) is not df


def test_write_without_aqe_splits_only_large_partitions(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "ids"),
        "id long, bucket long",
        {"bucket": lambda: col("bucket")},
    )
    skewed_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 40) AS bucket"
    )
    with with_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        table.upsert(skewed_df, ["id"])
    assert sorted(table.read().collect()) == sorted(skewed_df.collect())
    assert len(list(tmp_path.glob("ids/bucket=*/part-*"))) < 21 + 8
    assert len(list(tmp_path.glob("ids/bucket=0/part-*"))) >= 3
