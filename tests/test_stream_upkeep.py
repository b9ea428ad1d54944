"""Tests for the efficiency and observability of long-running streams."""

import os
import time
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tests.support import assert_rows, parse_utc, read_part_files
from tests.test_streams import delete_last_commit, make_timestamp, run_stream_job
from tickflow import schemas
from tickflow.sources.tables import Table
from tickflow.streaming import evolving


def make_stream_starter(*jobs):
    def start_all(lake, source_df):
        job_results = [job(lake, source_df, every=None) for job in jobs]
        return [
            query
            for result in job_results
            for query in (result if isinstance(result, list) else [result])
        ]

    return start_all


def test_evolving_table_resolves_schema_without_reading_data_files(lake):
    job = partial(evolving.stream_with_fields, every=None)
    run_stream_job(
        lake,
        job,
        schemas.QUOTE_SNAPSHOTS,
        [(1, "2026-03-01", '{"old": 1}')],
        [(2, "2026-03-02", '{"new": 2}')],
    )
    # Deliberately corrupt the older partition so that a reader that merges file schemas would fail.
    for path in read_part_files(
        f"{lake.root}/bronze/api_fields/ingest_date=2026-03-01"
    ):
        path.write_bytes(b"unreadable")
    recent_df = evolving.read_with_fields(lake).filter(
        "ingest_date = DATE '2026-03-02'"
    )
    assert_rows(recent_df, [(2, None, "2")], "snapshot_id field_old field_new")


def test_fields_beyond_column_limit_retain_their_values(lake):
    job = partial(evolving.stream_with_fields, every=None, max_columns=2)
    arrival = make_timestamp("10:00")
    run_stream_job(
        lake,
        job,
        schemas.QUOTE_SNAPSHOTS,
        [(1, arrival, '{"z": 1}')],
        [(2, arrival, '{"a": 2, "b": 2, "z": 2}')],
    )
    delete_last_commit(lake, "bronze.api_fields")
    run_stream_job(
        lake, job, schemas.QUOTE_SNAPSHOTS, [(3, arrival, '{"b": 3, "c": null}')]
    )
    result_df = evolving.read_with_fields(lake)
    assert [column for column in result_df.columns if column.startswith("field_")] == [
        "field_z",
        "field_a",
    ]
    assert_rows(
        evolving.describe_fields(result_df),
        [("z", 2), ("a", 1), ("b", 2), ("c", 0)],
        "field n_values",
    )
