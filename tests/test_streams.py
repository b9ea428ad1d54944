"""Tests for streaming jobs, which are stopped and restarted after every input batch."""

import json
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    make_tick_rows,
    assert_rows,
    parse_utc,
    create_bars_df,
    write_stream_input,
    read_part_files,
)
from tickflow import schemas
from tickflow.streaming import alerts, evolving, monitor, sessions
from tickflow.streaming.sinks import await_all, read_file_stream

NOW = parse_utc("2026-03-20")


def run_stream_job(lake, job, schema, *batches, input_dir="inbox"):
    """Write each batch to the input directory and process it in a separate run of ``job``."""
    input_dir = f"{lake.landing}/{input_dir}"
    for rows in batches:
        write_stream_input(input_dir, schema, rows)
        queries = job(lake, read_file_stream(lake.spark, input_dir, schema))
        await_all(queries if isinstance(queries, list) else [queries])


def delete_last_commit(lake, stream_name):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(lake.checkpoint(stream_name), "commits")
    last_commit = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_timestamp(time):
    return f"2026-03-02T{time}"


def make_tick(seq, time, price, volume=1, arrival=None, symbol="A"):
    return make_tick_rows(
        [
            (
                seq,
                symbol,
                make_timestamp(time),
                price,
                volume,
                make_timestamp(arrival or time),
            )
        ]
    )[0]


def make_message_body(time, price, volume=1, symbol="A", **extra_fields):
    return json.dumps(
        {
            "symbol": symbol,
            "ts": time and f"{make_timestamp(time)}Z",
            "price": price,
            "volume": volume,
            **extra_fields,
        }
    )


TRADES = (
    [
        make_tick(1, "10:00", 10),
        make_tick(2, "10:04", 12, 2),
        make_tick(3, "23:00", 99, arrival="10:05"),
        make_tick(4, "10:20", 11, 4, "10:10"),
    ],
    [
        make_tick(2, "10:04", 12, 2),
        make_tick(5, "10:00", 9, 3, "10:10"),
        make_tick(6, "10:01", 99, arrival="10:11:01"),
        make_tick(7, "10:12", 0),
    ],
    [
        make_tick(8, "10:50", 13),
        make_tick(9, "11:20:01", 14),
        make_tick(10, "12:30", 15),
    ],
)


def test_session_gap_is_inclusive_and_open_session_is_returned(lake):
    assert_rows(sessions.read_all_sessions(lake), [])
    run_stream_job(
        lake, sessions.stream_sessions, schemas.TICKS, TRADES[0], TRADES[1] + TRADES[2]
    )
    session_windows = [
        ("10:00", "10:50", 5, 11),
        ("11:20:01", "11:20:01", 1, 1),
        ("12:30", "12:30", 1, 1),
    ]
    expected = [
        ("A", make_timestamp(start), make_timestamp(end), *totals)
        for start, end, *totals in session_windows
    ]
    assert_rows(sessions.read_all_sessions(lake), expected)
    assert_rows(lake["gold.sessions"].read(), expected[:2])


def test_price_alert_fires_once_on_first_arrival_using_previous_close(spark, lake):
    closes_df = create_bars_df(
        spark, {"A": [50, 100, 70], "NEW": [None, None, 1]}, "2026-02-26"
    )
    alerts.store_previous_closes(
        lake, closes_df.union(create_bars_df(spark, {"OLD": [10]}, "2021-01-04"))
    )
    first_batch = [
        make_tick(1, "10:00", "102.9999"),
        make_tick(2, "10:01", 103),
        make_tick(3, "10:02", 50, symbol="NEW"),
    ]
    second_batch = [
        make_tick(4, "09:00", 200, arrival="11:00"),
        make_tick(5, "08:00", 97, arrival="11:01"),
        make_tick(6, "11:02", 5, symbol="OLD"),
    ]
    bad_timestamp_tick = (7, "A", "0001-01-02", 1, 1, make_timestamp("10:03"))
    run_stream_job(
        lake,
        alerts.stream_price_alerts,
        schemas.TICKS,
        [*first_batch, bad_timestamp_tick],
    )
    delete_last_commit(lake, "gold.price_alerts")
    run_stream_job(lake, alerts.stream_price_alerts, schemas.TICKS, second_batch)
    expected = [("A", "up", 2, 100), ("A", "down", 5, 100), ("OLD", "down", 6, 10)]
    assert_rows(
        lake["gold.price_alerts"].read(),
        expected,
        "symbol direction seq reference_close",
    )


def test_quality_counts_include_late_and_duplicate_messages(lake):
    valid_message = (1, 7, make_timestamp("10:59"), make_message_body("10:00:00", 1))
    invalid_message = (2, 7, make_timestamp("10:00"), make_message_body(None, 0))
    run_stream_job(
        lake,
        monitor.stream_quality_counts,
        schemas.BROKER_MESSAGES,
        [valid_message, (3, 7, "2026-03-09", "[]")],
        [valid_message, invalid_message],
    )
    expected = [
        (make_timestamp("10:00"), 7, 3, 0, 1, 0, 0, 1, 2),
        ("2026-03-09", 7, 1, 1, 1, 1, 1, 1, 0),
    ]
    assert_rows(lake["reports.stream_quality"].read(), expected)


def test_new_fields_become_columns_without_rewriting_earlier_rows(lake):
    job = partial(evolving.stream_with_fields, every=None)
    early_ts = make_timestamp("10:00")
    late_ts = make_timestamp("11:00")
    assert_rows(evolving.describe_fields(evolving.read_with_fields(lake)), [])
    run_stream_job(
        lake,
        job,
        schemas.QUOTE_SNAPSHOTS,
        [(1, early_ts, '{"price": 1.10, "never": null}'), (2, early_ts, "[1]")],
    )
    files_before = read_part_files(f"{lake.root}/bronze")
    run_stream_job(
        lake,
        job,
        schemas.QUOTE_SNAPSHOTS,
        [
            (
                3,
                late_ts,
                '{"price": {"bid": 1}, "Price": "", "a.b `c": [], "payload": 1}',
            )
        ],
    )

    assert files_before.items() <= read_part_files(f"{lake.root}/bronze").items()
    result_df = evolving.read_with_fields(lake)
    new_fields = [(key, 1, late_ts, late_ts) for key in ("Price", "a.b `c", "payload")]
    assert_rows(
        evolving.describe_fields(result_df),
        [("price", 2, early_ts, late_ts), ("never", 0, None, None), *new_fields],
    )
    assert_rows(
        result_df, [(1, "1.10"), (2, None), (3, '{"bid":1}')], "snapshot_id field_price"
    )


def test_every_key_becomes_a_column_regardless_of_batching(lake):
    wide_payload = json.dumps({f"id{n}": n for n in range(1499)})
    first_batch = [
        (1, make_timestamp("10:00"), wide_payload),
        (2, make_timestamp("10:00"), '{"price": 1}'),
    ]
    second_batch = [(3, make_timestamp("11:00"), '{"id7": 0}')]
    run_stream_job(
        lake,
        partial(evolving.stream_with_fields, every=None),
        schemas.QUOTE_SNAPSHOTS,
        first_batch,
        second_batch,
    )
    result_df = evolving.read_with_fields(lake)
    assert sum(column.startswith("field_") for column in result_df.columns) == 1500
    assert_rows(
        result_df,
        [(1, None, "7"), (2, "1", None), (3, None, "0")],
        "snapshot_id field_price field_id7",
    )


def test_stream_fails_when_max_fields_is_exceeded(lake):
    snapshots = [
        (n, make_timestamp("10:00"), json.dumps({f"id{n}": n})) for n in range(3)
    ]
    with pytest.raises(Exception, match="more than 2 different keys"):
        run_stream_job(
            lake,
            partial(evolving.stream_with_fields, every=None, max_fields=2),
            schemas.QUOTE_SNAPSHOTS,
            snapshots,
        )
    assert evolving.read_with_fields(lake).isEmpty()
