"""Helpers for building test DataFrames and comparing results with reference SQL queries."""

import json
import math
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.sources.datasets import SCHEMAS

BARS_SCHEMA = (
    "symbol string, trade_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), "
    "volume bigint"
)
RETURNS_SCHEMA = "symbol string, trade_date date, daily_return double"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_utc(text: str) -> datetime:
    """Parse a timezone-naive ISO string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def weekdays(start_date: str, n: int) -> list[date]:
    dates = (day(start_date) + timedelta(offset) for offset in range(2 * n + 7))
    return [d for d in dates if d.weekday() < 5][:n]


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema, converting plain literals to decimals, dates and timestamps."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_value(value, data_type: pa.DataType):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return day(value) if pa.types.is_date(data_type) else parse_utc(value)
        return value

    records = [
        {
            field.name: cast_value(value, field.type)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def create_bars_df(
    spark: SparkSession, closes: Mapping[str, Sequence], start_date: str = "2024-01-01"
) -> DataFrame:
    """Create bars on consecutive weekdays with all OHLC prices set to the close. A None close skips that day."""
    rows = [
        (symbol, trade_date, close, close, close, close, 100)
        for symbol, series in closes.items()
        for trade_date, close in zip(weekdays(start_date, len(series)), series)
        if close is not None
    ]
    return create_df(spark, BARS_SCHEMA, rows)


def create_returns_df(
    spark: SparkSession, series: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Create daily returns on consecutive weekdays. A NaN value skips that day."""
    calendar = weekdays("2024-01-01", max(map(len, series.values()), default=0))
    rows = [
        (symbol, trade_date, float(value))
        for symbol, values in series.items()
        for trade_date, value in zip(calendar, values)
        if not math.isnan(value)
    ]
    return create_df(spark, RETURNS_SCHEMA, rows)


def make_tick_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    """Build ticks from ``(seq, symbol, event_ts, price, volume)`` plus an arrival time (default: ``event_ts``)."""
    return [(*row, row[2]) if len(row) == 5 else row for row in rows]


def create_ticks_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, schemas.TICKS, make_tick_rows(rows))


def daily_document(closes: Mapping[str, object]) -> str:
    """Build a daily time series JSON response with each date's OHLC prices set to its close."""
    price_fields = ("open", "high", "low", "close")
    series = {
        trade_date: {**dict.fromkeys(price_fields, close), "volume": "100"}
        for trade_date, close in closes.items()
    }
    return json.dumps({"Meta Data": {}, "Time Series (Daily)": series}, indent=2)


def create_files_df(spark: SparkSession, contents: Mapping[str, str]) -> DataFrame:
    return create_df(spark, "path string, content string", contents.items())


def write_files(root: str, contents: Mapping[str, str]) -> None:
    for path, content in contents.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content.encode())


def write_stream_input(directory: str, schema: str, rows: Iterable[Sequence]) -> None:
    """Write a new Parquet file to a streaming source directory."""
    os.makedirs(directory, exist_ok=True)
    pq.write_table(
        arrow_table(schema, rows),
        os.path.join(directory, f"{uuid.uuid4().hex}.parquet"),
    )


def read_part_files(directory: str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(directory).rglob("part-*")}


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> list:
        # Sort on floating-point columns last so rounding errors can't reorder rows that differ in other columns.
        exact_values = [
            value
            for value, field in zip(row, table.schema)
            if not pa.types.is_floating(field.type)
        ]
        return [(value is not None, value) for value in (*exact_values, *row)]

    return sorted(rows, key=sort_key)


def assert_rows(
    result: DataFrame, expected: Iterable[Sequence], columns: str = ""
) -> None:
    """Assert that ``result`` (or its ``columns``) equals ``expected`` (:func:`arrow_table` rows) in any order."""
    actual_df = result.select(*columns.split()) if columns else result
    assert_same_rows(
        actual_df,
        arrow_table(
            ", ".join(f"`{name}` {dtype}" for name, dtype in actual_df.dtypes), expected
        ),
    )


def query_sql(
    directory: str, statement: str, datasets: Iterable[str] = SCHEMAS
) -> pa.Table:
    """Run ``statement`` in DuckDB over the ``datasets`` in ``directory``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in datasets:
            conn.read_parquet(os.path.join(directory, f"{name}.parquet")).create_view(
                name
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{collect_sorted_rows(actual)[:20]} is not {collect_sorted_rows(expected)[:20]}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
