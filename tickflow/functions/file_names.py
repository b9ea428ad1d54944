"""Build and parse file paths in the landing zone.

Daily files use ``stocks/ingest_date=yyyy-MM-dd/SYMBOL_yyyyMMdd_HHmmss.json`` and history
downloads use ``batch/SYMBOL_yyyyMMdd_HHmmss.csv``. The timestamp is the fetch time in UTC.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    date_format,
    floor,
    format_string,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    unix_seconds,
    when,
)

from tickflow.functions.fields import read_date, read_time
from tickflow.functions.times import DAY, HOUR, MINUTE, floor_timestamp, utc_date

_DATE_PARTITION_PATTERN = r"ingest_date=(\d{4}-\d\d-\d\d)"
_STEM_PATTERN = r"([^/]+)_(\d{8}_\d{6})"
_DAILY_FILE_PATTERN = rf"^stocks/{_DATE_PARTITION_PATTERN}/{_STEM_PATTERN}\.json\z"
_HISTORY_FILE_PATTERN = rf"^batch/{_STEM_PATTERN}\.csv\z"
_MAX_SYMBOL_BYTES = 200


def ingest_time(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to seconds, the precision used in file names."""
    return floor_timestamp(timestamp, 1)


def format_ingest_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyyMMdd_HHmmss`` in UTC."""
    second_of_day = pmod(unix_seconds(timestamp), DAY)
    date_str = date_format(utc_date(timestamp), "yyyyMMdd")
    return format_string(
        "%s_%02d%02d%02d",
        date_str,
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )


def landing_path(feed: str, symbol: Column | str, ingest_ts: Column | str) -> Column:
    """Build the path, relative to the landing zone, of a JSON document fetched at ``ingest_ts``."""
    date_str = utc_date(ingest_ts).cast("string")
    return format_string(
        f"{feed}/ingest_date=%s/%s_%s.json",
        date_str,
        symbol,
        format_ingest_timestamp(ingest_ts),
    )


def history_path(symbol: Column | str, ingest_ts: Column | str) -> Column:
    """Build the path, relative to the landing zone, of a history download fetched at ``ingest_ts``."""
    return format_string("batch/%s_%s.csv", symbol, format_ingest_timestamp(ingest_ts))


def safe_history_path(symbol: Column, ingest_ts: Column | str) -> Column:
    """Return :func:`history_path`, or a path built from its SHA-256 if the symbol is unsafe in a file name."""
    path = history_path(symbol, ingest_ts)
    is_safe = symbol.rlike(r"^[^/\x00]+\z") & (
        octet_length(symbol) <= _MAX_SYMBOL_BYTES
    )
    return when(is_safe, path).otherwise(
        format_string("batch/renamed/%s.csv", sha2(path, 256))
    )


def _parse_ingest_timestamp(text: Column) -> Column:
    return read_time(
        regexp_replace(
            text, r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z"
        )
    )


def daily_file_name(path: Column) -> dict[str, Column]:
    """Extract ``symbol``, ``ingest_ts`` and ``ingest_date``; at least one of the last two is null for an invalid path."""
    return {
        "symbol": regexp_extract(path, _DAILY_FILE_PATTERN, 2),
        "ingest_ts": _parse_ingest_timestamp(
            regexp_extract(path, _DAILY_FILE_PATTERN, 3)
        ),
        "ingest_date": read_date(regexp_extract(path, _DAILY_FILE_PATTERN, 1)),
    }


def history_file_name(path: Column) -> dict[str, Column]:
    """Extract ``symbol``, ``ingest_ts`` and ``ingest_date``; the last two are null for an invalid path."""
    ingest_ts = _parse_ingest_timestamp(regexp_extract(path, _HISTORY_FILE_PATTERN, 2))
    return {
        "symbol": regexp_extract(path, _HISTORY_FILE_PATTERN, 1),
        "ingest_ts": ingest_ts,
        "ingest_date": utc_date(ingest_ts),
    }


def parse_partition_date(path: Column) -> Column:
    """Return the date from the file's ``ingest_date=yyyy-MM-dd`` parent directory, or null if it does not match."""
    return read_date(
        regexp_extract(path, rf"(?:^|/){_DATE_PARTITION_PATTERN}/[^/]*\z", 1)
    )


def size_kb(size_bytes: Column) -> Column:
    """Convert bytes to kilobytes, rounding half to even to one decimal place."""
    return bround(size_bytes / 1024, 1)
