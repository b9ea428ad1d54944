"""Build validated, deduplicated silver tables from bronze and quarantine invalid records."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tickflow.functions.times import HOUR, utc_date, utc_midnight
from tickflow.operators.cleaning import (
    BAR_KEY,
    BAR_VERSION,
    OHLCV,
    deduplicate,
    add_processed_timestamp,
)
from tickflow.operators.intraday import roll_up_days, slot_bars
from tickflow.operators.quality import (
    BAR_RULES,
    VALUE_RULES,
    apply_expectations,
    fails,
    validate_deliveries,
    passes,
)
from tickflow.plans.changes import note_changes
from tickflow.plans.feeds import Feed
from tickflow.plans.lake import Lake
from tickflow.session import broadcast_if_small, cached, pin, run_concurrently

_DELIVERY_KEY = ["feed", "ingest_date"]
_FILE_KEY = ["source_file", "ingest_date"]
_FAILURE_COUNTERS = {
    "price_positive": "n_bad_price",
    "volume_present": "n_no_volume",
    "symbol_present": "n_no_symbol",
}


def parse_records(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Parse a feed's records, keeping ``raw_text`` only for invalid ones so the result is cheap to cache."""
    return feed.records(bronze).withColumn(
        "raw_text", when(fails(passes(feed.rules)), col("raw_text"))
    )


def get_rejected_records(feed: Feed, records: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records with their ``failed_rules``."""
    rejected = apply_expectations(records, feed.rules)[1]
    return feed.without_copies(rejected, *rejected.columns)


def write_quarantine(lake: Lake, feed: Feed, records: DataFrame) -> DataFrame:
    """Overwrite the feed's quarantine table with the invalid rows in ``records``."""
    table = lake[f"quarantine.{feed.name}"]
    return table.replace(table.clustered(get_rejected_records(feed, records)))


def build_silver(
    lake: Lake,
    feed: Feed,
    bronze: DataFrame,
    now: datetime | None = None,
    count_rules: bool = False,
) -> DataFrame:
    """Rebuild a feed's silver and quarantine tables from its ``bronze`` rows, parsing them once.

    If ``count_rules`` is set, also write per-rule failure counts to ``reports.rule_counts``.
    """
    silver = lake[f"silver.{feed.name}"]
    with cached(parse_records(feed, bronze)) as records:
        # Run this write first to materialize the cache. Otherwise the concurrent writes would reparse the rows.
        write_quarantine(lake, feed, records)
        cleaned = add_processed_timestamp(feed.clean(records), now)
        writes = [
            lambda: silver.replace(
                silver.clustered(cleaned) if len(silver.partitions) > 1 else cleaned
            )
        ]
        if count_rules:
            writes.append(
                lambda: replace_rule_counts(lake, feed, feed.daily_rule_counts(records))
            )
        if (
            not feed.bar_table
            and (
                file_counts_table := lake[f"reports.{feed.name}_file_counts"]
            ).location.exists()
        ):
            writes.append(
                lambda: file_counts_table.replace(
                    feed.rule_counts(records, by=_FILE_KEY)
                )
            )
        silver_df = run_concurrently(lake.spark, writes)[0]
    if (
        feed.bar_table
        and (hourly_table := lake[f"silver.{feed.name}_hours"]).location.exists()
    ):
        hourly_table.replace(
            hourly_table.clustered(slot_bars(silver_df, HOUR, feed.volume))
        )
    return silver_df


@contextmanager
def _cache_parsed_records(feed: Feed, bronze: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the result of :func:`parse_records`, so concurrent steps don't block or reparse the rows."""
    with cached(parse_records(feed, bronze)) as records:
        records.count()
        yield records


def merge_into_silver(
    lake: Lake, bronze: DataFrame, feed: Feed, now: datetime | None = None
) -> None:
    """Idempotently merge new ``bronze`` rows into the feed's quarantine, silver and daily bar tables."""
    with _cache_parsed_records(feed, bronze) as records:
        _merge_records(lake, records, feed, now)


def merge_since(
    lake: Lake, bronze: DataFrame, feed: Feed, since: date, now: datetime | None = None
) -> None:
    """Like :func:`merge_into_silver`, but take all ``bronze`` rows from ``since`` on and refresh their rule counts."""
    with _cache_parsed_records(feed, bronze) as records:
        _merge_records(lake, records, feed, now)
        replace_rule_counts(
            lake, feed, feed.daily_rule_counts(records), keep=col("ingest_date") < since
        )


def merge_files(
    lake: Lake, bronze: DataFrame, feed: Feed, now: datetime | None = None
) -> None:
    """Like :func:`merge_into_silver`, but take the ``bronze`` rows of complete new files, regardless of their dates.

    Rule counts are stored per file, so a date's totals can be updated without reparsing its other files.
    """
    file_counts_table = lake[f"reports.{feed.name}_file_counts"]

    def update_rule_counts(records: DataFrame) -> None:
        counts = pin(feed.rule_counts(records, by=_FILE_KEY))
        file_counts_table.append_unseen(counts, ["source_file"])
        ingest_dates = [
            ingest_date
            for (ingest_date,) in counts.select("ingest_date").distinct().collect()
        ]
        sum_exprs = [F.sum(name).alias(name) for name in ("n_passed", "n_failed")]
        totals = (
            file_counts_table.read_partitions_of(counts)
            .groupBy(*_DELIVERY_KEY, "rule")
            .agg(*sum_exprs)
        )
        replace_rule_counts(
            lake, feed, totals, keep=~col("ingest_date").isin(ingest_dates)
        )

    with _cache_parsed_records(feed, bronze) as records:
        run_concurrently(
            lake.spark,
            [
                partial(_merge_records, lake, records, feed, now),
                partial(update_rule_counts, records),
            ],
        )


def replace_rule_counts(
    lake: Lake, feed: Feed, counts: DataFrame, keep: Column | None = None
) -> None:
    """Replace the feed's rows of ``reports.rule_counts`` with ``counts``, but for the stored ones to ``keep``."""
    table = lake["reports.rule_counts"]
    feed_partitions = list(filter(table.location.holds, [f"feed={feed.name}"]))
    if feed_partitions:
        retained = (
            table.empty()
            if keep is None
            else table.read_folders(feed_partitions).filter(keep)
        )
        counts = pin(retained.union(counts.select(table.columns)))
    if feed_partitions and counts.isEmpty():
        table.empty_folders(feed_partitions)
    else:
        table.replace_partitions(counts)


def restore_bars_from_bronze(
    lake: Lake,
    feed: Feed,
    keys: DataFrame,
    bronze: DataFrame,
    now: datetime | None = None,
) -> None:
    """Restore the bars matching the stored ``keys`` to their latest ``bronze`` version, or delete them if none exists.

    Only documents for the affected symbols are parsed.
    """
    symbols = broadcast_if_small(pin(keys.select("symbol").distinct()))
    versions = feed.records(bronze.join(symbols, "symbol", "left_semi")).join(
        keys, list(BAR_KEY), "left_semi"
    )
    restored = keys.select(*BAR_KEY).join(
        add_processed_timestamp(feed.clean(versions), now), list(BAR_KEY), "left"
    )
    silver = lake[f"silver.{feed.name}"]
    silver.upsert(
        pin(restored.select(silver.columns)), BAR_KEY, remove=isnull("source_file")
    )
    note_changes(lake, feed.name, keys)


def _merge_records(
    lake: Lake, records: DataFrame, feed: Feed, now: datetime | None
) -> None:
    def quarantine_rejected() -> None:
        quarantine = lake[f"quarantine.{feed.name}"]
        quarantine.append_unseen(
            get_rejected_records(feed, records), [feed.delivery_id or "source_file"]
        )

    def merge_valid(valid: DataFrame) -> None:
        silver = lake[f"silver.{feed.name}"]
        timestamped = add_processed_timestamp(valid, now)
        if feed.bar_table:
            silver.absorb(timestamped, feed.keys, feed.newest_by)
            _update_daily_bars(lake, valid, feed)
        else:
            silver.upsert(timestamped, feed.keys, feed.newest_by)
        note_changes(
            lake,
            feed.name,
            valid.select("symbol", feed.trade_date().alias("trade_date")),
        )

    run_concurrently(
        lake.spark, [quarantine_rejected, partial(merge_valid, feed.valid(records))]
    )


def _update_daily_bars(lake: Lake, merged: DataFrame, feed: Feed) -> None:
    """Recompute the hourly bars affected by ``merged`` from silver, then roll hourly bars up into daily bars.

    Late-arriving rows are included and corrections also update high and low. Prices for other hours are not
    read, except for a one-time backfill of hours written by a rebuild.
    """
    silver = lake[f"silver.{feed.name}"]
    hourly_table = lake[f"silver.{feed.name}_hours"]
    affected_partitions = silver.folders_of(merged)
    date_partitions = {folder.partition("/")[0] for folder in affected_partitions}
    missing_partitions = set(silver.subfolders(date_partitions)) - set(
        hourly_table.subfolders(date_partitions)
    )
    if affected_partitions:
        hourly_table.replace_partitions(
            slot_bars(
                silver.read_folders({*affected_partitions, *missing_partitions}),
                HOUR,
                feed.volume,
            )
        )
        lake[feed.bar_table].replace_partitions(
            roll_up_days(
                hourly_table.read_folders(date_partitions), feed.volume, feed.count_as
            )
        )


def write_unified_bars(lake: Lake, unified: DataFrame) -> DataFrame:
    """Overwrite ``silver.unified_bars`` (one daily series per symbol) with the result of ``unify_feeds``."""
    table = lake["silver.unified_bars"]
    return table.replace(
        table.clustered(unified) if len(table.partitions) > 1 else unified
    )


def merge_bars(lake: Lake, deliveries: DataFrame) -> None:
    """Upsert typed bars into ``silver.bars``, keeping the latest valid version of each.

    Invalid rows are quarantined. Merges are idempotent and order-independent.

    Both tables look up the affected partitions before writing, so incremental input is cached for these four
    passes. The initial load is not cached, as it needs no lookups and may contain the full history.
    """
    table = lake["silver.bars"]
    quarantine = lake["quarantine.bars"]
    with (
        cached(deliveries) if quarantine.location.exists() else nullcontext(deliveries)
    ) as df:
        valid, rejected = apply_expectations(df, BAR_RULES)
        # This lookup materializes the cache before the concurrent writes use it.
        newly_rejected = quarantine.unseen(rejected, ["bar_id"])
        writes = [
            lambda: quarantine.append(quarantine.clustered(newly_rejected)),
            lambda: table.upsert(valid, BAR_KEY, BAR_VERSION),
        ]
        run_concurrently(lake.spark, writes)


def record_bar_changes(lake: Lake, deliveries: DataFrame, merge_id: int) -> None:
    """Record which bars merging ``deliveries`` will insert or update. Call this before the merge.

    Only a bar's first change record for ``merge_id`` is kept, so retrying the merge preserves the report.
    """
    table = lake["silver.bars"]
    valid = deliveries.filter(passes(BAR_RULES))
    table.finish_interrupted_merges()
    existing = table.read_partitions_of(valid)
    incoming = deduplicate(valid.select(table.columns), BAR_KEY, BAR_VERSION)
    joined = incoming.alias("new").join(existing.alias("old"), list(BAR_KEY), "left")

    def build_struct(alias: str, columns: Sequence[str]) -> Column:
        return struct(*[f"{alias}.{name}" for name in columns])

    is_new = isnull("old.symbol")
    is_newer = build_struct("new", BAR_VERSION) > build_struct("old", BAR_VERSION)
    changed = joined.filter(
        is_new
        | (
            is_newer
            & ~build_struct("new", OHLCV).eqNullSafe(build_struct("old", OHLCV))
        )
    )
    change_type = when(is_new, "inserted").otherwise("updated")
    change_records = changed.select(
        *BAR_KEY,
        change_type.alias("change"),
        lit(merge_id).cast("bigint").alias("merge_id"),
    )
    lake["reports.bar_changes"].append_unseen(change_records, BAR_KEY)


def bar_changes(lake: Lake, merge_id: int) -> DataFrame:
    """Return the stored bars with their ``change`` for ``merge_id``: inserted, updated or unchanged (same values)."""
    change_records = (
        lake["reports.bar_changes"].read(col("merge_id") == merge_id).drop("merge_id")
    )
    bars = lake["silver.bars"].read()
    return bars.join(change_records, list(BAR_KEY), "left").fillna(
        "unchanged", ["change"]
    )


def apply_quality_gate(
    lake: Lake, deliveries: DataFrame, max_fail_rate: float = 0.03
) -> DataFrame:
    """Write only the valid rows of deliveries whose failure rate is within ``max_fail_rate``.

    A delivery is the data from one feed on one UTC date. All are validated before anything is written.
    The results, including each delivery's failed rules, are stored in ``reports.deliveries`` and
    returned with ``n_written``, which is counted from the target table. If a previously accepted
    delivery is now rejected, its rows are deleted.
    """
    with_ingest_date = deliveries.withColumn("ingest_date", utc_date("ingest_ts"))
    results = pin(
        validate_deliveries(
            with_ingest_date,
            _DELIVERY_KEY,
            VALUE_RULES,
            _FAILURE_COUNTERS,
            max_fail_rate,
        )
    )
    lake["reports.deliveries"].upsert(results, _DELIVERY_KEY)

    table = lake["silver.accepted_bars"]
    deliveries_to_clear = results.filter("NOT accepted OR n_failed = n_rows")
    table.empty_partitions_of(
        deliveries_to_clear.withColumn("ingest_ts", utc_midnight("ingest_date"))
    )
    accepted_keys = broadcast_if_small(
        results.filter("accepted").select(*_DELIVERY_KEY)
    )
    table.replace_partitions(
        with_ingest_date.filter(passes(VALUE_RULES)).join(
            accepted_keys, _DELIVERY_KEY, "left_semi"
        )
    )
    written_counts = (
        table.read().groupBy("feed", utc_date("ingest_ts").alias("ingest_date")).count()
    )
    return results.join(
        written_counts.withColumnRenamed("count", "n_written"), _DELIVERY_KEY, "left"
    ).fillna(0, ["n_written"])
