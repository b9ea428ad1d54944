"""Definitions of the four feeds and their transformations from bronze rows to clean records and daily bars."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tickflow.functions.times import utc_date
from tickflow.operators.cleaning import BAR_KEY, deduplicate
from tickflow.operators.intraday import daily_ohlcv
from tickflow.operators.quality import (
    BAR_RULES,
    EVENT_RULES,
    TRADE_RULES,
    Rules,
    fails,
    passes,
    quality_report,
)
from tickflow.sources.bronze import FieldMapping
from tickflow.sources.records import (
    flatten_daily,
    flatten_events,
    flatten_history,
    flatten_quotes,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Defines how a feed is parsed, validated, deduplicated and aggregated.

    Valid records are deduplicated on ``keys``, keeping the latest by ``newest_by``. For feeds that may
    redeliver a row, duplicates share a ``delivery_id`` and count as one record. A tick-level feed
    also has a ``bar_table`` of daily bars: ``volume`` selects the sum or the last of the tick
    volumes, and ``count_as`` names the tick count column.
    """

    name: str
    records: Callable[..., DataFrame]
    rules: Rules
    keys: tuple[str, ...]
    newest_by: tuple[str, ...]
    delivery_id: str | None = None
    bar_table: str | None = None
    volume: str = "sum"
    count_as: str = "n_prices"

    def to_daily_bars(self, clean_records: DataFrame) -> DataFrame:
        return (
            daily_ohlcv(clean_records, self.volume, count_as=self.count_as)
            if self.bar_table
            else clean_records
        )

    def trade_date(self) -> Column:
        """Return the date of the daily bar that a record belongs to."""
        return utc_date("event_ts") if self.bar_table else col("trade_date")

    def with_fields(self, fields: FieldMapping | None) -> "Feed":
        """Return a copy of this feed with a custom JSON field mapping, such as ``{"close": "4. close"}``."""
        return replace(self, records=partial(self.records, fields=fields))

    def valid(self, records: DataFrame) -> DataFrame:
        return records.filter(passes(self.rules))

    def clean(self, records: DataFrame) -> DataFrame:
        """Return the latest valid record per key. Validation runs first, so an invalid resend can't supersede it."""
        return deduplicate(self.valid(records), self.keys, self.newest_by)

    def without_copies(self, records: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns``, dropping duplicate deliveries of the same record."""
        if self.delivery_id is None:
            return records.select(*columns)
        return (
            records.select(*dict.fromkeys([self.delivery_id, *columns]))
            .distinct()
            .select(*columns)
        )

    def rule_counts(
        self, records: DataFrame, rules: Rules | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Count the records that pass and fail each rule. Only pass/fail flags are shuffled, not full records."""
        rules = self.rules if rules is None else rules
        rule_results = records.withColumns(
            {name: ~fails(rules[name]) for name in rules}
        )
        report = quality_report(
            self.without_copies(rule_results, *by, *rules),
            {name: name for name in rules},
            by,
        )
        return report.select(lit(self.name).alias("feed"), "*")

    def daily_rule_counts(self, records: DataFrame) -> DataFrame:
        """Count passes and failures per rule and ingestion date, so each date can be recomputed independently."""
        return self.rule_counts(records, by=["ingest_date"])

    def fates(self, records: DataFrame) -> DataFrame:
        """Count total, quarantined, superseded and kept records per ingestion date.

        The records are parsed once. Invalid records are counted but excluded from deduplication.
        """
        validated = records.withColumn("valid", ~fails(passes(self.rules)))
        columns = dict.fromkeys([*self.keys, *self.newest_by, "ingest_date", "valid"])
        is_valid = col("valid")
        latest_valid = F.max(when(is_valid, struct(*self.newest_by, "ingest_date")))
        per_key_and_date = (
            self.without_copies(validated, *columns)
            .groupBy(*self.keys, "ingest_date")
            .agg(
                count("*").alias("n_records"),
                count_if(is_valid).alias("n_valid"),
                latest_valid.alias("newest"),
            )
        )
        # The collected list is bounded: it has at most one element per calendar day.
        per_key = per_key_and_date.groupBy(*self.keys).agg(
            F.max("newest")["ingest_date"].alias("won_on"),
            collect_list(struct("ingest_date", "n_records", "n_valid")).alias("dates"),
        )
        n_kept = count_if(col("ingest_date") == col("won_on"))
        return (
            per_key.select("won_on", inline("dates"))
            .groupBy(lit(self.name).alias("feed"), "ingest_date")
            .agg(
                F.sum("n_records").alias("n_records"),
                (F.sum("n_records") - F.sum("n_valid")).alias("n_quarantined"),
                (F.sum("n_valid") - n_kept).alias("n_superseded"),
                n_kept.alias("n_kept"),
            )
        )


_FILE_DEDUP_ORDER = (
    "ingest_ts",
    "source_file",
    "close",
    "volume",
    "open",
    "high",
    "low",
)

STOCKS = Feed("stocks", flatten_daily, BAR_RULES, BAR_KEY, _FILE_DEDUP_ORDER)
BATCH = Feed("batch", flatten_history, BAR_RULES, BAR_KEY, _FILE_DEDUP_ORDER)
STREAMING = Feed(
    "streaming",
    flatten_events,
    EVENT_RULES,
    keys=("symbol", "event_ts", "seq"),
    newest_by=("ingest_ts", "message_id"),
    delivery_id="message_id",
    bar_table="gold.event_bars",
    count_as="n_events",
)
API = Feed(
    "api",
    flatten_quotes,
    TRADE_RULES,
    keys=("symbol", "event_ts"),
    newest_by=("ingest_ts", "snapshot_id"),
    delivery_id="snapshot_id",
    bar_table="gold.quote_bars",
    volume="last",
    count_as="n_quotes",
)

# In priority order: each day's bar comes from the first feed that has one.
FEEDS = (STOCKS, BATCH, STREAMING, API)


def union_feed_reports(
    build_report: Callable[[Feed, DataFrame], DataFrame],
    bronze: Mapping[str, DataFrame],
) -> DataFrame:
    """Apply ``build_report`` to the records of each feed in ``bronze`` and union the results."""
    reports = [
        build_report(feed, feed.records(bronze[feed.name]))
        for feed in FEEDS
        if feed.name in bronze
    ]
    return reduce(DataFrame.unionByName, reports)
