"""Input datasets, each stored as a named Parquet table in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas

SCHEMAS = {
    "markets": schemas.MARKETS,
    "listings": schemas.LISTINGS,
    "watchlist": schemas.WATCHLIST,
    "symbol_pairs": schemas.SYMBOL_PAIRS,
    "api_responses": schemas.API_RESPONSES,
    "landed_files": schemas.FILES,
    "history_files": schemas.FILES,
    "quote_snapshots": schemas.QUOTE_SNAPSHOTS,
    "broker_messages": schemas.BROKER_MESSAGES,
    "daily_bars": schemas.DAILY_BARS,
    "ticks": schemas.TICKS,
}

_RAW_TEXT_DATASETS = {
    "api_responses",
    "landed_files",
    "history_files",
    "quote_snapshots",
    "broker_messages",
}

PARSE_TASKS_KEY = "spark.tickflow.parseTasks"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    If the session sets :data:`PARSE_TASKS_KEY`, raw text datasets are repartitioned into that many partitions
    before parsing. This helps when a dataset has too few row groups to use all cores.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    num_partitions = spark.conf.get(PARSE_TASKS_KEY, None)
    return (
        df.repartition(int(num_partitions))
        if num_partitions and name in _RAW_TEXT_DATASETS
        else df
    )
