"""Exact all-pairs correlation of stocks: correlated pairs, nearest peers and correlation groups."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, ifnull, least, row_number

from tickflow.operators.components import connected_components
from tickflow.operators.tiles import BLOCK_SIZE, CELL_SCHEMA, Tile, map_all_tiles
from tickflow.session import pin

MIN_SHARED_DAYS = 60

_RANK_DECIMALS = 9
_LINKS_SCHEMA = "symbol string, linked_to string, n_links bigint"


def find_correlated_pairs(
    returns: DataFrame,
    min_strength: float = 0.5,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs with an absolute correlation of at least ``min_strength``. The search is exhaustive."""

    def filter_strong_pairs(tile: Tile) -> pa.Table:
        return tile.cells(*np.nonzero(np.abs(tile.correlation) >= min_strength))

    return map_all_tiles(
        returns, min_days, filter_strong_pairs, CELL_SCHEMA, block_size
    ).select(
        least("symbol", "peer").alias("symbol_a"),
        greatest("symbol", "peer").alias("symbol_b"),
        "n_days",
        "correlation",
    )


def find_closest_peers(
    returns: DataFrame,
    peers: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each symbol's top ``peers`` by correlation. Ties at nine decimals are broken by ascending symbol.

    A symbol's global top peers are a subset of its top peers per block pair, so only those are shuffled.
    """
    select_top = partial(_top_peers_both_directions, peers=peers)
    merge_top = partial(_top_peers_per_symbol, peers=peers)
    candidates = map_all_tiles(
        returns,
        min_days,
        select_top,
        f"{CELL_SCHEMA}, level double",
        block_size,
        merge_top,
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("level"), "peer")
    return (
        candidates.withColumn("peer_rank", row_number().over(rank_window))
        .filter(col("peer_rank") <= peers)
        .select("symbol", "peer_rank", "peer", "n_days", "correlation")
    )


def find_correlation_groups(
    symbols: DataFrame,
    returns: DataFrame,
    min_correlation: float = 0.7,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each of the distinct ``symbols`` to its connected component in the graph of strong correlations.

    Each block pair emits a degree and one edge per symbol instead of all its edges, so the row
    count for a large clique scales with its members rather than their pairs.
    """
    summarise_tile = partial(_summarise_tile_links, min_correlation=min_correlation)
    links = pin(
        map_all_tiles(
            returns,
            min_days,
            summarise_tile,
            _LINKS_SCHEMA,
            block_size,
            _merge_link_summaries,
        )
    )
    roots = connected_components(links.select("symbol", "linked_to")).toDF(
        "symbol", "group_symbol"
    )
    # Only linked symbols match a size. Sizes are aggregated, so even a very large group is one row.
    group_sizes = roots.groupBy("group_symbol").agg(
        (count("*") + 1).alias("group_size")
    )
    degrees = links.groupBy("symbol").agg(F.sum("n_links").alias("n_links"))
    return (
        symbols.join(degrees, "symbol", "left")
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", ifnull("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .fillna({"group_size": 1, "n_links": 0})
        .select("symbol", "group_symbol", "group_size", "n_links")
    )


def _top_peers_both_directions(tile: Tile, peers: int) -> pa.Table:
    def select_top_per_row(oriented_tile: Tile) -> pa.Table:
        scores = np.round(oriented_tile.correlation, _RANK_DECIMALS) + 0.0
        # Columns are in symbol order and NaN sorts last, so a stable sort breaks ties by symbol.
        top_columns = np.argsort(-scores, axis=1, kind="stable")[:, :peers]
        row, rank = np.nonzero(
            ~np.isnan(np.take_along_axis(scores, top_columns, axis=1))
        )
        return oriented_tile.cells(row, top_columns[row, rank]).append_column(
            "level", pa.array(scores[row, top_columns[row, rank]])
        )

    return pa.concat_tables(
        [select_top_per_row(tile), select_top_per_row(tile.transposed())]
    )


def _top_peers_per_symbol(cells: pa.Table, peers: int) -> pa.Table:
    symbol_ids = pc.index_in(cells["symbol"], pc.unique(cells["symbol"]))
    keys = pa.table(
        {"symbol": symbol_ids, "level": cells["level"], "peer": cells["peer"]}
    )
    order = pc.sort_indices(
        keys, [("symbol", "ascending"), ("level", "descending"), ("peer", "ascending")]
    ).to_numpy()
    symbol_ids = symbol_ids.to_numpy()[order]
    return cells.take(
        order[np.arange(len(order)) - np.searchsorted(symbol_ids, symbol_ids) < peers]
    )


def _summarise_tile_links(tile: Tile, min_correlation: float) -> pa.Table:
    """Return each linked symbol's degree and the root of its connected component within the tile."""
    row, column = np.nonzero(tile.correlation >= min_correlation)
    symbols = pa.concat_arrays([tile.rows, tile.columns])
    column = column + len(tile.rows)
    return _build_link_summary(
        symbols,
        row,
        column,
        np.bincount(np.concatenate([row, column]), minlength=len(symbols)),
    )


def _merge_link_summaries(summaries: pa.Table) -> pa.Table:
    """Merge summaries into one row per symbol. Every root has links, so it also appears in ``symbol``."""
    symbols = pc.unique(summaries["symbol"])
    src, dst = (
        pc.index_in(summaries[name], symbols).to_numpy()
        for name in ("symbol", "linked_to")
    )
    return _build_link_summary(
        symbols,
        src,
        dst,
        np.bincount(src, summaries["n_links"].to_numpy()).astype(np.int64),
    )


def _build_link_summary(
    symbols: pa.Array, src: np.ndarray, dst: np.ndarray, n_links: np.ndarray
) -> pa.Table:
    parent = np.arange(len(symbols))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    summary = pa.table(
        {"symbol": symbols, "linked_to": symbols.take(parent), "n_links": n_links}
    )
    return summary.filter(pc.greater(summary["n_links"], 0))
