"""Tiled adjacency matrix of the word graph, built once for repeated matrix-vector products.

Words are hash-partitioned into shards and indexed within each shard. The edges from one shard to
another form a tile: a single row holding arrays of those indices. Each multiplication then handles
one row per word and per tile, whereas a join would look up two string keys for every edge.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretone.operators.graphs import symmetrize_edges
from wiretone.operators.joins import WordJoin
from wiretone.workspace import cached

_LINKS_PER_SHARD = 8_000_000
_FEWEST_LINKS_PER_SHARD = 500_000
_TILE = "shard int, to_shard int, sources binary, slots binary, weights binary, targets binary"
_SENT = "to_shard int, targets binary, sums binary"


def with_shard_positions(words: DataFrame) -> DataFrame:
    """Add each word's `shard` and its zero-based index within that shard, `place`.

    `words` must have the columns `word` and `n_neighbours`.
    """
    n_links = words.agg(F.sum("n_neighbours")).first()[0] or 0
    n_cores = words.sparkSession.sparkContext.defaultParallelism
    shards_for_parallelism = min(2 * n_cores, n_links // _FEWEST_LINKS_PER_SHARD)
    n_shards = max(math.ceil(n_links / _LINKS_PER_SHARD), shards_for_parallelism, 1)
    sharded = words.withColumn(
        "shard", F.pmod(F.xxhash64("word"), F.lit(n_shards)).cast("int")
    )
    shard_window = Window.partitionBy("shard").orderBy("word")
    return sharded.withColumn("place", F.row_number().over(shard_window) - 1)


@contextmanager
def neighbour_sums(
    links: DataFrame, words: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes the weighted sum of each word's neighbours.

    The function takes `words` with a `value` column and returns `word` and `total`. `links` has one
    row of `word`, `neighbour` and `weight` per undirected edge, and `words` is the materialized
    output of `with_shard_positions`.
    """
    join = WordJoin(words, "n_neighbours")
    position = F.struct("shard", "place")
    source_indexed = join(links, words).select(
        position.alias("one"), F.col("neighbour").alias("word"), "weight"
    )
    indexed = join(source_indexed, words).select(
        "one", position.alias("other"), "weight"
    )
    directed = symmetrize_edges(indexed, "one", "other").select(
        "one.*", "other.*", "weight"
    )
    by_shard = directed.toDF("shard", "source", "to_shard", "target", "weight").groupBy(
        "shard"
    )
    n_partitions = 1 + (words.agg(F.max("shard")).first()[0] or 0)
    packed = by_shard.applyInArrow(_pack_tiles, _TILE).repartition(
        n_partitions, "shard"
    )
    target_words = words.select(F.col("shard").alias("to_shard"), "place", "word")

    with cached(packed) as tiles, cached(
        target_words.repartition(n_partitions, "to_shard")
    ) as word_lookup:

        def sum_neighbours(vector: DataFrame) -> DataFrame:
            values = vector.select("shard", "place", "value").repartition(
                n_partitions, "shard"
            )
            by_source = tiles.groupBy("shard").cogroup(values.groupBy("shard"))
            partial_sums = by_source.applyInArrow(
                _compute_partial_sums, _SENT
            ).repartition(n_partitions, "to_shard")
            by_target = partial_sums.groupBy("to_shard").cogroup(
                word_lookup.groupBy("to_shard")
            )
            return by_target.applyInArrow(
                _merge_partial_sums, "word string, total double"
            )

        # Spark only knows the partitioning of a cached DataFrame once it is materialized.
        tiles.count()
        word_lookup.count()
        yield sum_neighbours


def _pack_tiles(links: pa.Table) -> pa.Table:
    shard, source, to_shard, target, weight = (
        column.to_numpy() for column in links.columns
    )
    order = np.argsort(to_shard, kind="stable")
    tiles = []
    for link_indices in np.split(order, np.flatnonzero(np.diff(to_shard[order])) + 1):
        targets, slots = np.unique(target[link_indices], return_inverse=True)
        tile = {
            "shard": shard[0],
            "to_shard": to_shard[link_indices[0]],
            "sources": source[link_indices].tobytes(),
            "slots": slots.astype(np.int32).tobytes(),
            "weights": weight[link_indices].astype(float).tobytes(),
            "targets": targets.tobytes(),
        }
        tiles.append(tile)
    return pa.Table.from_pylist(tiles)


def _compute_partial_sums(tiles: pa.Table, vector: pa.Table) -> pa.Table:
    values = np.zeros(len(vector))
    values[vector["place"].to_numpy()] = vector["value"].to_numpy()
    columns = (
        _iter_numpy_arrays(tiles["sources"]),
        _iter_numpy_arrays(tiles["slots"]),
        _iter_numpy_arrays(tiles["weights"], float),
    )
    sums = (
        np.bincount(slot, weight * values[source])
        for source, slot, weight in zip(*columns)
    )
    packed = pa.array((tile_sums.tobytes() for tile_sums in sums), pa.binary())
    return tiles.select(["to_shard", "targets"]).append_column("sums", packed)


def _merge_partial_sums(sent: pa.Table, words: pa.Table) -> pa.Table:
    totals = np.zeros(len(words))
    for targets, sums in zip(
        _iter_numpy_arrays(sent["targets"]), _iter_numpy_arrays(sent["sums"], float)
    ):
        totals[targets] += sums
    return pa.table({"word": words["word"], "total": totals[words["place"].to_numpy()]})


def _iter_numpy_arrays(
    column: pa.ChunkedArray, kind: type = np.int32
) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), kind) for value in column)
