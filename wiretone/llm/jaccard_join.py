"""Exact Jaccard similarity self-join of word shingle sets, using blocked sparse matrix products.

If A is the document-by-shingle incidence matrix, A times its transpose holds all pairwise overlaps.
The product is split into tiles, and only tiles and rows that can contain a link are computed:

1. Documents with identical sets are deduplicated. `incidence` computes each row's prefix of rare
   shingles; rows with disjoint prefixes cannot reach the overlap required for their sizes.
2. Each remaining row is assigned to the group of its smallest candidate, so most candidate pairs
   share a group. It is also replicated, as a guest, to each group with a smaller id that contains
   one of its candidates and passes the size filter.
3. Groups are split into bands of bounded size, and each tile (a pair of bands) is multiplied in one
   task. A tile returns one record per row, with its link count and its component within the tile.

Pairs are therefore never materialized as rows, and a huge group of near-duplicates is spread over
as many tasks as it has tiles. Counting links requires every tile. Finding components does not: each
band is first multiplied with itself and a few representative rows, and rows connected by that pass
are not compared again.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    sliced_udf,
    to_bytes,
)
from wiretone.llm.incidence import compute_rare_prefixes, shingle_sets
from wiretone.llm.rows import (
    DOC_KEY_COLUMNS,
    corpus_sort_key,
    text_or_empty,
    join_on_doc_key,
    exclude_documents,
)
from wiretone.operators.graphs import connected_components
from wiretone.operators.joins import broadcast_or_salted_join, salted_join
from wiretone.operators.ordered import top_k
from wiretone.workspace import checkpoint_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8

BAND_ROWS = 1024
BAND_SHINGLES = 1 << 20

_CROWDED_BANDS = 3
_TYPICAL_ROWS = 8

# Columns that generate more pairs than this use dense multiplication, in blocks of bounded width.
_SPARSE_PAIRS = 64
_STRIP_COLUMNS = 2048
_PAIRS_AT_ONCE = 1 << 20


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and, if `count_links`, `n_links`.

    Text is split on ASCII whitespace, and A-Z are lowercased. A document's set contains its
    distinct n-grams of `shingle_words` words; a shorter document has one shingle of all its words.
    Two rows are linked if the Jaccard similarity of their sets is at least `threshold`.
    `component_id` is the smallest id in the connected component, and `n_links` is the number of
    other rows a row is linked to. Shingles and sets are compared by 64-bit hash. Counting links is
    quadratic in the size of a near-duplicate group; computing only the components is not.

    Texts that are null or have no words are never linked. Rows with a null id are included, but
    `component_id` is null only if every id in the component is null. Duplicate rows are linked like
    any other identical texts. Other columns are ignored; empty input gives empty output.
    Long texts are never truncated; each must fit in one task's memory with its working arrays.
    """
    components = _assign_components(docs, shingle_words, threshold, count_links)
    component_id = F.col("first.doc_id").alias("component_id")
    result = components.select("doc_id", "n_shingles", component_id, "n_links")
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row per component of `jaccard_components`, preserving all columns.

    The row with the smallest id is kept. Ties are broken by the lowest text hash, and then
    arbitrarily. Rows without words are always kept.
    """
    is_first = F.col("first") == corpus_sort_key()
    linked = _assign_components(docs, shingle_words, threshold, False).filter(
        F.col("n_links") > 0
    )
    key_counts = linked.groupBy(*DOC_KEY_COLUMNS, is_first.alias("is_first")).count()
    duplicates = checkpoint_to_parquet(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)), "near-duplicates"
    )
    duplicate_first_keys = duplicates.filter("is_first").select(
        *DOC_KEY_COLUMNS, F.struct(*DOC_KEY_COLUMNS).alias("key")
    )
    if duplicate_first_keys.isEmpty():
        return exclude_documents(docs, duplicates)
    deduplicated = (
        join_on_doc_key(docs, duplicate_first_keys, "inner")
        .dropDuplicates(["key"])
        .select("row.*")
    )
    return exclude_documents(docs, duplicates).union(deduplicated)


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's key, `n_shingles`, `n_links` and the `first` document of its component.

    If `count_links` is false, `n_links` only indicates whether the row has any links.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0, up to 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    prefixes = checkpoint_to_parquet(
        compute_rare_prefixes(docs, shingle_words, min_similarity), "prefixes"
    )
    sets = checkpoint_to_parquet(
        prefixes.filter(F.col("n_shingles") > 0)
        .groupBy("set_id", "n_shingles", "n_private", "prefix", "n_indexed")
        .agg(F.min(corpus_sort_key()).alias("first"), F.count("*").alias("copies")),
        "shingle-sets",
    )
    placed = _assign_candidate_groups(sets, min_similarity)
    contents = _build_shingle_sets(
        docs, sets.join(placed, "set_id", "left_semi"), shingle_words
    )
    link_fn = _link_all_pairs if count_links else _link_for_connectivity
    return _join_components_to_rows(
        prefixes, sets, link_fn(placed, contents, min_similarity)
    )


def _assign_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Checkpoint one row per set and `group` it is compared in, with an `is_guest` flag.

    Every candidate pair shares exactly one group in which the two sets are not both guests.
    """
    set_columns = ["set_id", "n_shingles", "n_private"]
    prefix_entries = sets.select(
        *set_columns, "n_indexed", F.posexplode("prefix").alias("rank", "column")
    )
    leaders = (
        prefix_entries.groupBy("column")
        .agg(
            F.min("set_id").alias("leader"),
            ((F.count("*") > 1) & F.bool_or(F.col("rank") < F.col("n_indexed"))).alias(
                "is_met"
            ),
        )
        .filter("is_met")
    )
    members = checkpoint_to_parquet(
        salted_join(prefix_entries, leaders, ["column"], ["set_id"])
        .groupBy(*set_columns)
        .agg(F.min("leader").alias("group"), F.collect_set("column").alias("columns")),
        "groups",
    )

    set_size = F.col("n_shingles")
    member_entries = members.select(
        *set_columns, "group", F.explode("columns").alias("column")
    )
    host_groups = member_entries.groupBy("column", F.col("group").alias("host")).agg(
        F.min(set_size).alias("smallest"), F.max(set_size).alias("largest")
    )
    passes_size_filter = _meets_threshold(
        set_size, F.col("smallest"), threshold
    ) & _meets_threshold(F.col("largest"), set_size, threshold)
    guest_assignments = (
        salted_join(member_entries, host_groups, ["column"], ["set_id"])
        .filter((F.col("host") < F.col("group")) & passes_size_filter)
        .select(*set_columns, "host", F.lit(True))
        .distinct()
    )
    home_assignments = members.select(
        *set_columns, "group", F.lit(False).alias("is_guest")
    )
    return checkpoint_to_parquet(
        home_assignments.union(guest_assignments), "placements"
    )


def _build_shingle_sets(docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """Return each set's `copies` and packed `shingles`, computed from its first document's text."""

    def pack_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in shingle_sets(texts, size)], pa.binary()
        )

    first_doc_keys = checkpoint_to_parquet(
        sets.select("set_id", "copies", "first.*"), "examples"
    )
    first_docs = join_on_doc_key(docs.select("doc_id", "text"), first_doc_keys, "inner")
    shingles = sliced_udf(pack_shingle_sets, "binary")(text_or_empty("row.text")).alias(
        "shingles"
    )
    # A set's first document may appear more than once in the input.
    return first_docs.select("set_id", "copies", shingles).dropDuplicates(["set_id"])


def _assign_bands(placed: DataFrame) -> DataFrame:
    """Add a `band` column. The first `n_home` of a group's `n_all` bands contain no guests."""
    is_guest = F.col("is_guest")
    n_home = F.col("n_home")
    n_all = F.col("n_all")
    row_weight = F.greatest("n_shingles", F.lit(BAND_SHINGLES // BAND_ROWS))

    def count_bands(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, row_weight).otherwise(0)) / BAND_SHINGLES)

    band_counts = placed.groupBy("group").agg(
        count_bands(~is_guest).alias("n_home"),
        (count_bands(~is_guest) + count_bands(is_guest)).alias("n_all"),
    )
    set_hash = F.xxhash64("set_id")
    band = F.when(is_guest, n_home + F.pmod(set_hash, n_all - n_home)).otherwise(
        F.pmod(set_hash, n_home)
    )
    with_band_counts = broadcast_or_salted_join(
        placed, band_counts.filter(n_home > 0), ["group"], ["set_id"]
    )
    return with_band_counts.withColumn("band", band)


def _link_all_pairs(
    placed: DataFrame, contents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Multiply every pair of bands within each group, skipping pairs of guest bands."""
    n_other_bands = F.when(F.col("is_guest"), F.col("n_home")).otherwise(F.col("n_all"))
    other_band = F.explode(F.sequence(F.lit(0), n_other_bands - 1))
    return _multiply(
        _assign_bands(placed).withColumn("other", other_band), contents, threshold
    )


def _link_for_connectivity(
    placed: DataFrame, contents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return links that give the same connected components as `_link_all_pairs`.

    Runs in linear time for a group of near-duplicates.
    """
    large_groups = _assign_bands(placed).filter(F.col("n_all") >= _CROWDED_BANDS)
    if large_groups.isEmpty():
        return _link_all_pairs(placed, contents, threshold)
    contents = checkpoint_to_parquet(contents, "shingles")
    representatives = top_k(
        large_groups, ["group"], ["n_private", "set_id"], _TYPICAL_ROWS, "rank"
    )
    all_bands = F.explode(F.sequence(F.lit(0), F.col("n_all") - 1))
    band_rows = large_groups.select("set_id", "group", "band").union(
        representatives.select("set_id", "group", all_bands)
    )
    diagonal = band_rows.distinct().withColumn("other", F.col("band"))
    intra_band_links = _multiply(diagonal, contents, threshold)

    # In each large group, make the largest component so far the guests, to skip its internal pairs.
    annotated = placed.join(
        large_groups.select("set_id", "group", "band"), ["set_id", "group"], "left"
    )
    annotated = checkpoint_to_parquet(
        annotated.join(_find_components(intra_band_links), "set_id", "left"),
        "placements",
    )
    component_sizes = annotated.dropna().groupBy("group", "component").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    in_largest_component = F.col("component").eqNullSafe(F.col("largest.component"))
    reassigned = broadcast_or_salted_join(
        annotated, largest, ["group"], ["set_id"], "left"
    ).withColumn(
        "is_guest",
        F.when(F.isnull("largest"), F.col("is_guest")).otherwise(in_largest_component),
    )
    return intra_band_links.union(
        _link_all_pairs(
            checkpoint_to_parquet(reassigned, "placements"), contents, threshold
        )
    )


def _multiply(rows: DataFrame, contents: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets into tiles by their `band` and `other` band, and checkpoint each tile's links."""

    def compute_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    tile_keys = F.least("band", "other").alias("left"), F.greatest(
        "band", "other"
    ).alias("right")
    tiles = rows.select("set_id", "group", "band", *tile_keys).join(contents, "set_id")
    by_tile = tiles.groupBy("group", "left", "right")
    return checkpoint_to_parquet(
        by_tile.applyInArrow(compute_links, "set_id long, to long, n_links long"),
        "links",
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("set_id", "to")).toDF(
        "set_id", "component"
    )


def _join_components_to_rows(
    rows: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = _find_components(links)
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = checkpoint_to_parquet(
        sets.select("set_id", "first").join(components, "set_id"), "components"
    )
    first_docs = linked_sets.groupBy("component").agg(F.min("first").alias("earliest"))
    with_first_doc = broadcast_or_salted_join(
        linked_sets.drop("first"), first_docs, ["component"], ["set_id"]
    )
    set_results = (
        sets.join(with_first_doc, "set_id", "left")
        .join(degrees, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("earliest", "first").alias("first"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return salted_join(rows, set_results, ["set_id"], DOC_KEY_COLUMNS, "left").select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first", corpus_sort_key()).alias("first"),
    )


def _meets_threshold(numerator, denominator, threshold: Fraction):
    """Check `numerator / denominator >= threshold` without dividing, for columns or arrays."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return `n_links` and the smallest reachable set id (`to`) for each linked row of a tile."""
    set_ids, copies, bands = (
        tile[name].to_numpy() for name in ("set_id", "copies", "band")
    )
    is_left, is_right = (bands == tile[side][0].as_py() for side in ("left", "right"))
    data, offsets = to_bytes(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets) // 8

    overlaps = count_overlaps(data.view(np.uint64), offsets // 8, is_left, is_right)
    is_link = _meets_threshold(
        overlaps, sizes[is_left, None] + sizes[is_right] - overlaps, threshold
    )
    is_link &= set_ids[is_left, None] != set_ids[is_right]
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(is_left, is_right)] = is_link
    adjacency |= adjacency.T

    n_links = np.array([copies[neighbours].sum() for neighbours in adjacency])
    component_ids = set_ids.copy()
    is_unvisited = n_links > 0
    for row in np.argsort(set_ids):
        frontier = [row] if is_unvisited[row] else []
        while len(frontier):
            component_ids[frontier], is_unvisited[frontier] = set_ids[row], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return pa.table(
        {"set_id": set_ids, "to": component_ids, "n_links": n_links}
    ).filter(n_links > 0)


def count_overlaps(
    shingles: np.ndarray, offsets: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Multiply the left rows of a sparse binary matrix by the transpose of its right rows."""
    order = np.argsort(shingles)
    row_ids = offsets_to_segment_ids(offsets)[order]
    column_offsets = run_offsets(shingles[order])
    columns = offsets_to_segment_ids(column_offsets)
    n_columns = len(column_offsets) - 1

    def select_entries(row_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entry_mask = row_mask[row_ids]
        return (np.cumsum(row_mask) - 1)[row_ids[entry_mask]], columns[entry_mask]

    (left_rows, left_columns), (right_rows, right_columns) = select_entries(
        is_left
    ), select_entries(is_right)
    right_sums = np.bincount(right_columns, minlength=n_columns)
    is_dense = (
        np.bincount(left_columns, minlength=n_columns) * right_sums > _SPARSE_PAIRS
    )
    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int64)

    pair_counts = np.where(is_dense, 0, right_sums)[left_columns]
    right_starts = lengths_to_offsets(right_sums)[left_columns]
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(pair_counts)[:-1] // _PAIRS_AT_ONCE)
    ):
        flat_indices = np.repeat(
            left_rows[start:end] * overlaps.shape[1], pair_counts[start:end]
        )
        flat_indices += right_rows[
            concat_ranges(right_starts[start:end], pair_counts[start:end])
        ]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )

    def build_dense_block(
        rows: np.ndarray, cols: np.ndarray, block_columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        starts = np.searchsorted(cols, block_columns)
        counts = np.searchsorted(cols, block_columns, "right") - starts
        matrix = np.zeros((n_rows, len(block_columns)), np.float32)
        matrix[
            rows[concat_ranges(starts, counts)],
            offsets_to_segment_ids(lengths_to_offsets(counts)),
        ] = 1
        return matrix

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _STRIP_COLUMNS):
        block_columns = dense_columns[start : start + _STRIP_COLUMNS]
        left = build_dense_block(
            left_rows, left_columns, block_columns, overlaps.shape[0]
        )
        right = build_dense_block(
            right_rows, right_columns, block_columns, overlaps.shape[1]
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps
