"""Exact BM25 ranking of all documents for each of a set of query items.

A score is the inner product of an item's term weights and a document's term impacts, so the top
documents can be found with `dual_tree` pruning. Document texts are never shuffled. Each task
searches its own partition, and only its top results for each item are shuffled.

Items are processed in blocks of bounded size. One pass over the texts checkpoints the term counts
for `BLOCKS_PER_PASS` blocks, and only those blocks' terms are broadcast. Each block then searches
these counts. Searching a sample gives a lower bound (score and id) on each item's kth result, which
seeds the next search: of a larger sample, and finally of all documents. As a result, the number of
rows shuffled per item grows with neither the corpus size nor the number of duplicates in it.
Sampling only enables earlier pruning and does not affect the results.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretone.llm.arrays import (
    from_values,
    map_slices,
    cache_per_worker,
    offsets_to_segment_ids,
    run_offsets,
    to_values,
)
from wiretone.llm.dual_tree import ITEM_FANOUT, TopKSearch, MaxTree, Vectors
from wiretone.llm.rows import doc_id, text_or_empty
from wiretone.llm.words import STRIP_PUNCTUATION_TABLE, tokenize_texts
from wiretone.operators.ordered import top_k
from wiretone.sources.tables import create_table_from_rows
from wiretone.workspace import scratch_path, checkpoint_to_parquet

TOP_DOCUMENTS = 50
ITEM_BLOCK_BYTES = 2 << 20
BLOCKS_PER_PASS = 16
BATCH_TERMS = 1 << 20
SAMPLE_SHARE = 1 / 16
SAMPLE_GROWTH = 256

_ITEM_BYTES = 64
_MAX_ID = np.iinfo(np.int64).max
_TERMS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"


class BM25(NamedTuple):
    """BM25 in fixed-point arithmetic, so that scores do not depend on summation order.

    `saturation` is the standard k1 in tenths, and `length_percent` is the standard b in hundredths.
    """

    saturation: int = 20
    length_percent: int = 50

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Compute each term's IDF weight, in thousandths, from its document frequency."""
        ratios = ((2 * n_documents + 2) / (2 * n + 1) for n in doc_freqs.tolist())
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_lengths: np.ndarray,
        n_documents: int,
        n_terms: int,
    ) -> np.ndarray:
        """Compute the saturated, length-normalized term frequencies, in millionths."""
        # For a long text in a large corpus, this product overflows 64 bits but the quotient fits.
        runs = run_offsets(doc_lengths)
        products = doc_lengths[runs[:-1]].astype(object) * (
            self.length_percent * n_documents
        )
        relative_lengths = np.repeat(
            (products // n_terms).astype(np.int64), np.diff(runs)
        )
        length_norm = self.saturation * (100 - self.length_percent + relative_lengths)
        return 10**9 * term_freqs // (1000 * term_freqs + length_norm)


class _ItemBlock(NamedTuple):
    """A block of items and the distinct terms in their texts."""

    ids: tuple
    texts: pa.Array
    vocabulary: pa.Array


class _CorpusStats(NamedTuple):
    """Corpus statistics for a vocabulary.

    `counts` holds the checkpointed term counts of documents that contain a vocabulary term.
    `n_holders` is each term's document frequency. `totals` is the number of documents with at least
    one term, in the vocabulary or not, and their total length in terms.
    """

    vocabulary: pa.Array
    counts: DataFrame
    n_holders: np.ndarray
    totals: tuple[int, int]


class _Floors(NamedTuple):
    """A lower bound on each item's kth result, as a score and a tie-breaking document id."""

    scores: np.ndarray
    ids: np.ndarray

    def raised_to(self, kth_results: pa.Table) -> "_Floors":
        scores = self.scores.copy()
        ids = self.ids.copy()
        item_indices = kth_results["item_no"].to_numpy()
        scores[item_indices] = kth_results["score"].to_numpy()
        ids[item_indices] = kth_results["doc_id"].fill_null(_MAX_ID).to_numpy()
        return _Floors(scores, ids)

    def are_reached(self, pairs: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the pairs that meet their lower bound, breaking score ties by id.

        Assumes that no pair scores below its bound.
        """
        item_indices = pairs["item_no"].to_numpy()
        ids = pairs["doc_id"].fill_null(_MAX_ID).to_numpy()
        return (pairs["score"].to_numpy() > self.scores[item_indices]) | (
            ids <= self.ids[item_indices]
        )


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = TOP_DOCUMENTS, scoring: BM25 = BM25()
) -> DataFrame:
    """Return `item_id`, 1-based `rank`, `doc_id` and `score` for each item's top `k` documents.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Repeated
    terms in an item count once. Statistics cover all documents with at least one term. Only
    positive scores are ranked, and ties are broken by id, with nulls last.

    A null or empty text has no terms and never matches. Duplicate documents are counted separately.
    Each distinct (id, text) pair is an item and is ranked independently. Other columns are ignored;
    if either input is empty, so is the output.
    Long texts are never truncated; each must fit in one task's memory with its working arrays.
    """
    if k < 1 or scoring.saturation < 0 or not 0 <= scoring.length_percent <= 100:
        raise ValueError(
            "k must be positive, saturation not negative, and a percentage 0 to 100."
        )
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    results = create_table_from_rows(
        spark, f"item_id {id_type}, rank int, doc_id long, score long", []
    )
    results_path = scratch_path(spark, "ranking")
    blocks = (block for block in _iter_item_blocks(items) if len(block.vocabulary))
    while pass_blocks := list(islice(blocks, BLOCKS_PER_PASS)):
        corpus = _build_corpus_stats(
            docs, pa.concat_arrays([b.vocabulary for b in pass_blocks]).unique()
        )
        for block in pass_blocks:
            id_lookup = create_table_from_rows(
                spark, f"item_no long, item_id {id_type}", enumerate(block.ids)
            )
            ranked = _rank_block(corpus, block, k, scoring).join(
                F.broadcast(id_lookup), "item_no"
            )
            ranked.select(results.columns).write.mode("append").parquet(results_path)
        results = spark.read.schema(results.schema).parquet(results_path)
    return results


def compute_term_counts(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[Vectors, np.ndarray]:
    """Return each text's term frequencies and its length, including out-of-vocabulary terms."""
    tokens, offsets = tokenize_texts(texts, STRIP_PUNCTUATION_TABLE)
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
    packed_keys = np.sort(
        (offsets_to_segment_ids(offsets) << 32 | term_ids)[term_ids >= 0]
    )
    runs = run_offsets(packed_keys)
    packed_keys = packed_keys[runs[:-1]]
    starts = np.searchsorted(packed_keys, np.arange(len(offsets)) << 32)
    return Vectors(packed_keys & 0xFFFFFFFF, np.diff(runs), starts), np.diff(offsets)


def _iter_item_blocks(items: DataFrame) -> Iterator[_ItemBlock]:
    """Yield the distinct items in blocks that exceed `ITEM_BLOCK_BYTES` by at most one item."""

    def build_block(rows: list) -> _ItemBlock:
        ids, strings = zip(*rows)
        texts = pa.array(strings)
        return _ItemBlock(
            ids, texts, tokenize_texts(texts, STRIP_PUNCTUATION_TABLE)[0].unique()
        )

    rows, n_bytes = [], 0
    for item in checkpoint_to_parquet(
        items.select("item_id", text_or_empty()).distinct(), "items"
    ).toLocalIterator():
        rows.append(item)
        n_bytes += _ITEM_BYTES + len(f"{item.item_id}{item.text}".encode())
        if n_bytes >= ITEM_BLOCK_BYTES:
            yield build_block(rows)
            rows, n_bytes = [], 0
    if rows:
        yield build_block(rows)


def _rank_block(
    corpus: _CorpusStats, block: _ItemBlock, k: int, scoring: BM25
) -> DataFrame:
    """Return the top `k` documents for each `item_no` in a block."""
    spark = corpus.counts.sparkSession
    totals = corpus.totals
    n_coordinates = len(block.vocabulary)
    corpus_term_ids = pc.index_in(block.vocabulary, corpus.vocabulary).to_numpy()
    weights = scoring.weights(corpus.n_holders[corpus_term_ids], totals[0])
    queries, n_terms = compute_term_counts(block.texts, block.vocabulary)
    item_indices = np.flatnonzero(n_terms)
    weighted_queries = queries._replace(values=weights[queries.coordinates]).take(
        item_indices
    )
    get_item_tree = cache_per_worker(spark, _build_item_tree, *weighted_queries)
    term_mapping = (
        pc.index_in(corpus.vocabulary, block.vocabulary).fill_null(-1).to_numpy()
    )
    broadcast_mapping = spark.sparkContext.broadcast(term_mapping)

    def compute_impacts(batch: pa.RecordBatch) -> tuple[Vectors, pa.Array]:
        """Return the impact vectors and ids of documents that contain a term from this block."""
        (terms, offsets), (counts, _) = to_values(batch["terms"]), to_values(
            batch["counts"]
        )
        block_term_ids = broadcast_mapping.value[terms]
        matched = np.flatnonzero(block_term_ids >= 0)
        doc_indices = offsets_to_segment_ids(offsets)[matched]
        doc_lengths = batch["n_terms"].to_numpy()[doc_indices]
        starts = run_offsets(doc_indices)
        impacts = scoring.impacts(
            counts[matched].astype(np.int64), doc_lengths, *totals
        )
        return Vectors(block_term_ids[matched], impacts, starts), batch["doc_id"].take(
            doc_indices[starts[:-1]]
        )

    def rank_top_k(term_counts: DataFrame, lower_bounds: _Floors) -> DataFrame:
        def create_search() -> TopKSearch:
            return TopKSearch(
                get_item_tree(), n_coordinates, k, lower_bounds.scores[item_indices]
            )

        candidates = _top_k_per_partition(
            term_counts, create_search, compute_impacts, item_indices, lower_bounds
        )
        return top_k(
            candidates,
            ["item_no"],
            [F.desc("score"), F.asc_nulls_last("doc_id")],
            k,
            "rank",
        )

    lower_bounds = _Floors(
        np.ones(len(block.ids), np.int64), np.full(len(block.ids), _MAX_ID)
    )
    for fraction in _sample_fractions(totals[0], k):
        sample_ranking = rank_top_k(
            corpus.counts.sample(fraction, seed=0), lower_bounds
        )
        lower_bounds = lower_bounds.raised_to(
            sample_ranking.filter(F.col("rank") == k).toArrow()
        )
    return rank_top_k(corpus.counts, lower_bounds)


def _sample_fractions(n_documents: int, k: int) -> list[float]:
    """Return geometrically increasing sample fractions, ending at `SAMPLE_SHARE`.

    Smaller fractions are included only if they are expected to yield at least `4 * k` documents.
    """
    fractions = [SAMPLE_SHARE]
    while fractions[0] / SAMPLE_GROWTH * n_documents >= 4 * k:
        fractions.insert(0, fractions[0] / SAMPLE_GROWTH)
    return fractions


def _build_item_tree(*vectors: np.ndarray) -> MaxTree:
    return MaxTree(Vectors(*vectors), ITEM_FANOUT)


def _build_corpus_stats(docs: DataFrame, vocabulary: pa.Array) -> _CorpusStats:
    """Scan the texts once, checkpoint their term counts and aggregate the corpus statistics."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (*entries, offsets), n_terms = compute_term_counts(
                batch["text"], broadcast_vocabulary.value
            )
            terms, counts = (
                from_values(values.astype(np.int32), offsets) for values in entries
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_terms": n_terms,
                    "terms": terms,
                    "counts": counts,
                }
            )

    texts = docs.select(doc_id(), text_or_empty())
    term_counts = checkpoint_to_parquet(
        map_slices(texts, "text", count_terms, _TERMS_SCHEMA), "term-counts"
    )
    totals = tuple(
        term_counts.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    )
    doc_freq_table = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    return _CorpusStats(
        vocabulary, term_counts.filter(F.size("terms") > 0), doc_freqs, totals
    )


def _top_k_per_partition(
    term_counts: DataFrame,
    create_search: Callable[[], TopKSearch],
    compute_impacts: Callable[[pa.RecordBatch], tuple[Vectors, pa.Array]],
    item_indices: np.ndarray,
    lower_bounds: _Floors,
) -> DataFrame:
    """Return each partition's top (`item_no`, `doc_id`, `score`) rows that meet `lower_bounds`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = create_search()
        for batch in batches:
            doc_vectors, ids = compute_impacts(batch)
            if doc_vectors.size:
                labels = np.column_stack(
                    [np.asarray(ids.is_null()), ids.fill_null(0).to_numpy()]
                )
                searcher.search(doc_vectors, labels)
        if (best := searcher.best()) is not None:
            items, scores, labels = best
            ids = pa.array(labels[:, 1], mask=labels[:, 0] > 0)
            pairs = pa.record_batch(
                {"item_no": item_indices[items], "doc_id": ids, "score": scores}
            )
            yield pairs.filter(lower_bounds.are_reached(pairs))

    schema = "item_no long, doc_id long, score long"
    return map_slices(term_counts, "terms", search_partition, schema, BATCH_TERMS)
