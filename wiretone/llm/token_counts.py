"""Token counting backed by a persistent cache, so that no text is encoded twice.

The cache key consists of two SHA-256 digests: one of the normalized text and one of the tokenizer
version. Normalization is limited to changes that cannot affect a count: null becomes the empty
string, and invalid UTF-8 bytes become U+FFFD.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.functions.columns import digest
from wiretone.llm.arrays import sliced_udf
from wiretone.llm.rows import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    text_or_empty,
    join_on_doc_key,
    exclude_documents,
)
from wiretone.llm.tokenizing import TokenizerFile, read_tokenizer, broadcast_encoder
from wiretone.operators.joins import salted_join
from wiretone.sinks.tables import AppendTable
from wiretone.workspace import checkpoint_to_parquet


def open_cache(spark: SparkSession, path: str) -> AppendTable:
    """Open the cache at `path`, which need not exist yet. Concurrent writers are not supported."""
    return AppendTable(spark, path, "tokenizer string, content binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and a `cached` flag for each row's full text.

    Each distinct text missing from the cache is encoded once and appended to it. Appends are
    atomic, so partial writes are never visible. Tokenizers can share a cache, and changing the
    tokenizer file or library version invalidates its entries.

    A null or empty text has zero bytes and zero tokens. Every row gets a result, regardless of its
    id. Other columns are ignored, and empty input produces empty output.
    Long texts are never truncated; each must fit in one task's memory with its working arrays.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    cache = open_cache(docs.sparkSession, cache_path)
    tokenizer_version = F.lit(tokenizer.version())

    def read_cached_counts() -> DataFrame:
        return (
            cache.read()
            .filter(F.col("tokenizer") == tokenizer_version)
            .drop("tokenizer")
        )

    text = text_or_empty()
    n_bytes = F.octet_length(text).cast("long").alias("n_bytes")
    doc_digests = checkpoint_to_parquet(
        docs.select(*doc_key_columns(), digest(text).alias("content"), n_bytes),
        "digests",
    )
    distinct_digests = doc_digests.groupBy("content").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("example")
    )
    uncached_digests = distinct_digests.join(
        read_cached_counts(), "content", "left_anti"
    )
    misses = checkpoint_to_parquet(
        uncached_digests.select("content", "example.*"), "misses"
    )
    if not misses.isEmpty():
        counts = _compute_token_counts(
            _select_uncached_docs(docs.select("doc_id", "text"), doc_digests, misses),
            tokenizer,
        )
        cache.append(
            counts.withColumn("tokenizer", tokenizer_version), cache.version() + 1
        )

    miss_flags = misses.select("content", F.lit(True).alias("is_fresh"))
    counts = read_cached_counts().join(miss_flags, "content", "left")
    return salted_join(doc_digests, counts, ["content"], DOC_KEY_COLUMNS).select(
        "doc_id", "n_bytes", "n_tokens", F.isnull("is_fresh").alias("cached")
    )


def _select_uncached_docs(
    docs: DataFrame, doc_digests: DataFrame, misses: DataFrame
) -> DataFrame:
    """Select the representative document for each cache miss.

    Semi-joins on the misses or anti-joins on the remaining keys, whichever set is smaller.
    """
    if 2 * misses.count() <= doc_digests.count():
        return join_on_doc_key(
            docs, misses.select(*DOC_KEY_COLUMNS), "left_semi"
        ).select("row.*")
    return exclude_documents(
        docs,
        checkpoint_to_parquet(
            doc_digests.select(*DOC_KEY_COLUMNS).subtract(
                misses.select(*DOC_KEY_COLUMNS)
            ),
            "hits",
        ),
    )


def _compute_token_counts(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(get_encoder()(texts).offsets), pa.int64())

    texts = docs.select(text_or_empty())
    counts = texts.select(
        digest("text").alias("content"), sliced_udf(count_batch_tokens, "long")("text")
    )
    # Deduplicate, since a representative document may appear in the input more than once.
    return counts.toDF("content", "n_tokens").distinct()
