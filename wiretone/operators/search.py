"""Full-text article search: inverted index, BM25 ranking and phrase matching."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions import text
from wiretone.functions.columns import with_pushdown_barrier, rounded_sort_key
from wiretone.operators.joins import broadcast_or_salted_join
from wiretone.operators.ordered import with_running_sums, top_k
from wiretone.operators.words import explode_words, with_value_counts
from wiretone.workspace import checkpoint, checkpoint_to_parquet

INDEX_SHARDS = 64

_MAX_PUSHDOWN_WORDS = 1000

# collect_list sorts one row per word occurrence, which takes about 10x the size of the input text.
_TEXT_BYTES_PER_TASK = 8 << 20


def build_index_blocks(
    articles: DataFrame, block_size: int = 1000, range_bits: int = 16
) -> DataFrame:
    """Build each word's posting list, sorted by id, in full blocks of `article_ids` and `freqs`.

    Postings are first collected per range of `2 ** range_bits` ids. Block boundaries are derived
    from the lengths of these partial lists, so no task handles a common word's entire posting list.
    The number of tasks that build the lists depends on the text size, not on the input splits.
    """
    keys = ["word", "id_range"]
    occurrences = (
        explode_words(_repartition_by_size(articles), "body", ["article_id"])
        .groupBy("word", F.shiftright("article_id", range_bits).alias("id_range"))
        .agg(F.collect_list("article_id").alias("ids"))
    )
    # Two numeric arrays take half the space of one array of structs.
    array_cols = {
        "article_ids": F.col("tally.article_id"),
        "freqs": F.col("tally.freq"),
    }
    counts = with_value_counts(
        occurrences, F.col("ids"), keys, "article_id"
    ).withColumns(array_cols)
    postings = checkpoint_to_parquet(
        counts.select(*keys, *array_cols, F.array_size("tally").alias("length")),
        "postings",
    )
    end_offsets = with_running_sums(
        postings.drop(*array_cols), ["word"], ["id_range"], {"end": F.col("length")}
    )

    start_offset = F.col("end") - F.col("length")
    block_no = F.col("block_no")
    block_nos = F.sequence(
        F.floor(start_offset / block_size) + 1, F.ceil(F.col("end") / block_size)
    )
    slice_offset = F.greatest((block_no - 1) * block_size - start_offset, F.lit(0))
    slice_length = block_no * block_size - start_offset - slice_offset
    slice_args = (slice_offset + 1).cast("int"), slice_length.cast("int")
    block_slice = F.struct(
        *(F.slice(name, *slice_args).alias(name) for name in array_cols)
    )
    return (
        postings.drop("length")
        .join(end_offsets, keys)
        .withColumn("block_no", F.explode(block_nos))
        # Slice before grouping, or the aggregation would sort a full list for every block.
        .select("word", block_no, block_slice.alias("piece"))
        .groupBy("word", block_no)
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .select(
            "word",
            block_no,
            *(F.flatten(f"pieces.{name}").alias(name) for name in array_cols),
        )
    )


def write_index(blocks: DataFrame, path: str) -> DataFrame:
    """Write index blocks partitioned by `shard` and sorted by word, and return the stored index.

    `blocks` comes from `build_index_blocks`. A shard skewed by a common word is written by
    multiple tasks.
    """
    sharded = blocks.withColumn("shard", _shard_id())
    sorted_blocks = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "word", "block_no"
    )
    sorted_blocks.write.partitionBy("shard").parquet(path)
    return blocks.sparkSession.read.schema(sharded.schema).parquet(path)


def articles_with_all_words(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Query a stored index for the articles containing every word of each `phrase`, in any order.

    `n_hits` counts the occurrences of these words in the article. For up to 1,000 words, a filter
    is pushed down to the scan to prune shards and skip the Parquet pages of other words.
    """
    terms = _extract_search_terms(phrases)
    query_words = (
        terms.select("word", _shard_id()).distinct().take(_MAX_PUSHDOWN_WORDS + 1)
    )
    if len(query_words) <= _MAX_PUSHDOWN_WORDS:
        word_shards = dict(query_words)
        index = index.filter(
            F.col("shard").isin(*word_shards.values())
            & F.col("word").isin(*word_shards)
        )
    postings = F.inline(F.arrays_zip("article_ids", "freqs")).alias(
        "article_id", "freq"
    )
    return (
        broadcast_or_salted_join(index, terms, ["word"], ["block_no"])
        .select("phrase_id", "n_terms", postings)
        .groupBy("phrase_id", "article_id", "n_terms")
        .agg(F.count("*").alias("n_found"), F.sum("freq").alias("n_hits"))
        .filter(F.col("n_found") == F.col("n_terms"))
        .select("phrase_id", "article_id", "n_hits")
    )


def rank_articles(
    articles: DataFrame,
    phrases: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top `k` articles by BM25 `relevance` for the words of each `phrase`."""
    terms = _extract_search_terms(phrases)
    query_words = checkpoint(
        terms.select("word", F.lit(True).alias("wanted")).distinct()
    )

    # Scan the text once, keeping query words plus each article's first word for corpus statistics.
    is_first = F.col("position") == 0
    words = (
        articles.select(
            "article_id", with_pushdown_barrier(words=text.extract_words("body"))
        )
        .withColumn("length", F.array_size("words"))
        .select("article_id", "length", F.posexplode("words").alias("position", "word"))
    )
    flagged = broadcast_or_salted_join(
        words, query_words, ["word"], ["article_id"], "left"
    )
    filtered = checkpoint(flagged.filter(F.col("wanted") | is_first))
    n_articles, mean_length = (
        filtered.filter(is_first).agg(F.count("*"), F.avg("length")).first()
    )

    postings = filtered.filter("wanted").groupBy("word", "article_id", "length").count()
    doc_freq = F.count("*")
    idf = F.log(1 + (n_articles - doc_freq + 0.5) / (doc_freq + 0.5))
    weighted_terms = checkpoint(
        postings.groupBy("word").agg(idf.alias("idf")).join(terms, "word")
    )

    freq = F.col("count")
    length_norm = k1 * (1 - b + b * F.col("length") / F.lit(mean_length).cast("double"))
    scores = (
        broadcast_or_salted_join(postings, weighted_terms, ["word"], ["article_id"])
        .groupBy("phrase_id", "article_id")
        .agg(
            F.sum(F.col("idf") * (k1 + 1) * freq / (freq + length_norm)).alias(
                "relevance"
            )
        )
    )
    order_by = [rounded_sort_key("relevance", 9).desc(), "article_id"]
    ranked = top_k(scores, ["phrase_id"], order_by, k, "hit_rank")
    return ranked.select("phrase_id", "hit_rank", "article_id", "relevance")


def _repartition_by_size(articles: DataFrame) -> DataFrame:
    """Range-partition article bodies by id, choosing the partition count from their total size."""
    bodies = articles.select("article_id", "body").dropna()
    n_bytes = bodies.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parallelism = articles.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_bytes / _TEXT_BYTES_PER_TASK))
    return bodies.repartitionByRange(n_partitions, "article_id")


def _shard_id() -> Column:
    return F.pmod(F.hash("word"), F.lit(INDEX_SHARDS))


def _extract_search_terms(phrases: DataFrame) -> DataFrame:
    """Return one row per phrase and distinct `word`, with the phrase's distinct word count."""
    words = F.array_distinct(text.extract_words("phrase"))
    n_terms = F.array_size(words).alias("n_terms")
    return phrases.select("phrase_id", n_terms, F.explode(words).alias("word"))


class PhraseFinder:
    """Finds occurrences of each `phrase` as a sequence of consecutive tokens in a text.

    Texts are joined to phrases on the first token, then filtered by comparing the following tokens.
    Stop words count as tokens. A phrase without tokens matches nothing.
    """

    def __init__(self, phrases: DataFrame):
        tokenized = phrases.select(
            "phrase_id", text.extract_tokens("phrase").alias("_phrase")
        )
        non_empty = tokenized.filter(F.array_size("_phrase") > 0)
        self._longest = non_empty.agg(F.max(F.array_size("_phrase"))).first()[0] or 0
        self._phrases = non_empty.withColumn("_token", F.get("_phrase", 0))

    def concordance(
        self, df: DataFrame, column: str, keep_cols: Sequence[str], context: int = 5
    ) -> DataFrame:
        """Return one row per match, with its `token_no` and up to `context` tokens on each side."""
        position = F.col("_position")
        phrase_length = F.array_size("_phrase")
        n_before = F.least(position, F.lit(context))
        token_windows = (
            df.select(
                *keep_cols, with_pushdown_barrier(_tokens=text.extract_tokens(column))
            )
            .select("*", F.posexplode("_tokens").alias("_position", "_token"))
            .select(
                *keep_cols,
                "_position",
                "_token",
                F.slice("_tokens", position - n_before + 1, n_before).alias("_behind"),
                F.slice("_tokens", position + 1, self._longest + context).alias(
                    "_ahead"
                ),
            )
        )
        return (
            broadcast_or_salted_join(
                token_windows, self._phrases, ["_token"], [*keep_cols, "_position"]
            )
            .filter(F.slice("_ahead", 1, phrase_length) == F.col("_phrase"))
            .select(
                "phrase_id",
                *keep_cols,
                (position.cast("long") + 1).alias("token_no"),
                F.array_join("_behind", " ").alias("left_context"),
                F.array_join(F.slice("_ahead", phrase_length + 1, context), " ").alias(
                    "right_context"
                ),
            )
        )

    def mentions(
        self, df: DataFrame, column: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return distinct pairs of `phrase_id` and matching row. `keep_cols` must be a unique key."""
        matches = self.concordance(df, column, keep_cols, context=0)
        return matches.select("phrase_id", *keep_cols).distinct()
