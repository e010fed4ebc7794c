"""Corpus jobs, each applying one operator to a full table with production settings.

Where a job can be expressed in DuckDB SQL, its reference query is defined next to it. The reference
queries assume unique ids.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.llm import (
    alignment,
    byte_bpe,
    quality_classifier,
    quality_rules,
    token_records,
)
from wiretone.llm.decontamination import find_contamination
from wiretone.llm.html_text import extract_main_text
from wiretone.llm.jaccard_join import jaccard_components
from wiretone.llm.lexical_search import rank_documents
from wiretone.llm.line_dedup import dedup_lines
from wiretone.llm.tables import read_table, read_texts
from wiretone.llm.token_counts import count_tokens
from wiretone.llm.tokenizing import tokenizer_path
from wiretone.llm.url_filter import ALLOW, BLOCK, classify_urls
from wiretone.workspace import scratch_path, checkpoint_to_parquet

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
END_ID = 2
TOKEN_LIMIT = 1024
GOOD_SCORE = 0.7
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_LOWERED_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM lines WHERE trimmed <> ''
), windows AS (
    SELECT doc_id, line_no, list(trimmed) OVER (
        PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS content
    FROM filled
), occurrences AS (
    SELECT doc_id, line_no, len(content) = 3
        AND row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1 AS is_later
    FROM windows
), covered AS (
    SELECT doc_id, line_no,
        bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY line_no ROWS 2 PRECEDING) AS goes
    FROM occurrences
), runs AS (
    SELECT *, count(*) FILTER (NOT goes) OVER (PARTITION BY doc_id ORDER BY line_no) AS run
    FROM covered
), spans AS (
    SELECT doc_id, min(line_no)::INT AS start, max(line_no)::INT + 1 AS stop
    FROM runs WHERE goes GROUP BY doc_id, run
), remains AS (
    SELECT l.doc_id, count(*) AS n_lines, count(start) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (start IS NULL), '') AS text
    FROM lines l LEFT JOIN spans s ON l.doc_id = s.doc_id AND line_no >= start AND line_no < stop
    GROUP BY l.doc_id
), removals AS (
    SELECT doc_id, list({'start': start, 'end': stop} ORDER BY start) AS removed
    FROM spans GROUP BY doc_id
)
SELECT doc_id, remains.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
    coalesce(removed, []) AS removed
FROM documents LEFT JOIN remains USING (doc_id) LEFT JOIN removals USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    return dedup_lines(read_texts(spark, data_dir))


def stored_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids as a binary record, then read back and checksum the ids."""
    docs = read_table(spark, data_dir, "documents")
    store_path = scratch_path(spark, "token-records")
    token_records.write_records(docs, store_path, tokenizer_path(TOKENIZER), END_ID)
    return token_records.read_records(spark, store_path, packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on a 75% split of the labels and score all documents."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_texts(spark, data_dir)
    model = quality_classifier.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return quality_classifier.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both results."""
    return encode_with_digests(read_texts(spark, data_dir)).drop("ids")


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS parts FROM documents
), words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY word_no)
    QUALIFY word_no = 1 OR lead(word, 2) OVER w IS NOT NULL
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 90 * (a.size + b.size - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT links.doc_id, reached FROM links JOIN reachable ON reachable.doc_id = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_texts(spark, data_dir)
    return jaccard_components(docs, shingle_words=3, threshold=0.9, count_links=False)


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{ascii_uppercase}', '{ascii_lowercase}') AS host
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, '{ALLOW}') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in `URL_RULES` that matches its URL."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    rules = spark.range(1, numPartitions=1).select(F.inline(F.array(*rule_structs)))
    return classify_urls(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, with cutoffs calibrated per language."""
    docs = read_texts(spark, data_dir)
    cutoffs = quality_rules.calibrate(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.evaluate_rules(docs, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using an empty cache, and flag documents over `TOKEN_LIMIT`."""
    cache_path = scratch_path(spark, "token-counts")
    counts = count_tokens(
        read_texts(spark, data_dir), tokenizer_path(TOKENIZER), cache_path
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_texts(spark, data_dir, "pages"))


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS parts
    FROM (SELECT doc_id, text FROM documents UNION BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, least(len(parts), 10) AS size, unnest(parts) AS word,
        generate_subscripts(parts, 1) AS word_no
    FROM texts
), windows AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS onward
    FROM words
), wanted AS (
    SELECT item_id, size, onward AS passage
    FROM windows WHERE item_id IS NOT NULL AND len(onward) = size
), offered AS (
    SELECT doc_id, word_no, onward[:sizes.size] AS passage
    FROM windows JOIN (SELECT DISTINCT size FROM wanted) sizes ON len(onward) >= sizes.size
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(word_no, word_no + size)) AS hit
    FROM offered JOIN wanted USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(parts) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_texts(spark, data_dir), benchmark)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


RANKED_DOCUMENTS_SQL = rf"""
WITH terms AS MATERIALIZED (
    SELECT doc_id, item_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, item_id, unnest(regexp_extract_all(
            {_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT doc_id, text FROM documents UNION BY NAME SELECT item_id, text FROM benchmark)
    )
    GROUP BY ALL
), held AS (
    SELECT doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY doc_id) AS length, sum(tf) OVER () AS n_terms,
        (SELECT count(DISTINCT doc_id) FROM terms) AS n_documents
    FROM terms WHERE doc_id IS NOT NULL
), scores AS (
    SELECT item_id, held.doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT * ((1000000000 * held.tf)
            // (1000 * held.tf + 20 * (100 - 50 + (50 * length * n_documents) // n_terms)))
    )::BIGINT AS score
    FROM terms JOIN held USING (term) WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and compute corpus-wide link support."""
    count_columns = "n_a", "n_b", "n_groups"
    tokenizer_paths = tokenizer_path(TOKENIZER), tokenizer_path(PIECES)
    docs = alignment.align_tokens(
        read_texts(spark, data_dir),
        *tokenizer_paths,
        [*count_columns, "groups", "links"],
    )
    digest = F.when(F.col("n_groups") > 0, _sha256(F.col("groups"))).otherwise("")
    aligned = checkpoint_to_parquet(
        docs.withColumn("groups_sha256", digest).drop("groups"), "alignment"
    )
    support = alignment.compute_link_support("links", alignment.count_links(aligned))
    n_links = F.size("links").cast("long").alias("n_links")
    return aligned.withColumn("support", support).select(
        "doc_id", *count_columns, n_links, "support.*", "groups_sha256"
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each row's token `ids`, with SHA-256 digests of the ids and of the decoded bytes."""
    return byte_bpe.encode(docs, tokenizer_path(RANKS), and_decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
        "ids",
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
