"""Tests for large-scale code paths, forced on small inputs, and for physical query plans."""

import random
import re
from collections import Counter
from itertools import accumulate, pairwise
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tests import brute_force as plain
from tests import samples
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.odd_rows import EdgeCaseGenerator
from tests.samples import write_folder
from wiretone.operators import scoring, sketches
from wiretone.operators.graphs import connected_components
from wiretone.operators.joins import (
    WordJoin,
    broadcast_if_small,
    broadcast_or_salted_join,
)
from wiretone.operators.linear_systems import conjugate_gradient
from wiretone.operators.ordered import with_running_sums, top_k, with_previous_row
from wiretone.operators.records import (
    article_columns,
    closed_records,
    filter_complete_articles,
    extract_fields,
    numbered_records,
)
from wiretone.operators.scoring import Scorer
from wiretone.operators.search import (
    articles_with_all_words,
    build_index_blocks,
    write_index,
)
from wiretone.operators.vocabulary import compare_raw_and_clean_counts
from wiretone.operators.words import count_words
from wiretone.plans.sentiment import score_articles
from wiretone.session import temporary_settings
from wiretone.sources import streamed
from wiretone.sources.archive import FileArchive, LineArchive
from wiretone.sources.tables import read_table
from wiretone.workspace import CHECKPOINT_SETTING, scratch_path, get_checkpoint_dir


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing and auto-broadcast, so small shuffles keep all eight partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(df):
    """Return the column names of each shuffle in the physical plan, excluding reused exchanges."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        children = node.children()
        for index in range(children.size()):
            yield from walk_plan(children.apply(index))

    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return list(walk_plan(df.select("*")._jdf.queryExecution().executedPlan()))


def test_running_sums_and_previous_rows_span_partitions(table, many_partitions):
    groups = {"hot": range(-100, 200, 3), "single": [5], "small": [1, 2]}
    df = table(
        "key string, n bigint", *((key, n) for key in groups for n in groups[key])
    )

    sums_df = with_running_sums(df, ["key"], ["n"], {"total": F.col("n")})
    expected_sums = [
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, accumulate(values))
    ]
    assert_rows_equal(sums_df, expected_sums)

    lagged_df = with_previous_row(df, ["key"], ["n"], ["n"])
    expected_pairs = [
        (key, *pair)
        for key, values in groups.items()
        for pair in pairwise([None, *values])
    ]
    assert_rows_equal(
        lagged_df.select("key", F.col("previous.n").alias("before"), "n"),
        expected_pairs,
    )


def test_index_blocks_are_full_across_id_ranges(table, many_partitions):
    ids = sorted(random.Random(1).sample(range(-60, 60), 50)) + [2**62]
    articles = table(
        "article_id bigint, body string", *((n, "oil " * (1 + n % 3)) for n in ids)
    )
    blocks = [ids[start : start + 3] for start in range(0, len(ids), 3)]
    expected = [
        ("oil", block_no, block, [1 + n % 3 for n in block])
        for block_no, block in enumerate(blocks, 1)
    ]
    assert_rows_equal(
        build_index_blocks(articles, block_size=3, range_bits=4), expected
    )


def test_connected_components_on_long_chain_and_star(table):
    chain = random.Random(2).sample(range(100, 300), 200)
    edges = [*pairwise(chain), *((50, leaf) for leaf in range(10, 50)), (7, 7)]
    expected = [
        *((node, 100) for node in chain),
        *((node, 10) for node in range(10, 51)),
        (7, 7),
    ]
    assert_rows_equal(connected_components(table("a int, b int", *edges)), expected)


def test_only_tables_under_size_limit_are_broadcast(table, many_partitions, plan_of):
    df = table("word string", ("x" * 500,))
    assert "BroadcastHashJoin" in plan_of(df.join(broadcast_if_small(df, 1000), "word"))
    assert "Broadcast" not in plan_of(df.join(broadcast_if_small(df, 400), "word"))


def test_large_vocabulary_broadcasts_only_frequent_words(
    table, many_partitions, plan_of
):
    word_counts = {"hot": 60, "x" * 100: 30, **{f"rare{n}": 1 for n in range(30)}}
    words = list(Counter(word_counts).elements())
    occurrences = table("word string", *((word,) for word in [*words, "unknown"]))
    vocabulary = table("word string, n bigint", *word_counts.items())
    joined_df = WordJoin(vocabulary, "n", limit=500)(occurrences, vocabulary)
    plan = plan_of(joined_df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert_rows_equal(joined_df, [(word, word_counts[word]) for word in words])


def test_prepared_occurrences_are_not_reshuffled(table, many_partitions):
    word_counts = {"hot": 60, **{f"rare{n}": 1 for n in range(30)}}
    words = list(Counter(word_counts).elements())
    occurrences = table("edge_no int, word string", *enumerate(words))
    vocabulary = table("word string, n bigint", *word_counts.items())
    with WordJoin(vocabulary, "n", limit=500).prepared(occurrences) as join:
        assert_rows_equal(
            join(vocabulary),
            [(word, n, word_counts[word]) for n, word in enumerate(words)],
        )
        assert get_shuffled_columns(join(vocabulary)) == [{"word", "n"}]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(table, many_partitions, how):
    keys = ["hot"] * 4000 + ["rare", "unknown", None]
    skewed_df = table("n int, key string", *enumerate(keys))
    lookup = {"hot": 1, "rare": 2, "unused": 3}
    lookup_df = table("key string, value int", *lookup.items())
    joined_df = broadcast_or_salted_join(
        skewed_df, lookup_df, ["key"], ["n"], how, limit=0
    )
    retained_rows = [
        (n, key) for n, key in enumerate(keys) if key in lookup or how == "left"
    ]
    expected = [(key, n, lookup.get(key)) for n, key in retained_rows]
    assert_rows_equal(joined_df, expected)
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1200
    )


def test_file_contents_are_not_copied_or_shuffled(spark, tmp_path, many_partitions):
    archive = FileArchive(spark, write_folder(tmp_path / "in", samples.FILES))
    unnumbered_df = closed_records(archive)
    numbered_df = numbered_records(archive)
    assert get_shuffled_columns(unnumbered_df) == []
    assert not any(
        {"record", "value"} & columns for columns in get_shuffled_columns(numbered_df)
    )
    for df in (unnumbered_df, numbered_df):
        file_names = {unquote(path).rpartition("/")[2] for path in df.inputFiles()}
        assert file_names == set(samples.FILES)


def test_regular_file_contents_bypass_python_udfs(
    spark, tmp_path, monkeypatch, plan_of
):
    # The files are large enough to be probed for a long preamble, but their records start early.
    monkeypatch.setattr(streamed, "LONG_PREAMBLE", 50)
    archive = FileArchive(spark, write_folder(tmp_path / "in", samples.FILES))
    articles = filter_complete_articles(
        archive.unnumbered_records(**article_columns(archive.tags))
    )
    for df in (closed_records(archive), articles):
        (udf_node,) = re.findall(r"\w*(?:Python|Arrow|Pandas).*", plan_of(df))
        assert set(re.findall(r"(\w+)#\d", udf_node)) == {
            "_split",
            "_uri",
            "pythonUDF0",
        }
    assert not re.search("Python|Arrow|Pandas", plan_of(numbered_records(archive)))


def test_archive_lines_are_shuffled_once_for_words_and_records(
    spark, sample_dir, many_partitions
):
    archive = LineArchive(read_table(spark, sample_dir, "archive_lines"))
    shuffles = get_shuffled_columns(compare_raw_and_clean_counts(archive))
    # Lines are shuffled either as a column or in the buffer of the aggregate that concatenates them.
    assert (
        sum(
            "block_no" in columns and bool({"line_text", "buf"} & columns)
            for columns in shuffles
        )
        == 1
    )


def test_search_reads_only_shards_for_query_words(table, tmp_path):
    articles = table(
        "article_id bigint, body string", (1, "oil tin gas zinc lead"), (2, "oil oil")
    )
    index = write_index(build_index_blocks(articles), str(tmp_path / "index"))
    (shard,) = index.where("word = 'oil'").select("shard").first()
    files = tmp_path.glob("index/*/*.parquet")
    other_shard_files = [file for file in files if file.parent.name != f"shard={shard}"]
    assert other_shard_files
    for file in other_shard_files:
        # Corrupt the file so that the search fails unless its shard is pruned.
        file.write_bytes(b"damaged")
    phrases = table("phrase_id bigint, phrase string", (7, "Oil"))
    assert_rows_equal(articles_with_all_words(index, phrases), [(7, 1, 1), (7, 2, 2)])


def test_scoring_implementations_agree(table, lexicon, scorer):
    titles = [EdgeCaseGenerator(seed % 50).text() + "." for seed in range(60)]
    articles = table(
        "article_id bigint, title string", *enumerate([*titles, " ", None])
    )
    weights = dict(collect_sorted_rows(lexicon))
    expected = [
        (key, *plain.explain(title, weights)) for key, title in enumerate(titles)
    ]
    assert_rows_equal(score_articles(articles, scorer), expected)
    assert_rows_equal(
        score_articles(articles, Scorer(lexicon, inline_words=3)), expected
    )

    keys = ["article_id"]
    matches = scoring.match_lexicon(
        scoring.bag_of_words(articles, "title", keys), lexicon
    )
    scored_df = scoring.matched_words(matches, keys).join(
        scoring.sentiment_score(matches, keys), keys
    )
    assert_rows_equal(scoring.label_polarity(scored_df), expected)

    negated_scorer = Scorer(lexicon.withColumn("weight", -F.col("weight")))
    negated_scores = [(key, -score) for key, _, score, _ in expected]
    assert_rows_equal(
        score_articles(articles, negated_scorer).select("article_id", "score"),
        negated_scores,
    )


def test_bag_as_map(table):
    bag = scoring.bag_of_words(
        table("key int, title string", (1, "Up, up 1987")), "title", ["key"]
    )
    assert_rows_equal(scoring.bag_as_map(bag, ["key"]), [(1, [("", 1), ("up", 2)])])


def test_estimates_vocabulary_from_word_sample(spark, sample_dir):
    articles = read_table(spark, sample_dir, "news_articles")
    counts = [freq for _, freq in collect_sorted_rows(count_words(articles, "body"))]
    [(_, _, hapax_count)] = collect_sorted_rows(
        sketches.estimate_vocabulary(articles, "body", len(counts) // 5)
    )
    assert hapax_count == pytest.approx(counts.count(1), abs=0.05 * len(counts))


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, many_partitions):
    row_id = F.col("id")
    rare_word = F.concat(
        F.lit("zz"), F.translate(row_id.cast("string"), "0123456789", "abcdefghij")
    )
    word = (
        F.when(row_id % 1000 == 0, "frequent")
        .when(row_id % 1300 == 1, "almost")
        .otherwise(rare_word)
    )
    texts = spark.range(500_000, numPartitions=2).select(word.alias("text"))
    [(frequent_word, estimate, total)] = collect_sorted_rows(
        sketches.frequent_words(texts, "text")
    )
    assert (frequent_word, total) == ("frequent", 500_000)
    assert estimate == pytest.approx(500, abs=0.0001 * total)
    assert_rows_equal(
        sketches.frequent_words(texts.limit(1), "text"), [("frequent", 1, 1)]
    )


def test_conjugate_gradient_raises_if_not_converged(table):
    system = table("word string, target double, scale double", ("a", 1.0, 1.0))
    with pytest.raises(ArithmeticError):
        conjugate_gradient(
            system, lambda v: v.selectExpr("word", "value AS product"), 1e-9, 1
        )


def test_scoring_plan_has_no_shuffle_python_udf_or_body_column(
    spark, sample_dir, scorer, plan_of
):
    scored_df = score_articles(read_table(spark, sample_dir, "news_articles"), scorer)
    plan = plan_of(scored_df.where(F.col("polarity") == "Negative"))
    assert "Exchange" not in plan and "Python" not in plan and "body" not in plan
    assert plan.count("regexp_replace") == 1


def test_filtering_on_fields_does_not_reparse_them(spark, sample_dir, plan_of):
    messages = read_table(spark, sample_dir, "wire_messages")
    plan = plan_of(
        filter_complete_articles(extract_fields(messages, "markup", ["message_id"]))
    )
    assert "Exchange" not in plan and plan.count("</BODY>") == 1


def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    articles = read_table(spark, sample_dir, "news_articles")
    plan = plan_of(top_k(articles, ["feed"], ["article_id"], 3, "rank"))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_scratch_path_uses_shared_checkpoint_dir():
    def make_fake_session(settings):
        context = SimpleNamespace(
            master="yarn",
            applicationId="app",
            getCheckpointDir=lambda: None,
            setCheckpointDir=len,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    path = scratch_path(
        make_fake_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "counts"
    )
    assert path.startswith("hdfs:///shared/wiretone-app/counts-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_fake_session({}))
