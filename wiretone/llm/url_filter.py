"""URL filtering with host and path allow/block rules, implemented as a sort-merge range join.

A host's sort key is its labels reversed, each followed by a dot: `com.example.www.`. A domain and
all its subdomains then share a key prefix, so each rule covers an interval of keys, and any two
intervals are either nested or disjoint. Rules and URLs are sorted together and matched in a single
scan that keeps a stack of the open intervals.

Keys are range-partitioned into roughly equal URL counts; a hot host spans several ranges. Each rule
is replicated to every range its interval overlaps. The rules are therefore never broadcast, and a
task holds only the rules for one host and its parent domains at a time.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.llm.rows import text_or_empty

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_RANGE = 64
_MAX_BOUND_LENGTH = 256


class _Rule(NamedTuple):
    """A URL rule. When several match, the greatest in tuple order takes precedence."""

    length: int
    host_length: int
    blocks: bool
    name: str


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and `verdict` for each page.

    `pages` has `page_id` and `url`. The host runs from the first `://` to the next `/`, `?` or
    `#`, is ASCII-lowercased, and includes any port or username. The path runs from there to `?` or
    `#`. A rule has a `host`, `path` and `verdict`, and matches URLs on that host or its subdomains
    whose path starts with the rule's path. The longest rule takes precedence; ties go to the longer
    host, then to the block rule. With no match, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` gets an empty host and path and matches no rule. A rule with a
    null path matches every path. Rules with no host, or a verdict other than allow or block, are
    ignored. Every row is classified regardless of its ID. Extra columns are ignored, and empty
    input gives empty output. Long URLs are never truncated; they only need to fit in task memory.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW!r} or {BLOCK!r}.")
    host, path = (
        F.regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    urls = _with_sort_key(pages, host, path, "page_id")
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    intervals = _with_sort_key(
        valid_rules, text_or_empty("host"), text_or_empty("path"), "verdict"
    ).distinct()

    bounds = _sample_range_bounds(urls)
    first_range, last_range = (
        _make_range_id_udf(bounds, bisect) for bisect in (bisect_left, bisect_right)
    )
    # "/" follows "." in ASCII, so this is the exclusive upper bound of a rule's interval.
    interval_end = F.concat(F.left("key", F.length("key") - 1), F.lit("/"))
    salt = F.pmod(
        F.xxhash64("page_id", "path"), last_range("key") - first_range("key") + 1
    )
    urls_and_rules = urls.withColumn("range", first_range("key") + salt).unionByName(
        intervals.withColumn(
            "range", F.explode(F.sequence(first_range("key"), last_range(interval_end)))
        ),
        allowMissingColumns=True,
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _match_sorted_urls(batches, default)

    sorted_df = urls_and_rules.repartition(
        len(bounds) + 1, "range"
    ).sortWithinPartitions("key", F.isnull("verdict"))
    schema = urls.select("page_id", "host", "path").schema
    return sorted_df.mapInArrow(
        match_partition, schema.add("rule", "string").add("verdict", "string")
    )


def _with_sort_key(
    df: DataFrame, host: Column, path: Column, keep_col: str
) -> DataFrame:
    lowercase_host = F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    return df.select(
        keep_col, lowercase_host.alias("host"), path.alias("path")
    ).withColumn("key", key)


def _sample_range_bounds(urls: DataFrame) -> list[str]:
    """Sample sorted bounds that split the URLs evenly. They affect load balancing, not results."""
    n_ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = urls.sample(
        min(n_ranges * _SAMPLES_PER_RANGE / max(urls.count(), 1), 1.0), seed=0
    )
    keys = sampled.select(F.substring("key", 1, _MAX_BOUND_LENGTH)).collect()
    return sorted(key for (key,) in keys)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _make_range_id_udf(bounds: list[str], bisect):
    def find_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array([bisect(bounds, key) for key in keys.to_pylist()], pa.int64())

    return F.arrow_udf(find_range_ids, "long")


def _match_sorted_urls(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules. Input must be sorted by key, with each key's rules before its URLs."""
    # One frame per open interval: (key, {path length: {path: rule}}).
    stack: list[tuple[str, dict[int, dict[str, _Rule]]]] = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is None:
                candidates = (
                    rules_by_path.get(path[:n])
                    for _, frame in stack
                    for n, rules_by_path in frame.items()
                )
                best_matches.append(max(filter(None, candidates), default=None))
                continue
            if not stack or stack[-1][0] != key:
                stack.append((key, {}))
            rules_by_path = stack[-1][1].setdefault(len(path), {})
            rule = _Rule(len(host + path), len(host), verdict == BLOCK, host + path)
            rules_by_path[path] = max(rule, rules_by_path.get(path, rule))

        rule_names = [rule.name if rule else None for rule in best_matches]
        verdicts = [
            (BLOCK if rule.blocks else ALLOW) if rule else default
            for rule in best_matches
        ]
        yield (
            batch.filter(batch["verdict"].is_null())
            .select(["page_id", "host", "path"])
            .append_column("rule", pa.array(rule_names, pa.string()))
            .append_column("verdict", pa.array(verdicts, pa.string()))
        )
