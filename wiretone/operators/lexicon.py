"""Parse and edit the positive and negative word lists, and build the `word`/`weight` lexicon.

`entries` DataFrames have `list_name` and `entry` columns. Entries are compared verbatim.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretone.functions.text import is_matchable
from wiretone.operators.ordered import top_k

POSITIVE_LIST = "positive"
NEGATIVE_LIST = "negative"
LIST_NAMES = (POSITIVE_LIST, NEGATIVE_LIST)

# Number of header lines before the first entry in a word list file.
HEADER_LINES = 35

ADD = "add"
REMOVE = "remove"


def parse_list_entries(lines: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Return `list_name`, `line_no` and `entry` for each line after a list's header."""
    list_lines = lines.filter(F.col("list_name").isin(*LIST_NAMES))
    join_keys = ["list_name", "line_no"]
    # Safe to broadcast: at most `header_lines` rows for each of the two lists.
    headers = top_k(
        list_lines.select(*join_keys),
        ["list_name"],
        ["line_no"],
        header_lines,
        "position",
    )
    entries = list_lines.join(F.broadcast(headers), join_keys, "left_anti")
    return entries.select(*join_keys, F.col("line_text").alias("entry"))


def build_lexicon(entries: DataFrame) -> DataFrame:
    """Return each distinct non-empty `word` with `weight` 1 or -1. A word on both lists gets 1."""
    weight = F.when(_is_positive_entry(), 1).otherwise(-1)
    words = entries.filter(F.col("entry") != "").groupBy(F.col("entry").alias("word"))
    return words.agg(F.max(weight).alias("weight"))


def apply_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to the entries. Each entry's latest edit, by time and then ID, takes effect."""
    states = _get_latest_states(
        _build_change_log(entries, edits), ["list_name", "entry"]
    )
    return states.filter("listed").select("list_name", "entry")


def weight_history(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each `word`'s `weight`.

    Each row applies from `valid_from` up to `valid_until`; null means unbounded.
    """
    states = _get_latest_states(
        _build_change_log(entries, edits), ["list_name", "entry", "edited_at"]
    )
    pivoted = states.groupBy("entry", "edited_at").agg(
        F.max(F.when(_is_positive_entry(), F.col("listed"))).alias(POSITIVE_LIST),
        F.max(F.when(~_is_positive_entry(), F.col("listed"))).alias(NEGATIVE_LIST),
    )
    window = Window.partitionBy("entry").orderBy(F.col("edited_at").asc_nulls_first())
    is_positive, is_negative = (
        F.last(name, ignorenulls=True).over(window) for name in LIST_NAMES
    )
    return pivoted.select(
        F.col("entry").alias("word"),
        F.when(is_positive, 1).when(is_negative, -1).alias("weight"),
        F.col("edited_at").alias("valid_from"),
        F.lead("edited_at").over(window).alias("valid_until"),
    ).dropna(subset="weight")


def diff_lexicons(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, changed and removed words with their new `weight` (null if removed)."""
    joined = old.withColumnRenamed("weight", "old_weight").join(new, "word", "full")
    return joined.filter(~F.col("weight").eqNullSafe(F.col("old_weight"))).select(
        "word", "weight"
    )


def audit_entries(entries: DataFrame) -> DataFrame:
    """Find entries that can never affect a score, returning one row per entry and `problem`.

    The `problem` is `empty`, `unmatchable` (has characters outside a-z), `repeated` (a duplicate
    within its list) or `overridden` (negative, but also on the positive list).
    """
    entry = F.col("entry")
    line_no = F.col("line_no")
    is_positive = _is_positive_entry()
    first_lines = entries.groupBy(entry).agg(
        F.min(F.when(is_positive, line_no)).alias("first_positive"),
        F.min(F.when(~is_positive, line_no)).alias("first_negative"),
    )
    first_line_no = F.when(is_positive, F.col("first_positive")).otherwise(
        F.col("first_negative")
    )
    problems = F.when(entry == "", F.array(F.lit("empty"))).otherwise(
        F.array(
            F.when(~is_matchable(entry), "unmatchable"),
            F.when(line_no > first_line_no, "repeated"),
            F.when(~is_positive & F.col("first_positive").isNotNull(), "overridden"),
        )
    )
    return (
        entries.join(first_lines, "entry")
        .select("list_name", line_no, F.explode(problems).alias("problem"), entry)
        .dropna(subset="problem")
    )


def _is_positive_entry() -> Column:
    return F.col("list_name") == POSITIVE_LIST


def _build_change_log(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Union base entries and edits into a log of `listed` states. Base rows have no time or ID."""
    valid_edits = edits.filter(
        F.col("list_name").isin(*LIST_NAMES) & F.col("kind").isin(ADD, REMOVE)
    )
    changes = valid_edits.select(
        "list_name",
        "entry",
        (F.col("kind") == ADD).alias("listed"),
        "edited_at",
        "edit_id",
    )
    base_entries = entries.select("list_name", "entry", F.lit(True).alias("listed"))
    return changes.unionByName(base_entries, allowMissingColumns=True)


def _get_latest_states(change_log: DataFrame, keys: list[str]) -> DataFrame:
    latest_state = F.max_by("listed", F.struct("edited_at", "edit_id"))
    return change_log.groupBy(*keys).agg(latest_state.alias("listed"))
