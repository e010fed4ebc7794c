"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, and all accept an empty table. Very long texts
are never split, so each one must fit in a single task's memory along with its intermediate arrays.

Line deduplication runs before near-duplicate removal. A near duplicate that shares whole lines with
an earlier document loses those lines first, so the rest may fall below the similarity threshold.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wiretone.llm import quality_rules
from wiretone.llm.decontamination import drop_contaminated
from wiretone.llm.jaccard_join import drop_near_duplicates
from wiretone.llm.line_dedup import drop_repeated_lines
from wiretone.llm.queries import encode_with_digests
from wiretone.llm.tables import read_table, read_texts
from wiretone.session import build_session
from wiretone.workspace import checkpoint_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Cutoffs are calibrated per language on the rows of `docs` that appear in `labels`; null is
    treated as a separate language. Duplicate rows count once during calibration and are kept or
    dropped together. Extra columns are preserved regardless of their names.
    """
    cutoffs = quality_rules.calibrate(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_rejected(docs, cutoffs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents that become empty.

    Null, empty and shorter texts are unchanged, and duplicate rows get the same edits. `n_chars` is
    updated to match the text. Extra columns are preserved regardless of their names.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    Texts with no words are always kept. Duplicate rows that contain words are reduced to one. Extra
    columns are preserved regardless of their names.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-gram from a `benchmark` item, or all of a shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Extra columns
    are preserved regardless of their names.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE `ids`, with digests of the ids and their decoded bytes.

    Null and empty texts produce no ids, and duplicate rows are each encoded. `doc_id` is the only
    input column retained, so extra columns cannot cause name collisions.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on `documents`, checkpointing each result to the shared directory as Parquet."""
    docs = read_texts(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = checkpoint_to_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
