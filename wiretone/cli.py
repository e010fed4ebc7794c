"""Command-line interface: `python -m wiretone COMMAND ...`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterable, Sequence
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone import folders
from wiretone.functions.markup import DEFAULT_TAGS, Tags
from wiretone.functions.text import STOP_WORDS
from wiretone.operators.lexicon import HEADER_LINES
from wiretone.operators.scoring import Scorer
from wiretone.plans.archive import run_all_jobs
from wiretone.plans.growing import IncrementalArchiveLoader
from wiretone.plans.ingest import ResumableLoader, ingest_files
from wiretone.plans.reconcile import PROBLEM_TYPES, ArchiveAuditor, reconcile
from wiretone.plans.sentiment import score_files
from wiretone.plans.words import analyze_files
from wiretone.queries import (
    archive,
    estimates,
    feeds,
    learning,
    lexicon,
    scoring,
    search,
    streams,
    terms,
    tone,
    words,
)
from wiretone.session import build_session, temporary_settings
from wiretone.sinks.documents import DocumentStore
from wiretone.sources.listing import FILES_PER_INSTALMENT, list_tree
from wiretone.sources.trees import open_files
from wiretone.sources.word_lists import read_lexicon
from wiretone.streaming.sentiment import FileSentiment
from wiretone.workspace import OUTPUT_SETTING, scratch_path

NamedJob = Callable[[SparkSession, str], DataFrame]

_KEY_VALUE_ARG_OPTIONS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("KEY", "VALUE"),
}

_LOAD_STORES = ("articles", "sentiment")

_JOB_MODULES = (
    archive,
    feeds,
    words,
    terms,
    search,
    scoring,
    lexicon,
    tone,
    streams,
    estimates,
    learning,
)


def get_named_jobs() -> dict[str, NamedJob]:
    """Return the public functions of the `queries` modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in get_named_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    else:
        session = spark or build_session(
            f"wiretone {options.command}", dict(options.conf)
        )
        options.run(session, options)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the complete articles of newswire files to a store."""
    stores = _build_store(options), DocumentStore(options.report)
    _warn_skipped(
        ingest_files(
            spark, options.paths, *stores, _tags(options), options.files_per_instalment
        )
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files that are not yet in the store."""
    listing = list_tree(spark, options.paths)
    loader = ResumableLoader(spark, options.store)
    print(
        f"Loaded {loader.load_all(listing, _tags(options), options.files_per_instalment)} files."
    )
    _warn_skipped(loader.skipped_files().toLocalIterator())


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load and score new files in a directory tree, continuing past corrupt files."""
    stores = (_build_named_store(options, name) for name in _LOAD_STORES)
    loader = IncrementalArchiveLoader(
        spark, options.root, options.output, *stores, _tags(options)
    )
    result = loader.load_new_files(
        Scorer(_lexicon(spark, options)), options.files_per_instalment
    )
    print(
        f"Handled {result.n_files} files; {loader.corrupt_files().count()} were corrupt in all runs."
    )
    for name, location in result.locations.items():
        print(f"{name.capitalize()}: {location}")
    _warn_skipped(result.skipped.toLocalIterator())


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Audit an article store against its source directory tree and repair it."""

    def print_summary(heading: str, findings_df: DataFrame) -> None:
        counts = dict(findings_df.groupBy("problem").count().collect())
        print(
            f"{heading}:",
            ", ".join(f"{counts.get(name, 0)} {name}" for name in PROBLEM_TYPES),
        )

    root, store = options.root, _build_store(options)
    audit_args = options.output, _tags(options), options.files_per_instalment
    if options.audit_only:
        print_summary(
            "Found", ArchiveAuditor(spark, root, *audit_args).compare(store, "findings")
        )
    else:
        findings_df, unresolved_df = reconcile(spark, root, store, *audit_args)
        print_summary("Found", findings_df)
        print_summary("After the repair", unresolved_df)
    print(f"The listing and the reports are in {options.output}")


def _words(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the words of newswire files and summarise the vocabulary."""
    files = open_files(spark, options.paths, max_files=options.files_per_instalment)
    analyze_files(files, options.output, options.stop_words).show(truncate=False)
    _warn_skipped(files.skipped)


def _sentiment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the headlines of newswire files and append the results to a store."""
    skipped = score_files(
        spark,
        options.paths,
        options.positive,
        options.negative,
        _build_store(options),
        options.header_lines,
        _tags(options),
        options.files_per_instalment,
    )
    _warn_skipped(skipped)


def _all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run ingest, words and sentiment together and reconcile the record counts."""
    files = open_files(
        spark, options.paths, _tags(options), options.files_per_instalment
    )
    run_all_jobs(
        spark, files, _lexicon(spark, options), options.output, options.stop_words
    ).show()
    _warn_skipped(files.skipped)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the headlines of files added to a landing directory since the last run."""
    job = FileSentiment(
        spark, options.store, Scorer(_lexicon(spark, options)), _tags(options)
    )
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(options.every).cast(
        "interval"
    )
    (poll_seconds,) = spark.range(1).select(F.unix_seconds(epoch_plus_interval)).first()
    if options.every and poll_seconds is None:
        raise ValueError(f"{options.every!r} is not a length of time.")
    job.score_new_files(options.folder)
    while options.every:
        sleep(poll_seconds)
        job.score_new_files(options.folder)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job on a directory of tables."""
    store_dir = options.store or scratch_path(spark, options.job)
    with temporary_settings(spark, {OUTPUT_SETTING: store_dir}):
        result_df = get_named_jobs()[options.job](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    if folders.exists(spark, store_dir):
        print(f"Stores, models and reports are in {store_dir}")


def _warn_skipped(skipped: Iterable[tuple[str, str]]) -> None:
    for file_name, reason in skipped:
        print(f"Skipped {file_name}: {reason}", file=sys.stderr)


def _tags(options: argparse.Namespace) -> Tags:
    return Tags(options.record_tag, options.title_tag, options.body_tag)


def _lexicon(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_lexicon(spark, options.positive, options.negative, options.header_lines)


def _build_store(options: argparse.Namespace) -> DocumentStore:
    return DocumentStore(options.store, options.format, dict(options.option))


def _build_named_store(options: argparse.Namespace, name: str) -> DocumentStore:
    store_options = dict(getattr(options, f"{name}_option"))
    path = None if store_options else f"{options.output}/{name}"
    return DocumentStore(path, getattr(options, f"{name}_format"), store_options)


def _add_paths(command: argparse.ArgumentParser) -> None:
    command.add_argument("paths", nargs="+", help="newswire files, folders or globs")
    command.add_argument(
        "--files-per-instalment", type=int, default=FILES_PER_INSTALMENT
    )


def _add_tags(command: argparse.ArgumentParser) -> None:
    for name, default in DEFAULT_TAGS._asdict().items():
        command.add_argument(
            f"--{name}-tag", default=default, help="default: %(default)s"
        )


def _add_store(command: argparse.ArgumentParser) -> None:
    command.add_argument("--store", help="the store's path; a connector may need none")
    command.add_argument(
        "--format", default="parquet", help="parquet, json or a connector's name"
    )
    command.add_argument(
        "--option", **_KEY_VALUE_ARG_OPTIONS, help="an option of the format"
    )


def _add_word_report(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="a new folder for the results")
    command.add_argument("--stop-words", nargs="*", default=STOP_WORDS, metavar="WORD")


def _add_word_lists(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--positive", required=True, help="the positive word list file"
    )
    command.add_argument(
        "--negative", required=True, help="the negative word list file"
    )
    command.add_argument(
        "--header-lines", type=int, default=HEADER_LINES, help="lines to skip"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wiretone", description="Newswire analytics on Spark."
    )
    parser.add_argument("--conf", **_KEY_VALUE_ARG_OPTIONS, help="a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *argument_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_group in argument_groups:
            add_group(command)
        return command

    ingest_parser = add_command("ingest", _ingest, _add_paths, _add_tags, _add_store)
    ingest_parser.add_argument(
        "--report", required=True, help="where titles without a body are listed"
    )
    add_command("words", _words, _add_paths, _add_word_report)
    add_command(
        "sentiment", _sentiment, _add_paths, _add_tags, _add_word_lists, _add_store
    )
    add_command("all", _all, _add_paths, _add_tags, _add_word_lists, _add_word_report)

    resume_parser = add_command("resume", _resume, _add_paths, _add_tags)
    resume_parser.add_argument("--store", required=True, help="the store's folder")

    load_parser = add_command("load", _load, _add_tags, _add_word_lists)
    load_parser.add_argument(
        "root", help="the folder tree of newswire files, compressed or not"
    )
    load_parser.add_argument(
        "--output", required=True, help="the folder for progress and reports"
    )
    load_parser.add_argument(
        "--files-per-instalment", type=int, default=FILES_PER_INSTALMENT
    )
    for name in _LOAD_STORES:
        load_parser.add_argument(
            f"--{name}-format", default="parquet", help="default: %(default)s"
        )
        load_parser.add_argument(
            f"--{name}-option",
            **_KEY_VALUE_ARG_OPTIONS,
            help=f"without any: path OUTPUT/{name}",
        )

    reconcile_parser = add_command("reconcile", _reconcile, _add_tags, _add_store)
    reconcile_parser.add_argument(
        "root", help="the folder tree of newswire files, compressed or not"
    )
    reconcile_parser.add_argument(
        "--output", required=True, help="a new folder for the listing and reports"
    )
    reconcile_parser.add_argument(
        "--audit-only", action="store_true", help="leave the store as it is"
    )
    reconcile_parser.add_argument(
        "--files-per-instalment", type=int, default=FILES_PER_INSTALMENT
    )

    watch_parser = add_command("watch", _watch, _add_tags, _add_word_lists)
    watch_parser.add_argument("folder", help="the landing folder")
    watch_parser.add_argument(
        "--store", required=True, help="the folder for progress and results"
    )
    watch_parser.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=get_named_jobs(), metavar="JOB", help="a name shown by `list`"
    )
    run_parser.add_argument(
        "--tables", required=True, help="the folder of Parquet tables"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    run_parser.add_argument(
        "--store", help="the folder for this job's stores, models and reports"
    )
    subparsers.add_parser("list", help="List the named jobs.")
    return parser
