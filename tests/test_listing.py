"""Tests that distributed file listing matches driver-side listing and is split into batches."""

import pytest

from tests.compare import assert_rows_equal
from tests.samples import story, write_folder
from wiretone import folders
from wiretone.plans.ingest import ResumableLoader
from wiretone.sinks.files import export_archive
from wiretone.sources import listing
from wiretone.sources.listing import instalments, list_tree
from wiretone.sources.manifest import FILE_SCHEMA, File, list_files
from wiretone.sources.tables import SCHEMAS


@pytest.fixture
def tree(tmp_path):
    root = write_folder(
        tmp_path / "a tree%20", {"top": story("a"), "empty": "", "_SUCCESS": ""}
    )
    for folder in ("jul", "jul/1", "jul/1/deep", "jul/2", "aug é", "_work", "bare"):
        files = {} if folder == "bare" else {"[x] +%41": story(folder), ".part": "?"}
        write_folder(tmp_path / "a tree%20" / folder, files)
    return root


@pytest.mark.parametrize("folders_per_walk", [1, 32])
def test_distributed_listing_matches_driver_listing(
    spark, table, tree, monkeypatch, folders_per_walk
):
    lines_df = table(SCHEMAS["archive_lines"], ("long name " * 40, 1, story("a")))
    export_archive(lines_df, f"{tree}/exported")
    files, skipped = list_files(spark, tree)
    assert len(files) == 8 and len(skipped) == 7

    monkeypatch.setattr(listing, "FOLDERS_PER_WALK", folders_per_walk)
    monkeypatch.delattr(folders, "walk")
    result = list_tree(spark, tree)
    assert_rows_equal(result.files, files)
    assert_rows_equal(result.skipped, skipped)


def test_files_globs_and_overlapping_paths(spark, tree):
    paths = [f"{tree}/top", f"{tree}/j*/1", f"{tree}/top"]
    files, skipped = list_files(spark, paths)
    assert [file.name for file in files] == [
        "jul/1/[x] +%41",
        "jul/1/deep/[x] +%41",
        "top",
    ]
    result = list_tree(spark, paths)
    assert_rows_equal(result.files, files)
    assert_rows_equal(result.skipped, skipped)
    with pytest.raises(ValueError, match="both named"):
        list_tree(spark, [f"{tree}/jul/2", f"{tree}/aug é"])
    with pytest.raises(FileNotFoundError):
        list_tree(spark, f"{tree}/absent")


def test_loads_from_hadoop_only_filesystem(spark, tree, tmp_path):
    mount_key = "fs.viewfs.mounttable.listing-test.link./in"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        mount_key, (tmp_path / "plain").as_uri()
    )
    write_folder(tmp_path / "plain", {"a": story("a")})
    write_folder(tmp_path / "plain" / "jul", {"b": story("b"), "_c": story("c")})
    loader = ResumableLoader(spark, str(tmp_path / "store"))
    assert loader.load_all(list_tree(spark, "viewfs://listing-test/in")) == 2
    assert_rows_equal(
        loader.articles().select("file_name", "title"), [("a", "a"), ("jul/b", "b")]
    )
    assert_rows_equal(loader.skipped_files().select("file_name"), [("jul/_c",)])


def test_batches_are_bounded_ordered_and_keep_file_parts_together(table, monkeypatch):
    monkeypatch.setattr(listing, "_ENTRIES_AT_ONCE", 7)
    files = [
        File(f"{n:02}", part, f"{n}.{part}", 1, 0)
        for n in range(10)
        for part in (1, 2, 3)
    ]
    files_df = table(FILE_SCHEMA, *reversed(files))
    assert list(instalments(files_df, 4)) == [files[:12], files[12:24], files[24:]]
    assert list(instalments(files_df, 4, stop_after=5)) == [files[:12], files[12:15]]
    assert (
        list(instalments(files_df, 4, stop_after=0))
        == list(instalments(files_df.limit(0)))
        == []
    )
