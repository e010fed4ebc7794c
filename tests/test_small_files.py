"""Tests for reading directories of many small compressed files."""

import gzip

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import story, write_folder
from wiretone.operators.records import archive_articles, numbered_records
from wiretone.sources import streamed
from wiretone.sources.archive import FileArchive


def test_many_small_files_are_opened_only_on_executors(spark, tmp_path, monkeypatch):
    # The edge-case contents are synthetic test data.
    edge_cases = [
        b"",
        b"notes",
        b"<STORY",
        b"\xef\xbb\xbf" + story("caf\xe9").encode("latin-1"),
    ]
    contents = [
        *edge_cases,
        *((" " * (n % 2) + story(f"t{n}") * (n % 3)).encode() for n in range(300)),
    ]
    files = {
        f"a +%{n}.gz": gzip.compress(content) for n, content in enumerate(contents)
    }
    files |= {"joined.gz": gzip.compress(story("twice").encode()) * 2, "empty.gz": b""}
    root = write_folder(tmp_path / "in", files)

    dfs = [
        reader(FileArchive(spark, root))
        for reader in (archive_articles, numbered_records)
    ]
    assert all(path.endswith("/empty.gz") for df in dfs for path in df.inputFiles())
    assert dfs[0].count() == 303
    monkeypatch.setattr(streamed, "MANY_FILES", len(files) + 1)
    for df, reader in zip(dfs, (archive_articles, numbered_records)):
        assert_rows_equal(df, collect_sorted_rows(reader(FileArchive(spark, root))))
