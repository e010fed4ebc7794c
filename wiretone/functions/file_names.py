"""Encoding and parsing of exported file names.

A source name may contain any character, such as a slash or a leading dot, so it is URL-encoded and
given a prefix and suffix that make Spark treat it as a regular, non-hidden data file. A name too
long for the file system is replaced by its hash, and the original is stored in a sidecar file.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_SIDECAR_PREFIX = "_name="

_MAX_STEM_LENGTH = 200
_DIGEST_MARKER = "@"
_EXPORTED_NAME_PATTERN = re.compile(
    r"file=([^=]*)\.(part|piece|delivery)(-?\d{12,})(?:\.(?:gz|bz2|zst))?"
)


def _encoded_stem() -> Column:
    encoded = F.url_encode("file_name")
    digest = F.concat(F.lit(_DIGEST_MARKER), F.sha2("file_name", 256))
    return F.when(F.length(encoded) <= _MAX_STEM_LENGTH, encoded).otherwise(digest)


def archive_part_name(part_no: Column) -> Column:
    """Build the export name for one part of `file_name`, zero-padded to sort in part order."""
    return F.format_string("file=%s.part%012d", _encoded_stem(), part_no)


def raw_piece_name(piece_no: Column) -> Column:
    """Build a name like `archive_part_name` for a chunk that may end mid-record or mid-word."""
    return F.format_string("file=%s.piece%012d", _encoded_stem(), piece_no)


def is_raw_piece(path: str) -> bool:
    """Return whether the path's base name matches the `raw_piece_name` format."""
    match = _EXPORTED_NAME_PATTERN.fullmatch(path.rpartition("/")[2])
    return bool(match) and match[2] == "piece"


def delivery_file_name() -> Column:
    """Build an export name that is unique per `file_name` and `delivery_id`."""
    return F.format_string("file=%s.delivery%020d", _encoded_stem(), "delivery_id")


def build_name_sidecars(df: DataFrame) -> DataFrame:
    """Return the `name` and `content` of a sidecar file for each hashed `file_name`."""
    sidecar_name = F.concat(F.lit(NAME_SIDECAR_PREFIX), _encoded_stem()).alias("name")
    long_names_df = df.filter(_encoded_stem().startswith(_DIGEST_MARKER))
    return long_names_df.select(
        sidecar_name, F.col("file_name").alias("content")
    ).distinct()


def parse_exported_name(
    name: str, read_sidecar: Callable[[str], str]
) -> tuple[str, int] | None:
    """Parse an exported file name into its original name and part or delivery number.

    Accepts a compression extension added after export. Returns None if the name does not match.
    """
    if not (match := _EXPORTED_NAME_PATTERN.fullmatch(name)):
        return None
    stem, _, number = match.groups()
    is_digest = stem.startswith(_DIGEST_MARKER)
    return (
        read_sidecar(NAME_SIDECAR_PREFIX + stem) if is_digest else unquote_plus(stem)
    ), int(number)
