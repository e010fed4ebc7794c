"""Extract the main text of web pages using line-block text density.

Line lengths are summed over a sliding window. Main text appears as a surge, where the sum reaches a
threshold, and extends in both directions until the sum drops to zero. A line is kept only if it
falls within a non-zero span that contains a surge.

Markup adjusts this single density distribution but never selects text directly:

- It groups lines into tracks: the unmarked page, each marked article, each boilerplate element,
  each comment thread and each run of links. Tracks are concatenated, so an ad does not split the
  surrounding text.
- It weights the tracks. Boilerplate, teasers and text outside a marked article reach the threshold
  only if they are far denser than the rest. Links and copyright lines have zero length, so they
  create a gap wherever they appear.
- On the unmarked page, layout element boundaries become empty lines.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretone.llm.arrays import sliced_udf
from wiretone.llm.html_lines import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    ElementContext,
    Hint,
    Line,
    strip_markup,
)
from wiretone.llm.rows import text_or_empty

WINDOW_LINES = 3
SURGE_CHARACTERS = 80
# To be kept, a marked article needs this fraction of the densest article's peak density, and
# boilerplate needs this multiple of it.
RIVAL_SHARE = 0.4
FURNITURE_FACTOR = 50

# English-only patterns for the start of a copyright line and for a comment section heading.
_SMALL_PRINT = re.compile(
    r"(?:copyright )?©|(?:copyright|(?:copyright )?\(c\)) \d{4}", re.I
)
_THREAD_HEADING = re.compile(
    r"(\d+ )?(?:reader )?(?:comments?|replies|responses)( \(\d+\))?", re.I
)


class _Region(NamedTuple):
    """An article, a main element or, at rank 0, the rest of the page."""

    rank: int
    start: int


class _LinkRun(NamedTuple):
    first_line: int


_PLAIN = _Region(0, -1)
_TrackKey = _Region | _LinkRun | Hint

# Line indices for each track, where None represents an empty line.
_Tracks = dict[_TrackKey, list[int | None]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` extracted from `html`, and `n_chars` for each row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are trimmed and joined with LF; `<br>` ends a block. Malformed HTML is parsed
    best-effort. Null, empty or boilerplate-only HTML yields an empty string. Rows are processed
    independently, regardless of id, without a shuffle. Other columns are ignored, and empty input
    yields empty output. Long pages are never truncated, so each page and its lines must fit in one
    task's memory.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(source) for source in sources.to_pylist()], pa.string()
        )

    text = sliced_udf(extract_batch, "string")(text_or_empty("html")).alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_page_text(page: str, window: int = WINDOW_LINES) -> str:
    """Return the text of the high-density spans found by `surges`, in document order."""
    lines, hints = strip_markup(page)
    tracks = _build_tracks(lines, _assign_track_keys(lines, hints, window), window)
    lengths = {key: [_length(lines, i) for i in track] for key, track in tracks.items()}
    thresholds = _compute_surge_thresholds(lines, tracks, lengths, window)

    indices, weighted_lengths = [], []
    for key, track in tracks.items():
        indices += [*track, *[None] * window]
        weighted_lengths += [
            -(-n * SURGE_CHARACTERS // thresholds[key]) for n in lengths[key]
        ] + [0] * window
    selected = {
        i for start, end in surges(weighted_lengths, window) for i in indices[start:end]
    }
    return "\n".join(lines[i].text for i in sorted(selected - {None}))


def surges(lengths: Sequence[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield each span of non-zero window sums that reaches `SURGE_CHARACTERS`.

    Spans are half-open `(start, end)` ranges covering the first through the last non-empty line.
    """
    sums = _window_sums(lengths, window)
    for is_nonzero, group in groupby(range(len(sums)), key=lambda i: sums[i] > 0):
        span = list(group)
        if is_nonzero and max(sums[i] for i in span) >= SURGE_CHARACTERS:
            yield next(i for i in span if lengths[i]), span[-1] + 1


def _window_sums(lengths: Sequence[int], window: int) -> list[int]:
    prefix_sums = list(accumulate([0, *lengths, *[0] * (window - 1)]))
    return [end - start for start, end in zip(prefix_sums, prefix_sums[window:])]


def _length(lines: list[Line], index: int | None) -> int:
    """Return a line's effective length.

    A link that is the title, or a paragraph in a marked region, counts as 1 so that it is retained.
    """
    if index is None:
        return 0
    context = lines[index].context
    if not context.rank and _SMALL_PRINT.match(lines[index].text):
        return 0
    is_paragraph = context.block not in LAYOUT_TAGS and context.block != "li"
    return lines[index].length or int(
        context.is_title or (context.rank > 0 and is_paragraph)
    )


def _assign_track_keys(
    lines: list[Line], hints: list[Hint], window: int
) -> list[_TrackKey]:
    """Return each line's track key. A run of at least `window` links gets its own track."""
    regions = (_Region(line.context.rank, line.context.region) for line in lines)
    keys = [
        hint or region
        for hint, region in zip(_resolve_effective_hints(lines, hints), regions)
    ]
    for start, end in _find_comment_threads(lines):
        thread_hint = Hint(None, is_frame=True, is_doubtful=False, may_wrap_page=False)
        keys[start:end] = [thread_hint] * (end - start)
    link_regions = [
        isinstance(key, _Region) and not (line.length or line.context.is_title) and key
        for line, key in zip(lines, keys)
    ]
    for link_region, indices in groupby(range(len(lines)), link_regions.__getitem__):
        run = list(indices)
        if link_region and sum(lines[i].n_links for i in run) >= window:
            keys[run[0] : run[-1] + 1] = [_LinkRun(run[0])] * len(run)
    return keys


def _find_comment_threads(lines: list[Line]) -> Iterator[tuple[int, int]]:
    """Yield the `(start, end)` line range of each comment section, including its heading.

    The main text may also have a section titled "Comments". To avoid false positives, each comment
    must be its own article or, if the heading includes a count, at least its own element.
    """
    end = 0
    for start, heading in enumerate(lines):
        if (
            start < end
            or heading.context.block not in HEADING_TAGS
            or heading.context.is_title
        ):
            continue
        if match := _THREAD_HEADING.fullmatch(heading.text):
            end = start + 1
            while end < len(lines) and _is_comment(
                lines[end], heading, any(match.groups())
            ):
                end += 1
            if end > start + 1:
                yield start, end


def _is_comment(line: Line, heading: Line, has_count: bool) -> bool:
    line_ctx = line.context
    heading_ctx = heading.context
    is_entry = has_count and (
        line_ctx.depth > heading_ctx.depth or line_ctx.block == "li"
    )
    return (
        is_entry or line_ctx.n_articles > heading_ctx.n_articles
    ) and line.lowest >= heading_ctx.depth


def _resolve_effective_hints(lines: list[Line], hints: list[Hint]) -> list[Hint | None]:
    """Return each line's innermost hint that is not overridden by its content.

    A low-confidence hint is overridden by dense prose, or by link-free text in a marked region.
    """
    lines_by_hint = _group_lines(lines, (line.context.hint for line in lines))
    resolved: dict[Hint | None, Hint | None] = {None: None}
    for hint in hints:
        is_content = all(
            line.context.rank and not line.n_links for line in lines_by_hint[hint]
        )
        is_overridden = hint.is_doubtful and (
            is_content or _prose_length(lines_by_hint[hint]) >= SURGE_CHARACTERS
        )
        resolved[hint] = resolved[hint.parent] if is_overridden else hint
    line_hints = [resolved[line.context.hint] for line in lines]
    wrappers = _find_wrapper_hints(_group_lines(lines, line_hints), hints)
    return [None if hint in wrappers else hint for hint in line_hints]


def _find_wrapper_hints(
    lines_by_hint: dict[Hint | None, list[Line]], hints: list[Hint]
) -> set[Hint]:
    """Return the hints enclosing most of the prose, if it has the title or they may wrap a page."""
    may_wrap = {None: True}
    for hint in hints:
        may_wrap[hint] = may_wrap[hint.parent] and (
            hint.may_wrap_page or hint.is_doubtful
        )
    candidates = (
        hint for hint in hints if may_wrap[hint] or _has_title(lines_by_hint[hint])
    )
    best_hint = max(
        candidates, key=lambda hint: _prose_length(lines_by_hint[hint]), default=None
    )

    inside = lines_by_hint[best_hint]
    outside = lines_by_hint[None]
    wrappers = set()
    has_structure = any(
        line.context.rank or line.context.block in ("h1", "h2") for line in inside
    )
    is_main_content = (
        _prose_length(inside) * (1 if has_structure else RIVAL_SHARE)
        >= SURGE_CHARACTERS
        and _prose_length(inside) * RIVAL_SHARE >= _prose_length(outside)
        and not any(line.context.rank and line.length for line in outside)
        and not (_has_title(outside) and _prose_length(outside) >= SURGE_CHARACTERS)
    )
    while best_hint and is_main_content:
        wrappers.add(best_hint)
        best_hint = best_hint.parent
    return wrappers


def _build_tracks(lines: list[Line], keys: list[_TrackKey], window: int) -> _Tracks:
    tracks = defaultdict(list)
    prev_line = None
    min_depth = 0
    skipped_keys = set()
    for i, (line, key) in enumerate(zip(lines, keys)):
        min_depth = min(min_depth, line.lowest)
        if key == _PLAIN:
            if prev_line:
                n_edges = _count_layout_edges(prev_line, lines[i : i + 2], min_depth)
                n_empty = _compute_gap(
                    prev_line.context, line.context, n_edges, skipped_keys
                )
                tracks[key] += [None] * min(n_empty, window)
            prev_line = line
            min_depth = line.context.depth
            skipped_keys = set()
        else:
            skipped_keys.add(key)
        tracks[key].append(i)
    return tracks


def _count_layout_edges(prev_line: Line, onward: list[Line], min_depth: int) -> int:
    """Count the layout boundaries between `prev_line` and `onward[0]`, which meet at `min_depth`.

    Two individually wrapped paragraphs at the same depth count as having only one wrapper each.
    """
    next_line, *lookahead = onward
    n_edges = prev_line.context.depth + next_line.context.depth - 2 * min_depth
    are_siblings = (
        prev_line.context.depth == next_line.context.depth
        and LAYOUT_TAGS.isdisjoint([prev_line.context.block, next_line.context.block])
        and all(line.lowest <= min_depth for line in [prev_line, *lookahead])
    )
    return min(n_edges, 2) if are_siblings else n_edges


def _compute_gap(
    before: ElementContext,
    after: ElementContext,
    n_edges: int,
    skipped_keys: set[_TrackKey],
) -> float:
    """Return the number of empty lines to insert between two lines of the unmarked page.

    Each layout boundary adds one, as does an intervening page frame element or a switch between
    bare text and paragraphs. Link runs and marked regions force a full break. A title stays
    attached to the text that follows it.
    """
    key_types = set(map(type, skipped_keys))
    crosses_frame = any(isinstance(key, Hint) and key.is_frame for key in skipped_keys)
    if before.is_title and _Region not in key_types:
        return n_edges + 1 if crosses_frame or _LinkRun in key_types else 0
    if key_types - {Hint} or (after.is_title and n_edges):
        return math.inf
    return (
        n_edges
        + crosses_frame
        + ((before.block in LAYOUT_TAGS) != (after.block in LAYOUT_TAGS))
    )


def _compute_surge_thresholds(
    lines: list[Line], tracks: _Tracks, lengths: dict[_TrackKey, list[int]], window: int
) -> dict[_TrackKey, int]:
    """Return, for each track, the number of characters a window needs to count as a surge.

    Main text is taken from the highest-ranked regions, whose densest window always qualifies,
    however short. Untitled regions are treated as teasers if a much longer, lower-ranked span has
    a title.
    """

    def get_lines(indices: Iterable[int | None]) -> list[Line]:
        return [lines[i] for i in indices if i is not None]

    lines_by_region = {
        key: get_lines(track)
        for key, track in tracks.items()
        if isinstance(key, _Region)
    }
    regions = _drop_teasers(lines_by_region)
    peaks = {key: max(_window_sums(lengths[key], window)) for key in regions}

    text_regions = (
        key for key in regions if any(line.length for line in get_lines(tracks[key]))
    )
    rank = max((key.rank for key in text_regions), default=0)
    main_lines = get_lines(i for key in peaks if key.rank == rank for i in tracks[key])
    main_length = _prose_length(main_lines)
    lower_regions = [key for key in regions if key.rank < rank]
    for key in [] if _has_title(main_lines) else lower_regions:
        for start, end in surges(lengths[key], window):
            span_lines = get_lines(tracks[key][start:end])
            if (
                _has_title(span_lines)
                and _prose_length(span_lines) * RIVAL_SHARE >= main_length
            ):
                rank = key.rank

    max_peak = (
        max((peak for key, peak in peaks.items() if key.rank == rank), default=0) or 1
    )
    main_threshold = min(
        max_peak, max(SURGE_CHARACTERS, int(RIVAL_SHARE * max_peak) if rank else 0)
    )
    boilerplate_threshold = FURNITURE_FACTOR * max(max_peak, SURGE_CHARACTERS)
    return {
        key: (
            main_threshold
            if key in peaks and key.rank == rank
            else boilerplate_threshold
        )
        for key in tracks
    }


def _drop_teasers(lines_by_region: dict[_Region, list[Line]]) -> list[_Region]:
    """Drop regions that start with a linked heading if one of equal rank has a title and prose."""
    titled_ranks = {
        key.rank
        for key, lines in lines_by_region.items()
        if _has_title(lines) and _prose_length(lines)
    }

    def is_teaser(lines: list[Line]) -> bool:
        return (
            lines[0].context.block in HEADING_TAGS
            and not lines[0].length
            and not _has_title(lines)
        )

    return [
        key
        for key, lines in lines_by_region.items()
        if not (key.rank in titled_ranks and is_teaser(lines))
    ]


def _group_lines(
    lines: list[Line], keys: Iterable[Hint | None]
) -> dict[Hint | None, list[Line]]:
    groups = defaultdict(list)
    for line, key in zip(lines, keys):
        groups[key].append(line)
    return groups


def _has_title(lines: Iterable[Line]) -> bool:
    return any(line.context.is_title for line in lines)


def _prose_length(lines: Iterable[Line]) -> int:
    return sum(line.length for line in lines if not line.context.is_title)
