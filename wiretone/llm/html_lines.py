"""Strip HTML markup from a page, producing one line per visible block of text.

No visible text is dropped at this stage. Structural information about a block, such as whether it
is inside a footer or an article, is attached to its line as a hint.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML elements grouped by their function in a page.
LAYOUT_TAGS = set(
    "article aside body center dialog div footer form header main menu nav search section "
    "table".split()
)
_BLOCK_TAGS = LAYOUT_TAGS | set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "li ol p pre summary td th tr ul".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTROL_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Keywords in a tag, class, id or role that indicate boilerplate: the page frame or a widget.
_PAGE_FRAME_LABELS = set(
    "breadcrumb breadcrumbs comment comments contentinfo footer masthead menu nav navbar "
    "navigation pagination sidebar topbar".split()
)
_WIDGET_LABELS = set(
    "ad ads advert advertisement adverts banner complementary consent cookie cookies modal "
    "newsletter notice popup promo related share social sponsor sponsored subscribe widget".split()
)
_WIDGET_ROLES = {"alertdialog", "aside", "dialog", "form", "search"}
_PAGE_HEADER_LABELS = {"header", "main-header", "site-header"}
# Boilerplate keywords that can also describe the content's topic, as in `share-price`.
_AMBIGUOUS_WORDS = set("menu related share social sponsor".split())
# Words that only describe an element's shape or position, and words that may denote a page wrapper.
_STRUCTURAL_WORDS = set(
    "area articles bar block bottom box button buttons icons item items left links list main panel "
    "posts right section site stories this tools top".split()
)
_WRAPPER_WORDS = set("body container content layout page wrap wrapper".split())
# A label such as `has-sidebar` describes the element's surroundings, not the element.
_STATE_WORDS = set(
    "category closed disabled enabled has no open tag with without".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class Hint:
    """A block element whose markup suggests boilerplate, linked to its nearest such ancestor."""

    parent: "Hint | None"
    is_frame: bool
    is_doubtful: bool
    may_wrap_page: bool


class ElementContext(NamedTuple):
    """Parser state inside an open element.

    `rank` is 2 inside an article, 1 inside the main element and 0 otherwise; `region` is that
    element's start offset. `depth` counts open layout elements, and `n_articles` open articles.
    """

    name: str = ""
    block: str = "body"
    depth: int = 0
    rank: int = 0
    region: int = -1
    hint: Hint | None = None
    link: int | None = None
    is_hidden: bool = False
    is_title: bool = False
    is_code: bool = False
    n_articles: int = 0


class Line(NamedTuple):
    """A block's text and its `length` excluding links, which is 0 if the block is mostly links.

    `lowest` is the minimum layout depth between the previous line and this one.
    """

    text: str
    length: int
    n_links: int
    lowest: int
    context: ElementContext


def strip_markup(page: str) -> tuple[list[Line], list[Hint]]:
    """Return a page's lines and hints in document order. Malformed HTML is parsed best-effort."""
    lines, hints = [], []
    stack, open_counts = [ElementContext()], Counter()
    fragments: list[tuple[str, int | None]] = []
    position = min_depth = 0
    for tag in _MARKUP_PATTERN.finditer(page):
        current = stack[-1]
        if tag.start() > position and not current.is_hidden:
            fragments.append((page[position : tag.start()], current.link))
        position = tag.end()
        name = (tag["name"] or "").lower()

        # Closing an element also closes any unclosed descendants.
        end_tag = name if tag["close"] else _find_implied_end_tag(name, current.name)
        ends_block = name in _BLOCK_TAGS
        target_count = open_counts[end_tag] - 1
        while 0 <= target_count < open_counts[end_tag]:
            open_counts[closed_tag := stack.pop().name] -= 1
            ends_block |= closed_tag in _BLOCK_TAGS
        parent = stack[-1]
        is_void = (
            not name
            or name in _VOID_TAGS
            or (name != "a" and tag["rest"].endswith("/"))
        )
        if not (tag["close"] or is_void):
            stack.append(_open_element(name, tag, parent))
            open_counts[name] += 1
            if stack[-1].hint not in (None, parent.hint):
                hints.append(stack[-1].hint)

        if fragments and (
            ends_block
            or (current.rank, current.hint) != (stack[-1].rank, stack[-1].hint)
        ):
            for line in _build_line(fragments, min_depth, current):
                lines.append(line)
                min_depth = current.depth
            fragments = []
        min_depth = min(min_depth, parent.depth)
    if not stack[-1].is_hidden:
        fragments.append((page[position:], stack[-1].link))
    return [*lines, *_build_line(fragments, min_depth, stack[-1])], hints


def _find_implied_end_tag(start_tag: str, current_tag: str) -> str | None:
    """Return the name of the element that `start_tag` implicitly closes, if any."""
    if start_tag == current_tag and start_tag in ("a", "dd", "dt", "li", "td", "th"):
        return start_tag
    return "p" if start_tag in _BLOCK_TAGS and start_tag != "br" else None


def _open_element(name: str, tag: re.Match, parent: ElementContext) -> ElementContext:
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(tag["rest"])
    }
    role = attrs.get("role", name).lower()
    rank = max(parent.rank, {"main": 1, "article": 2}.get(role, 0))
    is_hidden = (
        parent.is_hidden
        or name in _CONTROL_TAGS
        or "hidden" in attrs
        or ("style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"])))
    )
    hint = parent.hint
    if role in ("html", "body", "main"):
        hint, is_hidden = None, False
    elif name in _BLOCK_TAGS and not parent.is_code and (attrs or name in LAYOUT_TAGS):
        hint = _infer_hint(name, role, attrs, rank, hint)
    elif "-" in name and parent.block in LAYOUT_TAGS:
        # A custom element may be inline, so treat it as a block only on a high-confidence hint.
        custom_hint = _infer_hint(name, role, attrs, rank, hint)
        hint = hint if custom_hint and custom_hint.is_doubtful else custom_hint
    return ElementContext(
        name,
        name if name in _BLOCK_TAGS else parent.block,
        parent.depth + (name in LAYOUT_TAGS),
        rank,
        tag.start() if rank > parent.rank else parent.region,
        hint,
        tag.start() if "href" in attrs else parent.link,
        is_hidden,
        parent.is_title or name == "h1",
        parent.is_code or name in ("code", "pre"),
        parent.n_articles + (role == "article"),
    )


def _infer_hint(
    name: str, role: str, attrs: dict[str, str], rank: int, parent_hint: Hint | None
) -> Hint | None:
    """Infer a boilerplate hint from an element's tag and labels, falling back to `parent_hint`."""
    # A heading's id repeats its text, and a section's id often does too.
    element_id = "" if name in HEADING_TAGS else _to_kebab_case(attrs.get("id", ""))
    labels = (
        f"{name} {role} {_to_kebab_case(attrs.get('class', ''))} {element_id}".split()
    )
    is_header = not rank and not _PAGE_HEADER_LABELS.isdisjoint(labels)
    is_confident = is_header or name in _WIDGET_ROLES or role in _WIDGET_ROLES
    matched = set()
    may_wrap_page = name in ("form", "nav")
    for label in labels:
        keywords, other_words = _split_label_words(label)
        if keywords:
            is_ambiguous = keywords <= _AMBIGUOUS_WORDS or (
                name == "section" and label == element_id
            )
            is_confident |= not (
                is_ambiguous and other_words - _STRUCTURAL_WORDS - _WRAPPER_WORDS
            )
            may_wrap_page |= "sidebar" in keywords and not other_words.isdisjoint(
                _WRAPPER_WORDS
            )
            matched |= keywords
    if not (is_confident or matched):
        return parent_hint
    return Hint(
        parent_hint,
        is_header or not matched.isdisjoint(_PAGE_FRAME_LABELS),
        not is_confident,
        may_wrap_page,
    )


def _to_kebab_case(labels: str) -> str:
    """Lowercase labels and hyphenate camel case, e.g. `cookieBanner` to `cookie-banner`."""
    return _CAMEL_CASE_BOUNDARY.sub("-", labels).lower()


def _split_label_words(label: str) -> tuple[set[str], set[str]]:
    """Split a label into its boilerplate keywords and its remaining words."""
    words = set(re.findall("[a-z]+", label))
    keywords = (
        (words & _PAGE_FRAME_LABELS) | (words & _WIDGET_LABELS)
        if words.isdisjoint(_STATE_WORDS)
        else set()
    )
    return keywords, words - keywords


def _build_line(
    fragments: list[tuple[str, int | None]], min_depth: int, context: ElementContext
) -> Iterator[Line]:
    decoded = [(_decode_entities(fragment), link) for fragment, link in fragments]
    if text := " ".join("".join(fragment for fragment, _ in decoded).split()):
        non_blank = [
            (len(fragment.strip()), link)
            for fragment, link in decoded
            if fragment.strip()
        ]
        link_length = sum(n for n, link in non_blank if link is not None)
        is_sentence = non_blank[-1][1] is None and text[-1] in ".!?"
        length = (
            len(text) - link_length if is_sentence or 2 * link_length < len(text) else 0
        )
        yield Line(
            text,
            length,
            len({link for _, link in non_blank} - {None}),
            min_depth,
            context,
        )


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, so truncate numeric references to eight
    # digits, which is already outside the Unicode range.
    return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
