"""Synthetic edge-case documents for the tests."""

import random

CLASHING_COLUMNS = (
    "row identity text_hash lines spans first key signals cutoffs kept score content ids start "
    "set_id count is_good stratum host path verdict range n_tokens _salt dotted.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "  padded   and\tTABBED \r\n text \n",
    "don't  we'll I'M 'quoted' 12345 3.14 a1b2",
    "ÀÉÎ İstanbul STRASSE straße 東京 タワー привет 🙂🙂 e\u0301",
    "no\u00a0break \u00a0 thin\u2009 \u2009 next\u0085 line\u2028 \u3000 wide\x1c \x1f end",
    "nul\x00byte \x7f \ufeff mark",
    "before <|endoftext|> after  <|endoftext|>\n\n<|endoftext|><s></s>",
    "a#b *c* $d% e&f |g| <h>",
    "spam " * 300,
    "a" * 5000,
    " " * 3000 + "x",
]


def random_text(seed, n_words, vocabulary=5000, line_words=12):
    """Generate a text of `n_words` random words, with `line_words` words per line."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
    lines = (" ".join(words[i : i + line_words]) for i in range(0, n_words, line_words))
    return "\n".join(lines)


def edge_case_documents():
    """Return edge-case texts, a very long text, null ids, a duplicate id and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, random_text(1, 450_000)),
        (None, random_text(2, 80)),
        (None, None),
        (101, random_text(3, 80)),
        (101, random_text(4, 80)),
        (102, random_text(5, 80)),
        (102, random_text(5, 80)),
        (-(2**63), random_text(2, 80)),
        (2**63 - 1, random_text(6, 60)),
    ]
