"""Brute-force Python reference implementations of the operators."""

import base64
import math
import re
from collections import Counter
from fractions import Fraction
from html.parser import HTMLParser
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wiretone.llm.byte_bpe import SPLIT_PATTERN

WHITESPACE = " \t\n\x0b\f\r"


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, n):
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def dedup_lines(rows, window=3):
    """Return each row's id, deduplicated text, line count and removed line count."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        removed = set()
        non_blank = [i for i, line in enumerate(lines) if line.strip(WHITESPACE)]
        for indices in sliding_windows(non_blank, window):
            content = tuple(lines[i].strip(WHITESPACE) for i in indices)
            if content in seen:
                removed.update(indices)
            seen.add(content)
        for prev_idx, next_idx in sliding_windows(non_blank, 2):
            if prev_idx in removed and next_idx in removed:
                removed.update(range(prev_idx, next_idx))
        deduped = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, deduped, len(lines), len(removed))
    return [results[row] for row in rows]


def jaccard_components(rows, shingle_words, threshold):
    """Compare all pairs and return each row's id, shingle count, connected component and degree."""
    min_jaccard = Fraction(str(threshold))
    shingle_sets = []
    for _, text in rows:
        words = split_words(lower_ascii(text))
        shingle_sets.append(
            set(sliding_windows(words, min(shingle_words, len(words))))
            if words
            else set()
        )
    components = [{idx} for idx in range(len(rows))]
    degrees = Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= min_jaccard * (
            len(left) + len(right) - overlap
        ):
            degrees.update((i, j))
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for idx in merged:
                    components[idx] = merged

    def min_doc_id(component):
        return min(
            (rows[idx][0] for idx in component if rows[idx][0] is not None),
            default=None,
        )

    return [
        (doc_id, len(shingle_sets[idx]), min_doc_id(components[idx]), degrees[idx])
        for idx, (doc_id, _) in enumerate(rows)
    ]


def contamination(rows, items, window=10):
    """Yield each row's id, word count, matched word positions and matched benchmark item ids."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    ids_by_ngram = {}
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(window, len(words))):
                ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


def compute_base_signals(text):
    """Return the base quality signals and whether the text fails the base rules.

    The signals are counts of words, word characters, symbols, duplicate lines and repeated words.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def compute_rule_levels(text):
    """Return each rule's ratio in thousandths, rounded up, or None if the base rules fail."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeated, failed = compute_base_signals(
        text
    )
    ratios = {
        "symbols": (n_symbols, n_chars),
        "capitals": (len(re.findall("[A-Z]", text)), n_chars),
        "repeated_words": (n_repeated, n_words),
        "repeated_lines": (
            n_dup_lines,
            sum(bool(split_words(line)) for line in text.split("\n")),
        ),
    }
    return (
        None
        if failed
        else {rule: math.ceil(1000 * Fraction(*r)) for rule, r in ratios.items()}
    )


def select_certified_cutoff(labelled, rule, risk, alpha):
    """Return the median of the lowest-error cutoffs that pass fixed-sequence binomial testing."""
    good, bad = (
        [levels[rule] for levels, y in labelled if y == label] for label in (1, 0)
    )
    gains, n = {}, len(good)
    for cutoff in range(1000, -1, -1):
        false_rejects = sum(level > cutoff for level in good)
        if (
            sum(
                math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
                for k in range(false_rejects + 1)
            )
            > alpha
        ):
            break
        gains[cutoff] = sum(level > cutoff for level in bad) - false_rejects
    max_gain = max(gains.values())
    best_cutoffs = sorted(cutoff for cutoff, gain in gains.items() if gain == max_gain)
    return best_cutoffs[len(best_cutoffs) // 2] if max_gain > 0 else 1000


def fit_naive_bayes_svm(features, is_good, cost):
    """Fit an NBSVM to a binary feature matrix using projected gradient descent.

    Return the log-count ratios and the weight vector, whose last element is the intercept.
    """
    smoothing = 1 / min(is_good.sum(), (~is_good).sum())
    good, bad = (
        features[mask].mean(axis=0) + smoothing for mask in (is_good, ~is_good)
    )
    scaled = features * np.log(good / bad)
    normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    signed = (
        np.column_stack([normalized, np.ones(len(features))])
        * np.where(is_good, 1, -1)[:, None]
    )
    gram = signed @ signed.T
    duals = np.zeros(len(features))
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(50_000):
        duals = (duals - step_size * (gram @ duals - 1)).clip(0, cost)
    return np.log(good / bad), signed.T @ duals


def evaluate_url_rules(url, rules, default="allow"):
    """Check every rule and return the URL's host, path, highest-priority match and verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matches = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (host, path, *max(matches)[3:]) if matches else (host, path, None, default)


def load_tiktoken_encoding(path, pattern=SPLIT_PATTERN):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def extract_line_block_text(page, window=3, min_chars=80):
    """Extract the main text from well-formed HTML containing only `div`, `p`, `ul`, `li`, `a`."""
    blocks, tag_stack = [], []

    class TextBlockParser(HTMLParser):
        def handle_starttag(self, tag, _):
            tag_stack.append((tag, self.getpos()))

        def handle_endtag(self, _):
            tag_stack.pop()

        def handle_data(self, text):
            divs = {position for tag, position in tag_stack if tag == "div"}
            blocks.append((text, divs, tag_stack[-1][0]))

    TextBlockParser().feed(page)
    lines = []
    for (_, prev_divs, prev_tag), (text, divs, tag) in zip(blocks[:1] + blocks, blocks):
        boundaries = divs ^ prev_divs
        n_empty = len(boundaries) + ((tag == "div") != (prev_tag == "div"))
        only_wrappers = all(
            sum(div in parents for _, parents, _ in blocks) == 1 for div in boundaries
        )
        if only_wrappers and tag == prev_tag == "p" and len(divs) == len(prev_divs):
            n_empty = min(n_empty, 2)
        lines += [""] * n_empty + ["" if tag == "a" else text]
    window_sums = [sum(map(len, lines[i : i + window])) for i in range(len(lines))]

    selected = set()
    for i, total in enumerate(window_sums):
        if total and total >= min(min_chars, max(window_sums)):
            gaps = [
                -1,
                *(n for n, n_chars in enumerate(window_sums) if n_chars == 0),
                len(lines),
            ]
            selected.update(
                range(max(n for n in gaps if n < i) + 1, min(n for n in gaps if n > i))
            )
    return "\n".join(lines[i] for i in sorted(selected) if lines[i])


def get_shingles(text, size=5):
    words = split_words((text or "").lower())
    return set(sliding_windows(words, min(size, len(words))))


def _to_signed(value, bits):
    return (value + 2 ** (bits - 1)) % 2**bits - 2 ** (bits - 1)


def _xxhash64(*parts):
    """Reproduce Spark's `xxhash64` for arguments given as bytes."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return _to_signed(state, 64)


def _murmur3(*numbers):
    """Reproduce Spark's `hash` (Murmur3) for 32-bit integers."""

    def rotate_left(value, n_bits):
        return (value % 2**32 << n_bits | value % 2**32 >> 32 - n_bits) % 2**32

    state = 42
    for number in numbers:
        state ^= rotate_left(number * 0xCC9E2D51, 15) * 0x1B873593
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32 ^ 4
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor % 2**32
    return _to_signed(state, 32)


def compute_fingerprint(text, shingle_words, n_bins, bits):
    """Return a text's one-permutation MinHash as hex.

    Empty bins are densified from the other bins, each using its own probe sequence.
    """
    bins = {}
    for shingle in get_shingles(text, shingle_words):
        hash_value = _xxhash64(*(word.encode() for word in shingle))
        bin_id = (hash_value + 2**63) * n_bins // 2**64
        bins[bin_id] = min(hash_value, bins.get(bin_id, hash_value))

    def probe_sequence(bin_id):
        yield bin_id
        yield from (_murmur3(bin_id, attempt) % n_bins for attempt in range(12))
        yield from sorted(
            bins, key=lambda other: (_murmur3(other, bin_id, -1) // n_bins, other)
        )

    packed = 0
    for bin_id in range(n_bins):
        hash_value = next(
            bins[other] for other in probe_sequence(bin_id) if other in bins
        )
        mixed = _xxhash64(
            hash_value.to_bytes(8, "little", signed=True), bin_id.to_bytes(4, "little")
        )
        packed = packed << bits | mixed % 2**bits
    return f"{packed:0{n_bins * bits // 4}x}"


def rank_documents(rows, items, k=50, saturation=20, length_percent=50):
    """Score all documents with BM25 and yield (item id, rank, doc id, score) for each top `k`."""

    def count_terms(text):
        return Counter(
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        )

    corpus = [
        (doc_id, tf, tf.total()) for doc_id, text in rows if (tf := count_terms(text))
    ]
    doc_freq = Counter(term for _, tf, _ in corpus for term in tf)
    n_terms = sum(length for _, _, length in corpus)
    for item_id, text in set(items):
        scored, query_terms = [], count_terms(text)
        for doc_id, tf, length in corpus:
            norm = (
                100 - length_percent + length_percent * length * len(corpus) // n_terms
            )
            score = 0
            for term in query_terms.keys() & tf.keys():
                idf = math.floor(
                    1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freq[term] + 1))
                )
                score += idf * (
                    10**9 * tf[term] // (1000 * tf[term] + saturation * norm)
                )
            scored += [(doc_id, score)] * (score > 0)
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        yield from ((item_id, rank, *pair) for rank, pair in enumerate(scored[:k], 1))


def make_dual_tokenizer(json_path, ranks_path, model_path):
    """Return a function that encodes a text as (id, bytes) pairs with both tokenizer libraries."""
    tokenizer = Tokenizer.from_file(json_path)
    encoding = load_tiktoken_encoding(ranks_path)
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=model_path)

    def piece_to_bytes(piece):
        match = re.fullmatch("<0x(..)>", piece)
        return bytes.fromhex(match[1]) if match else piece.replace("▁", " ").encode()

    def tokenize(text):
        ids = tokenizer.encode(f" {text}", add_special_tokens=False).ids
        a = [(n, encoding.decode_single_token_bytes(n)) for n in ids]
        b = [
            (n, piece_to_bytes(model.id_to_piece(n))) for n in model.encode(text or "")
        ]
        decoded = {b"".join(token_bytes for _, token_bytes in side) for side in (a, b)}
        return (a, b) if text and decoded == {f" {text}".encode()} else ([], [])

    return tokenize


def align_token_groups(a, b):
    """Return token ids grouped by shared byte boundaries, and the B range each A token overlaps."""
    a_index, b_index = (
        [n for n, (_, raw) in enumerate(side) for _ in raw] for side in (a, b)
    )
    a_ends, b_ends = ([0, *accumulate(len(raw) for _, raw in side)] for side in (a, b))
    groups = [
        [
            [
                token_id
                for token_id, _ in side[
                    byte_to_token[start] : byte_to_token[end - 1] + 1
                ]
            ]
            for side, byte_to_token in ((a, a_index), (b, b_index))
        ]
        for start, end in sliding_windows(sorted({*a_ends} & {*b_ends}), 2)
    ]
    return groups, [
        (b_index[start], b_index[end - 1] + 1)
        for start, end in sliding_windows(a_ends, 2)
    ]
