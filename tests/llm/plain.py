"""Brute-force reference implementations of the corpus operators, over lists of ``(doc_id, text)``."""

import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import xxhash

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return words((text or "").encode().lower().decode())


def sliding_windows(items, window_size):
    return [
        items[start : start + window_size]
        for start in range(len(items) - window_size + 1)
    ]


def removal_masks(sequences, window_size):
    """Yield a mask per ``(doc_id, symbols)`` covering windows that also occur under a lower ID."""
    min_doc_ids = {}
    for doc_id, symbols in sorted(row for row in sequences if row[0] is not None):
        for window in sliding_windows(symbols, window_size):
            min_doc_ids.setdefault(window, doc_id)
    for doc_id, symbols in sequences:
        mask = np.zeros(len(symbols), bool)
        for start, window in enumerate(sliding_windows(symbols, window_size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                mask[start : start + window_size] = True
        yield mask


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def without_repeated_bytes(docs, window_size):
    """Deduplicate byte windows and return each document's ID, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    return [
        (doc_id, mask_to_spans(mask), np.frombuffer(data, np.uint8)[~mask].tobytes())
        for (doc_id, data), mask in zip(encoded, removal_masks(encoded, window_size))
    ]


def without_repeated_words(docs, window_size):
    """Deduplicate word windows and return each document's ID, removed spans and remaining words."""
    tokenized = [(doc_id, tuple(words(text))) for doc_id, text in docs]
    return [
        (
            doc_id,
            mask_to_spans(mask),
            [word for word, is_removed in zip(tokens, mask) if not is_removed],
        )
        for (doc_id, tokens), mask in zip(
            tokenized, removal_masks(tokenized, window_size)
        )
    ]


def find_secret_spans(text):
    """Return ``(kind, start, end)`` for the always-reported kinds, sorted by start, then pattern order."""
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text):
    """Return word, word-character, symbol, duplicate-line and repeated-word counts, plus a failure flag."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def simhash(text):
    tokens = lowercase_words(text)
    shingles = sliding_windows(tokens, 3) or [tokens] * bool(tokens)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    """Link fingerprints by Hamming distance and label each with its connected component's lowest index."""
    labels = [None] * len(fingerprints)
    hashes = np.array(fingerprints, np.uint64)
    for root in range(len(hashes)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = root
                stack += np.flatnonzero(
                    np.bitwise_count(hashes ^ hashes[node]) <= max_distance
                ).tolist()
    return labels


def best_fit_remaining_capacities(lengths, capacity):
    """Run best-fit bin packing in input order by linear scan and return each bin's remaining capacity."""
    remaining_capacities = []
    for length in lengths:
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return remaining_capacities


def capped_targets(sizes, weights, budget, epochs):
    """Allocate the budget to sources by weight, redistributing any excess over their epoch caps."""
    targets = {}
    while uncapped := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: epochs * sizes[s]
            for s in uncapped
            if scale * weights[s] > epochs * sizes[s]
        }
        targets |= newly_capped or {
            source: scale * weights[source] for source in uncapped
        }
    return dict.fromkeys(sizes, 0) | targets


class KneserNey:
    """Interpolated modified Kneser-Ney smoothing, backed by dictionaries keyed by n-gram."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        self.own = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for _ in range(order):
            discounts = self._discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                discount = discounts[min(count, 3) - 1]
                self.own[ngram] = count - discount
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discount
            counts = Counter(ngram[1:] for ngram in counts)
        self.token_total = self.tokens.total()

    def grams(self, text):
        return sliding_windows(
            (*[" start"] * (self.order - 1), *lowercase_words(text), " end"), self.order
        )

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.tokens) + 1)
        )
        if not (context_count := self.total[ngram[:-1]]):
            return lower_order_prob
        return (
            self.own.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob
        ) / context_count

    def scores(self, text):
        """Return the token count, in-vocabulary count, and unigram and model log10 likelihoods."""
        ngrams = self.grams(text)
        unigram_counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.token_total + 0.1 * (len(self.tokens) + 1)
        return (
            len(ngrams),
            sum(count > 0 for count in unigram_counts),
            sum(log10((count + 0.1) / smoothed_total) for count in unigram_counts),
            sum(log10(self.probability(ngram)) for ngram in ngrams),
        )

    @staticmethod
    def _discounts(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return discounts
        return 0.5, 1.0, 1.5
