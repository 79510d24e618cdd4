"""Brute-force reference implementations of the text operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(text, lower=True)
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_near_duplicates(
    texts: dict[int, str | None], threshold_pct: int = 80
) -> list[tuple[int, int, int]]:
    """Return each document's ID, shingle count and component using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    parents = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (n_common := len(a & b)) and 100 * n_common >= threshold_pct * (
            len(a) + len(b) - n_common
        ):
            low, high = sorted((find_root(id_a), find_root(id_b)))
            parents[high] = low
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), find_root(doc_id)) for doc_id in texts
    )


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        is_removed = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                is_removed[i : i + length] = [True] * length
        segments = groupby(range(len(text)), is_removed.__getitem__)
        spans = [list(span) for removed, span in segments if removed]
        remaining = bytes(
            byte for byte, removed in zip(text, is_removed) if not removed
        )
        results.append(([(span[0], span[-1] + 1) for span in spans], remaining))
    return results


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's n_tokens, n_known and log10 probability under a smoothed unigram model."""
    counts = Counter(
        token for text in train_texts for token in [*words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_text = [
        [counts[token] for token in [*words(text, lower=True), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )
        for freqs in freqs_by_text
    ]


def find_leaked_items(
    texts: list[str], items: list[str], n: int
) -> dict[int, list[int]]:
    """Map each text's index to the items it shares a word n-gram with, omitting unmatched texts."""

    def get_ngrams(text: str) -> list[tuple[str, ...]]:
        tokens = words(text, lower=True)
        return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]

    inverted_index = defaultdict(set)
    for item_id, item in enumerate(items):
        for ngram in get_ngrams(item):
            inverted_index[ngram].add(item_id)
    matches = (
        sorted(
            {item_id for ngram in get_ngrams(text) for item_id in inverted_index[ngram]}
        )
        for text in texts
    )
    return {doc_id: item_ids for doc_id, item_ids in enumerate(matches) if item_ids}


def longest_common_subsequence_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row = row[:]
        for i, candidate in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1 if item == candidate else max(row[i], prev_row[i + 1])
            )
    return row[-1]
