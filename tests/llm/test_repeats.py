"""Tests for suffix sorting and repeated-span removal against brute-force window counting."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.repeats import remove_repeats
from modelyard.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.examples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    replace_random_words,
    generate_text,
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    pieces=st.lists(st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 30]), max_size=20),
    depth=st.sampled_from([7, 21, 1000]),
    cut=st.sampled_from([9, 40, 1000]),
)
def test_suffixes_are_sorted_at_any_shallow_sort_depth(pieces, depth, cut):
    text = b"".join(pieces)
    starts = np.arange(len(text) + 1)
    ends = np.minimum(starts + cut, len(text))
    result = sort_suffixes(np.frombuffer(text, np.uint8), starts, ends, depth)
    sorted_suffixes, expected_order = zip(
        *sorted((text[start : start + cut], start) for start in starts)
    )
    assert result.order.tolist() == list(expected_order)
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert result.shares.tolist() == [0, *lcp_lengths]


def assert_matches_brute_force(
    docs, rows: list[tuple], min_length: int, **options
) -> None:
    actual = remove_repeats(docs(rows, 3), min_length, **options).collect()
    expected = brute_force.remove_repeated_spans([text for _, text in rows], min_length)
    assert to_multiset(
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    ) == to_multiset(
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, expected)
    )


@pytest.mark.parametrize("max_bucket", [3, 1000])
def test_removes_repeated_spans_regardless_of_bucket_size(docs, max_bucket):
    passage = generate_text(60, 7)
    boundary_span = "".join(random.Random(0).choices("abcdefgh", k=200))
    texts = [
        f"{generate_text(i % 9, i)} {passage[i:]} {generate_text(i % 4, i // 2)}"
        for i in range(0, 240, 5)
    ]
    texts += [replace_random_words(generate_text(300, 8), 3, seed) for seed in range(6)]
    texts += [
        f"1{boundary_span}2",
        f"3{boundary_span}{boundary_span}4",
        f"5{boundary_span[:0:-1]}6",
        f"7{boundary_span[:0:-1]}8",
    ]
    texts += [
        "é" * 100,
        "ü" * 101,
        "one two " * 90,
        generate_text(40, 9)[:150],
        generate_text(40, 9)[150:],
    ]
    assert_matches_brute_force(
        docs, [*EDGE_CASE_DOCUMENTS, *enumerate(texts, 10)], 200, max_bucket=max_bucket
    )


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_over_small_alphabet_match_brute_force(docs, length):
    rng = random.Random(length)
    rows = [(doc_id, "".join(rng.choices("ab", k=doc_id))) for doc_id in range(120)] + [
        (120, "c")
    ]
    assert_matches_brute_force(docs, rows, length, max_bucket=150)


def test_remove_repeats_handles_empty_input(docs):
    assert remove_repeats(docs([])).collect() == []
