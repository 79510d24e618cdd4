"""Tests for the similarity join and connected components against an all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pytest

from modelyard.llm.components import connected_components, find_local_roots
from modelyard.llm.jaccard import drop_near_duplicates, near_duplicate_components
from modelyard.llm.shingles import SimilarityConfig
from modelyard.operators import skew
from tests.llm import brute_force
from tests.llm.examples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    replace_random_words,
    generate_text,
)


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build near-threshold clusters, a chain, shared boilerplate and exact boundary pairs."""
    words = generate_text(400, 1).split()
    unique_words = [f"w{i}" for i in range(300)]
    texts = [
        replace_random_words(generate_text(120, 2), seed % 5, seed)
        for seed in range(150)
    ]
    texts += [
        replace_random_words(generate_text(100, seed), n, n)
        for seed in range(10, 40)
        for n in (1, 2, 3)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(60, 3)} {generate_text(seed % 25, seed)}"
        for seed in range(100, 160)
    ]
    texts += [
        " ".join(unique_words[a:b])
        for a, b in ((0, 104), (0, 84), (150, 254), (150, 233))
    ]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "É b",
        "é b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
        "",
        " ",
        None,
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    "percent, group_shingles", [(80, 2**16), (80, 1000), (60, 3000)]
)
def test_components_match_all_pairs_reference(
    docs, monkeypatch, percent, group_shingles
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 16)
    texts = make_near_duplicate_corpus()
    config = SimilarityConfig(percent=percent)
    components_df = near_duplicate_components(
        docs(texts.items(), 3), config, group_shingles
    )
    assert sorted(components_df.collect()) == brute_force.find_near_duplicates(
        texts, percent
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(
    spark, docs, monkeypatch
):
    n_compared = spark.sparkContext.accumulator(0)

    def count_compared_rows(similarity, batches):
        n_compared.add(sum(map(len, batches)))
        return []

    monkeypatch.setattr("modelyard.llm.jaccard._compare", count_compared_rows)
    rows = [
        (doc_id, replace_random_words(generate_text(200, 1), 1, doc_id))
        for doc_id in range(1000)
    ]
    assert {
        row.component_id for row in near_duplicate_components(docs(rows)).collect()
    } == {0}
    assert n_compared.value == 0


def test_clusters_edge_case_rows_by_text(docs):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, replace_random_words(generate_text(60, 1), 1, 0)),
        (10, replace_random_words(generate_text(30_000, 5), 99, 0)),
    ]
    component_ids = {(None, generate_text(60, 1)): 9, rows[-1]: 7}
    expected = [
        (row[0], len(brute_force.shingles(row[1])), component_ids.get(row, row[0]))
        for row in rows
    ]
    assert to_multiset(near_duplicate_components(docs(rows)).collect()) == to_multiset(
        expected
    )


def test_keeps_one_row_per_component_and_preserves_columns(docs):
    corpus_df = docs(
        [
            *EDGE_CASE_DOCUMENTS,
            (9, generate_text(60, 1)),
            (0, generate_text(40, 3).upper().replace("É", "é")),
        ]
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, *range(10)]
    )


def test_empty_table_has_no_components(docs):
    assert near_duplicate_components(docs([])).collect() == []


def test_resolves_roots_of_shuffled_chain_and_star_graphs(frame):
    chain = random.Random(0).sample(range(20), 20)
    edges = [*zip(chain, chain[1:]), *((29, leaf) for leaf in range(20, 30)), (30, 30)]
    roots = [0] * 20 + [20] * 10 + [30]
    assert find_local_roots(31, *np.transpose(edges)).tolist() == roots
    actual = connected_components(frame("one int, other int", edges * 2)).collect()
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
