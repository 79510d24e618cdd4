"""Tests for benchmark decontamination, using synthetic items and leaks."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import decontamination
from modelyard.llm.decontamination import (
    RetrievalConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from modelyard.llm.latent_space import NO_TERM, Passages, fit_latent_space, compute_idf
from tests.llm import brute_force
from tests.llm.examples import replace_random_words, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def wrap_in_random_text(passage: str, seed: int) -> str:
    return f"{generate_text(seed % 70, 5000 + seed)} {passage} {generate_text(40, 6000 + seed)}"


def collect_leaked_items(leaks_df) -> dict[int, list]:
    return dict(
        leaks_df.filter("contaminated").select("doc_id", "leaks.item_id").collect()
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_reference(left, right):
    assert lcs_length(left, right) == brute_force.longest_common_subsequence_length(
        left, right
    )


def test_latent_space_matches_full_svd(frame):
    rng = random.Random(0)
    texts = [
        " ".join(f"t{i % 3}w{rng.randrange(4)}" for _ in range(9)) for i in range(60)
    ]
    texts_df = frame("text string, weight double", [(text, 1.0) for text in texts])
    idf = compute_idf(texts_df)
    blocks = Passages.of(pa.array(texts)).blocks[::2]
    terms = np.setdiff1d(blocks, [NO_TERM])
    matrix = (blocks[:, :, None] == terms).any(axis=1) * idf[terms]
    _, values, vectors = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )
    actual = (
        fit_latent_space(texts_df, idf, rank=4).load().term_vectors[terms, :3]
        / idf[terms, None]
    )
    expected = vectors[:3].T / values[:3]
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-6)


def test_latent_space_covers_every_document_in_large_corpus(docs, frame):
    words = [f"topic{i}" for i in range(60)]
    corpus_df = docs((doc_id, f"{word} " * 15_000) for doc_id, word in enumerate(words))
    space = decontamination._fit_space(
        corpus_df, frame(ITEMS_SCHEMA, [(1, generate_text(20, 1))]), RetrievalConfig()
    )
    vectors = space.load().embed(Passages.of(pa.array(words)), 0, len(words))
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(words)), atol=1e-3)


def test_finds_verbatim_and_reworded_leaks_with_more_items_than_dimensions(docs, frame):
    items = [generate_text(12 + i % 60, i) for i in range(400)]
    verbatim = [
        wrap_in_random_text(item.upper().replace(" ", "” “"), i)
        for i, item in enumerate(items)
    ]
    reworded = [
        replace_random_words(item, len(item.split()) // 5, i)
        for i, item in enumerate(items)
    ]
    clean = [generate_text(300, seed) for seed in range(1000, 1200)]
    texts = (
        verbatim
        + [wrap_in_random_text(item, i) for i, item in enumerate(reworded)]
        + clean
    )
    config = RetrievalConfig(block_bytes=100_000)
    benchmark_df = frame(ITEMS_SCHEMA, enumerate(items))
    leaks = collect_leaked_items(
        find_leaks(docs(enumerate(texts)), benchmark_df, config)
    )
    assert all(
        doc_id < 800 and item_ids == [doc_id % 400]
        for doc_id, item_ids in leaks.items()
    )
    assert leaks.keys() >= set(range(400)) and len(leaks) >= 400 + 0.97 * 400


def test_weak_match_requires_answer_or_exact_quote(docs, frame):
    question = generate_text(40, 1)
    answer = "forty two"
    reworded = replace_random_words(question, 18, 0)
    benchmark_df = frame(f"{ITEMS_SCHEMA}, answer string", [(7, question, answer)])
    quotation = " ".join(question.split()[:20])
    texts = [
        wrap_in_random_text(text, 3)
        for text in (f"{reworded} {answer}", quotation, reworded, answer)
    ]
    corpus_df = docs(
        enumerate(texts + [generate_text(300, seed) for seed in range(1000, 1050)])
    )
    leaks_df = find_leaks(corpus_df, benchmark_df).selectExpr("doc_id", "inline(leaks)")
    leak, quoted = sorted(leaks_df.collect())
    assert (quoted.doc_id, quoted.answered) == (1, False) and 0.5 <= quoted.lcs < 0.65
    assert (leak.doc_id, leak.item_id, leak.answered) == (
        0,
        7,
        True,
    ) and 0.55 <= leak.lcs < 0.65


def test_finds_all_minimum_length_quotes_in_large_benchmark(docs, frame):
    def sample_quote(item_id: int, n_words: int) -> str:
        start = random.Random(item_id).randrange(
            len(words := items[item_id].split()) - n_words + 1
        )
        return " ".join(words[start : start + n_words])

    items = [generate_text(30 + i % 60, 10_000 + i) for i in range(3000)]
    items += [
        f"{generate_text(20, 1)} {sample_quote(0, 13)}",
        f"{generate_text(40, 2)} {'la ' * 20}",
    ]
    texts = [wrap_in_random_text(sample_quote(i, 13), i) for i in range(500)]
    texts += [f"x {sample_quote(i, 11)} x" for i in range(500, 550)]
    texts += [
        sample_quote(550, 13),
        f"{generate_text(83, 3)} {sample_quote(551, 13)}",
        wrap_in_random_text("la " * 13, 4),
    ]
    expected = brute_force.find_leaked_items(texts, items, 13)
    corpus_df = docs(enumerate(texts))
    benchmark_df = frame(ITEMS_SCHEMA, enumerate(items))
    assert len(expected) == 503 and expected[0] == [0, 3000]
    assert collect_leaked_items(find_leaks(corpus_df, benchmark_df)) == expected
    assert {
        row.doc_id for row in drop_contaminated(corpus_df, benchmark_df).collect()
    } == set(range(500, 550))


def test_quotes_and_complete_short_items_bypass_cosine_threshold(docs, frame):
    items = [generate_text(size, size) for size in range(14)]
    long_item = generate_text(80, 99).split()
    excerpts = (long_item[30:43], long_item[30:42], long_item[30:36], long_item[36:43])
    texts = [wrap_in_random_text(item, 40 + i) for i, item in enumerate(items)] + list(
        map(" ".join, excerpts)
    )
    benchmark_df = frame(ITEMS_SCHEMA, enumerate([*items, " ".join(long_item)]))
    leaks_df = find_leaks(
        docs(enumerate(texts), 1), benchmark_df, RetrievalConfig(min_cosine=2.0)
    )
    assert collect_leaked_items(leaks_df) == {i: [i] for i in range(8, 15)}


def test_handles_edge_case_documents_and_items(odd_docs, frame):
    tail_excerpt = " ".join(generate_text(30_000, 5).split()[29_000:29_900])
    items = [
        (None, generate_text(50, 2)),
        (1, None),
        (2, ""),
        (3, "the of"),
        (5, generate_text(60, 1)),
    ]
    benchmark_df = frame(
        ITEMS_SCHEMA,
        [
            *items,
            *[(4, tail_excerpt)] * 2,
            (6, generate_text(40, 3)),
            (7, generate_text(40, 3)),
        ],
    )
    leaks_df = find_leaks(
        odd_docs, benchmark_df.selectExpr("*", "0 AS row", "0 AS weight")
    )
    assert collect_leaked_items(leaks_df) == {None: [5], 4: [None], 5: [6, 7], 7: [4]}
    assert leaks_df.count() == odd_docs.count()
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        [None, 1, 2, 3, 5, 6, 8]
    )


def test_empty_tables_have_no_leaks(docs, frame):
    assert (
        find_leaks(docs([]), frame(ITEMS_SCHEMA, [(1, generate_text(20, 1))])).collect()
        == []
    )
    assert find_leaks(docs([(1, None)]), frame(ITEMS_SCHEMA, [])).collect() == [
        (1, False, [])
    ]
