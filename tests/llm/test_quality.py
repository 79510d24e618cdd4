"""Tests for count-based quality rules and likelihood-ratio scoring against trusted text."""

from collections import Counter

import numpy as np
import pytest

from modelyard.llm import documents
from modelyard.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    hashed_ngrams,
    score_quality,
)
from tests.llm import brute_force
from tests.llm.examples import EDGE_CASE_DOCUMENTS, to_multiset, generate_text

# Deliberately corrupted test data.
LOW_QUALITY_TEXTS = [
    generate_text(80, 900).replace(" ", "### "),
    generate_text(80, 901).upper().replace(" ", "!! "),
]
REPETITIVE_TEXTS = [
    "one " * 30,
    "a b\n\n \n \na b\na b \na b\r",
    f"{generate_text(15, 1)} {generate_text(70, 2)} {generate_text(15, 1)}",
    f"{generate_text(15, 1)} {generate_text(69, 2)} {generate_text(15, 1)}",
    generate_text(19, 3),
    generate_text(20, 3),
]


@pytest.fixture(scope="module")
def corpus(docs):
    return docs(
        enumerate(
            [generate_text(300, seed) for seed in range(100, 160)]
            + LOW_QUALITY_TEXTS * 6
        )
    )


@pytest.fixture(scope="module")
def model(corpus, docs):
    return fit_quality_model(
        corpus, docs([(doc_id, None) for doc_id in (*range(30), 0, None)])
    )


def test_quality_counts_match_brute_force(docs, model):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(REPETITIVE_TEXTS + LOW_QUALITY_TEXTS, 10)]
    scored_rows = score_quality(docs(rows), model).collect()
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert to_multiset(row[:6] for row in scored_rows) == to_multiset(expected)
    failed_ids = {row.doc_id for row in scored_rows if row.base_failed}
    assert failed_ids == {None, 1, 2, 3, 6, 8, 10, 11, 13, 14}
    assert {row.doc_id for row in scored_rows if not row.kept} == failed_ids | {16, 17}


def test_drop_low_quality_preserves_unseen_prose_and_columns(corpus, model):
    filtered_df = drop_low_quality(corpus, model)
    assert filtered_df.columns == corpus.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(60))


def test_score_is_mean_log_ratio_of_smoothed_multinomials(docs):
    df = docs([(0, "a b a."), (1, "a, b ## c")])
    hashed_rows = df.select("doc_id", hashed_ngrams(documents.text())).collect()
    buckets = {
        doc_id: [ngram % 64 for ngram in ngrams] for doc_id, ngrams in hashed_rows
    }
    target_counts = Counter(buckets[0])
    raw_counts = Counter(buckets[0] + buckets[1])
    log_ratios = [
        np.log((target_counts[bucket] + 5) / (raw_counts[bucket] * 8 / 19 + 5))
        for bucket in buckets[1]
    ]
    scored_df = score_quality(
        df, fit_quality_model(df, df.filter("doc_id = 0"), bucket_bits=6)
    )
    assert (len(buckets[0]), len(buckets[1])) == (8, 11)
    assert scored_df.filter("doc_id = 1").first().log_ratio == pytest.approx(
        np.mean(log_ratios), abs=1e-4
    )


@pytest.mark.parametrize("n_trusted", [300_000, 1_100_000])
def test_fit_uses_all_trusted_documents_for_large_id_sets(
    spark, corpus, model, n_trusted
):
    # As in the ``model`` fixture, the trusted IDs present in the corpus are 0 to 29.
    trusted_df = spark.range(30 - n_trusted, 30).toDF("doc_id")
    assert np.array_equal(
        fit_quality_model(corpus, trusted_df).log_ratios, model.log_ratios
    )


def test_scores_meet_zero_threshold_without_trusted_text(docs, odd_docs):
    empty_model = fit_quality_model(docs([]), docs([]), bucket_bits=3)
    assert score_quality(docs([]), empty_model).collect() == []
    retained_rows = drop_low_quality(odd_docs, empty_model, min_score=0.0).collect()
    assert Counter(row.doc_id for row in retained_rows) == {None: 1, 4: 2, 5: 2, 7: 1}
