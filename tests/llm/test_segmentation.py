"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from modelyard.llm.batches import list_array, mix64
from modelyard.llm.gumbel_search import sample_without_replacement
from modelyard.llm.lattice import Lattice, Vocabulary
from modelyard.llm.queries import PIECE_MODEL
from modelyard.llm.segmentation import decode_pieces, sample_segmentations
from modelyard.llm.tokenizing import read_vocabulary
from tests.llm.examples import EDGE_CASE_DOCUMENTS, to_multiset, generate_text

TEXT, SHARPNESS = "to be", 0.2


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_model(read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def chances(vocabulary) -> dict[tuple, float]:
    """Map every segmentation of ``TEXT`` to its probability."""
    piece_ids = {
        vocabulary.spellings[piece_id].as_py(): piece_id
        for piece_id in vocabulary.ordinary.tolist()
    }

    def enumerate_paths(suffix: bytes) -> list[tuple]:
        prefixes = (
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_ids
        )
        return [
            (piece_ids[prefix], *tail)
            for prefix in prefixes
            for tail in enumerate_paths(suffix[len(prefix) :])
        ] or [()]

    paths = enumerate_paths(f" {TEXT}".encode())
    weights = np.exp(
        [SHARPNESS * vocabulary.scores[list(path)].sum() for path in paths]
    )
    return dict(zip(paths, weights / weights.sum()))


def draw(vocabulary: Vocabulary, n_texts: int, n_samples: int) -> list[list[tuple]]:
    """For each draw, return (piece IDs, probability, inclusion probability) per copy of ``TEXT``."""
    lattice = Lattice(pa.array([TEXT] * n_texts), vocabulary, SHARPNESS)
    samples = sample_without_replacement(
        lattice, mix64(np.arange(n_texts, dtype="u8")), n_samples
    )
    return [
        list(
            zip(map(tuple, list_array(pieces, offsets).to_pylist()), *np.exp(log_probs))
        )
        for exists, pieces, offsets, *log_probs in samples
        if exists.all()
    ]


def test_exhaustive_sampling_returns_each_segmentation_once(vocabulary, chances):
    samples = [batch[0] for batch in draw(vocabulary, 1, len(chances) + 2)]
    assert len(samples) == len(chances) > 10
    assert {path: prob for path, prob, _ in samples} == pytest.approx(chances)
    assert {inclusion_prob for *_, inclusion_prob in samples} == {1.0}


def test_draws_follow_sampling_without_replacement(vocabulary, chances):
    n_texts = 40_000
    batches = draw(vocabulary, n_texts, 3)
    estimates = Counter()
    first_counts, second_counts = (
        Counter(path for path, *_ in batch) for batch in batches[:2]
    )
    for path, prob, inclusion_prob in sum(batches, []):
        estimates[path] += prob / inclusion_prob / n_texts
    for path, prob in chances.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for other_path, p in chances.items()
            if other_path != path
        )
        assert first_counts[path] / n_texts == pytest.approx(prob, abs=0.008)
        assert second_counts[path] / n_texts == pytest.approx(
            second_draw_prob, abs=0.008
        )
        assert estimates[path] == pytest.approx(prob, abs=0.008)
    assert all(
        len({path for path, *_ in text_samples}) == 3 for text_samples in zip(*batches)
    )


def test_edge_case_texts_round_trip(odd_docs):
    encoded_df = sample_segmentations(odd_docs, PIECE_MODEL, n_samples=3)
    rows = encoded_df.collect()
    processor = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    expected = to_multiset((doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS)
    assert (
        to_multiset((row.doc_id, processor.decode(row.samples[-1].ids)) for row in rows)
        == expected
    )
    assert all(row.round_trips for row in rows)
    distinct_sample_counts = Counter(
        len({tuple(sample.ids) for sample in row.samples}) for row in rows
    )
    assert distinct_sample_counts == {1: 3, 2: 1, 3: 8}
    first_sample_df = encoded_df.selectExpr(
        "doc_id", "samples[0].ids AS ids", "0 AS text"
    )
    assert (
        to_multiset(decode_pieces(first_sample_df, PIECE_MODEL).collect()) == expected
    )


def test_sampling_is_deterministic_per_doc_id_and_seed(docs):
    def sample_ids(rows, n_partitions: int, seed: int = 0) -> dict[int, list]:
        encoded_df = sample_segmentations(
            docs(rows, n_partitions), PIECE_MODEL, seed=seed
        )
        return dict(encoded_df.select("doc_id", "samples.ids").collect())

    rows = [(doc_id, generate_text(100, doc_id // 2)) for doc_id in range(6)]
    baseline = sample_ids(rows, 1)
    assert sample_ids(rows[:1:-1], 2).items() <= baseline.items()
    assert baseline[0] != baseline[1] and sample_ids(rows, 1, seed=1)[0] != baseline[0]


def test_handles_empty_input_and_invalid_piece_ids(docs, frame):
    assert sample_segmentations(docs([]), PIECE_MODEL).collect() == []
    assert sample_segmentations(docs([(1, None)]), PIECE_MODEL).first() == (
        1,
        [([], 0, 0)],
        True,
    )
    df = frame(
        "doc_id bigint, ids array<int>", [(1, None), (2, [1, None, -1, 10**6, 258])], 1
    )
    assert sorted(decode_pieces(df, PIECE_MODEL).collect()) == [(1, ""), (2, "�")]
