"""Tests for tokenization, Huffman coding and lossless token file round trips."""

import random
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.errors import DatasetExistsError, MissingDatasetError
from modelyard.llm.batches import lengths_to_offsets
from modelyard.llm.huffman import HuffmanCode, code_lengths
from modelyard.llm.token_files import read_token_files, write_token_files
from modelyard.llm.tokenizing import read_vocabulary, tokenize
from tests.llm.examples import EDGE_CASE_DOCUMENTS, to_multiset


def expected_tokens(
    vocabulary: str, rows: list[tuple] = EDGE_CASE_DOCUMENTS
) -> list[tuple]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(vocabulary))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]


def unpack_token_ids(rows) -> list[tuple]:
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None, database=None, derandomize=True, max_examples=30)
@given(
    st.lists(st.sampled_from([1, 2, 5, 30, 1000]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    candidates = candidates[(0.5**candidates).sum(axis=1) <= 1]
    *lengths, unused_symbol_length = code_lengths(
        np.array([*counts, 0]), max_bits
    ).tolist()
    assert lengths in candidates.tolist() and unused_symbol_length == 0
    assert np.dot(lengths, counts) == (candidates @ counts).min()


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_size=2)
    data, offsets, checkpoints = code.encode(
        np.array([0, 1, 2, 3, 1]), np.array([0, 5])
    )
    assert data[: offsets[1]].tolist() == [0b10_0_110_11, 0b1_0_000000]
    assert checkpoints.tolist() == [0, 3, 9]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=30), max_size=6), st.integers(1, 9)
)
def test_huffman_coding_round_trips(rows, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 24), block_size)
    n_ids = np.array([len(row) for row in rows], int)
    ids = np.array(sum(rows, []), int)
    assert (
        code.decode(code.encode(ids, lengths_to_offsets(n_ids)), n_ids).tolist()
        == ids.tolist()
    )


def test_corruption_is_isolated_to_one_block():
    ids = np.arange(64) % 9
    code = HuffmanCode(code_lengths(np.arange(1, 10), 8), 16)
    encoded = code.encode(ids, np.array([0, 64]))
    # Deliberately corrupt the first byte.
    encoded.data[0] ^= 0xFF
    is_correct = code.decode(encoded, np.array([64])) == ids
    assert not is_correct[:16].all() and is_correct[16:].all()


def test_whitespace_preserving_vocabulary_tokenizes_full_texts(odd_docs):
    token_rows = tokenize(odd_docs, "byte_bpe_50k.json", end_id=1).collect()
    assert to_multiset(unpack_token_ids(token_rows)) == to_multiset(
        expected_tokens("byte_bpe_50k.json")
    )


def test_word_cache_does_not_change_token_ids(docs):
    fragments = [
        *" \n\t\x1c\xa0.,'!#|~0aAJİΣß\u030c\u0301",
        "'s",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    rows = [
        (doc_id, "".join(random.Random(doc_id).choices(fragments, k=25)))
        for doc_id in range(3000)
    ]
    token_rows = tokenize(docs(rows), "word_bpe_49k.json", end_id=1).collect()
    assert to_multiset(unpack_token_ids(token_rows)) == to_multiset(
        expected_tokens("word_bpe_49k.json", rows)
    )


def test_token_files_store_all_ids_in_document_order(spark, odd_docs, tmp_path):
    tokens_df = tokenize(odd_docs, "word_bpe_49k.json", end_id=1)
    path = str(tmp_path / "tokens")
    write_token_files(tokens_df, path, tokens_per_shard=20_000)
    rows = read_token_files(spark, path).sort("start").collect()
    assert to_multiset(unpack_token_ids(rows)) == to_multiset(
        expected_tokens("word_bpe_49k.json")
    )
    *starts, n_tokens = accumulate((row.n_tokens for row in rows), initial=0)
    assert [row.start for row in rows] == starts
    shards = sorted((tmp_path / "tokens/shards").glob("part-*"))
    stored_doc_ids = [
        doc_id
        for shard in shards
        for doc_id in pq.read_table(shard)["doc_id"].to_pylist()
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in rows]
        == [None, None, 1, 2, 3, 4, 4, 5, 5, 6, 7, 8]
    )
    assert (
        len(shards) > 1
        and sum(shard.stat().st_size for shard in shards) < 1.2 * n_tokens
    )
    with pytest.raises(DatasetExistsError):
        write_token_files(tokens_df, path)


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, 0, 0, b"")])])
def test_files_without_ids_can_be_read(spark, frame, tmp_path, rows, expected):
    path = str(tmp_path / "tokens")
    with pytest.raises(MissingDatasetError):
        read_token_files(spark, path)
    write_token_files(frame("doc_id bigint, ids binary", rows), path)
    assert read_token_files(spark, path).collect() == expected
