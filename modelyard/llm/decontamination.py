"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Each corpus passage is embedded and compared with the benchmark passages by cosine similarity.
Candidates are filtered by IDF-weighted term overlap, then their context is aligned with the full
item. A short quotation barely affects a passage's cosine similarity, so a word n-gram index of the
items also adds every quotation as a candidate. The benchmark is broadcast in size-checked blocks
to avoid shuffling the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import TooLargeError
from modelyard.llm import documents
from modelyard.llm.batches import Columns, iter_chunks, map_partitions
from modelyard.llm.latent_space import (
    BLOCK_WORDS,
    LatentSpace,
    Passages,
    BroadcastLatentSpace,
    fit_latent_space,
    compute_idf,
    to_term_blocks,
)
from modelyard.llm.quotations import RunIndex
from modelyard.runtime import MAX_BROADCAST_BYTES, broadcast_if_small, materialize

# Number of trailing words used as the answer when an item has none.
CLOSING_WORDS = 4

_COSINES_AT_ONCE = 2**18
_EVIDENCE = "cosine double, lcs double, answered boolean"
_LEAKS = f"row {documents.ROW_KEY_TYPE}, item_id bigint, {_EVIDENCE}"


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval and leak detection.

    Term frequencies, the latent space and the search cover every document and item. When fitting
    the space, a corpus larger than the benchmark is downweighted to the same total weight.
    ``min_overlap`` is the fraction of a benchmark passage's squared TF-IDF weight that a candidate
    must contain. An item has leaked if a fraction ``min_lcs`` of its words occurs in order, if
    ``min_lcs_answered`` occurs along with its full answer, or if an n-gram of ``min_quoted_words``
    matches. Items shorter than ``min_words`` are ignored because they match by chance. An exact
    match of such an n-gram, or of an entire shorter item, bypasses the cosine and overlap
    thresholds.
    """

    rank: int = 128
    min_cosine: float = 0.4
    min_overlap: float = 0.25
    min_lcs: float = 0.65
    min_lcs_answered: float = 0.4
    min_quoted_words: int = 13
    min_words: int = 8
    block_bytes: int = 4 * 2**20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag and its ``leaks``, sorted by item id.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Each leak has ``item_id``,
    the highest ``cosine``, ``lcs`` (the fraction of the item's words that occur in order) and
    ``answered`` (whether the answer occurs nearby). All matching items are listed, so no
    tie-breaking is needed; items with the same id, including null, count as one. Null or empty text
    and an empty benchmark produce no matches. There is one output row per input row, including
    duplicates and rows with null ids. Other columns are ignored.
    """
    grouped = _search_leaks(docs, benchmark, config).groupBy("row", "item_id")
    leaks = grouped.agg(
        *(F.max(name).alias(name) for name in ("cosine", "lcs", "answered"))
    )
    leaks_array = F.sort_array(F.collect_list(F.struct(*leaks.columns[1:]))).alias(
        "leaks"
    )
    joined = docs.select(documents.row_key()).join(
        leaks.groupBy("row").agg(leaks_array), "row", "left"
    )
    return joined.select(
        F.col("row.doc_id"),
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    join_key = documents.temp_column_name(docs)
    leaked = (
        _search_leaks(docs, benchmark, config)
        .select(F.col("row").alias(join_key))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(leaked), documents.row_key() == F.col(join_key), "left_anti"
    )


def lcs_length(one: Sequence[int], other: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel DP rows (Hyyrö, 2004)."""
    match_masks = defaultdict(int)
    for position, word in enumerate(one):
        match_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(one)) - 1
    for word in other:
        if matched := unmatched & match_masks.get(word, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(one) - unmatched.bit_count()


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A block of benchmark items with their passage embeddings and word n-gram indexes."""

    ids: pa.Array
    passages: Passages
    answers: Passages
    vectors: np.ndarray
    runs: list[RunIndex]


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    texts = documents.select_keyed_texts(docs)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        documents.text(),
        F.coalesce(answer.cast("string"), F.lit("")).alias("answer"),
    )
    space = _fit_space(documents.select_texts(docs), items, config)
    leak_dfs = []
    for block in _blocks(items, space.load(), config):
        broadcast_block = sc.broadcast(block)
        scan = partial(_scan_partition, space, broadcast_block, config)
        leak_dfs.append(materialize(map_partitions(texts, scan, _LEAKS)))
        broadcast_block.destroy()
    space.basis.destroy()
    return reduce(
        DataFrame.union, leak_dfs or [docs.sparkSession.createDataFrame([], _LEAKS)]
    )


def _fit_space(
    texts: DataFrame, items: DataFrame, config: RetrievalConfig
) -> BroadcastLatentSpace:
    corpus_bytes, benchmark_bytes = (
        df.agg(F.sum(F.octet_length("text"))).first()[0] or 1 for df in (texts, items)
    )
    weight = F.lit(min(benchmark_bytes / corpus_bytes, 1.0)).alias("weight")
    weighted = texts.select("text", weight).union(items.select("text", F.lit(1.0)))
    blocks = materialize(to_term_blocks(weighted), compression="none")
    return fit_latent_space(blocks, compute_idf(blocks), config.rank)


def _blocks(
    items: DataFrame, space: LatentSpace, config: RetrievalConfig
) -> Iterator[_BenchmarkIndex]:
    # Add a fixed overhead per item, since even an empty one takes up a passage's worth of memory.
    total_bytes = F.sum(
        F.octet_length("text") + F.octet_length("answer") + 8 * BLOCK_WORDS
    )
    n_blocks = math.ceil((items.agg(total_bytes).first()[0] or 0) / config.block_bytes)
    for block_id in range(n_blocks):
        block_df = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_id
        ).distinct()
        if (block_df.agg(total_bytes).first()[0] or 0) > MAX_BROADCAST_BYTES:
            raise TooLargeError(
                f"a block of the benchmark has over {MAX_BROADCAST_BYTES:,} bytes"
            )
        for block in block_df.toArrow().combine_chunks().to_batches():
            if len(passages := Passages.of(block["text"])):
                vectors = space.embed(passages, 0, len(passages))
                answers = Passages.of(block["answer"])
                ngram_indexes = _build_ngram_indexes(passages, config)
                yield _BenchmarkIndex(
                    block["item_id"], passages, answers, vectors, ngram_indexes
                )


def _build_ngram_indexes(items: Passages, config: RetrievalConfig) -> list[RunIndex]:
    """Build one index per n-gram size. An item under ``min_quoted_words`` is a single n-gram."""
    n_words = np.diff(items.offsets)
    sizes = np.minimum(n_words, config.min_quoted_words) * (n_words >= config.min_words)
    return [
        RunIndex.of(items, sizes == size, size)
        for size in np.unique(sizes).tolist()
        if size
    ]


def _scan_partition(
    shared: BroadcastLatentSpace,
    items: Broadcast,
    config: RetrievalConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    space = shared.load()
    for chunk in iter_chunks(batches):
        passages = Passages.of(chunk["text"])
        candidates = _find_semantic_candidates(space, items.value, passages, config)
        for key, cosine in _find_ngram_candidates(space, items.value, passages):
            candidates[key] = max(candidates.get(key, cosine), cosine)
        leaks = [
            (doc_idx, item_idx, cosine, *evidence)
            for (doc_idx, item_idx, start), cosine in candidates.items()
            if (
                evidence := _align_item(
                    items.value, item_idx, passages.words_of(doc_idx), start, config
                )
            )
        ]
        if leaks:
            doc_idx, item_idx, *metrics = map(list, zip(*leaks))
            yield chunk["row"].take(doc_idx), items.value.ids.take(item_idx), *metrics


def _find_semantic_candidates(
    space: LatentSpace,
    items: _BenchmarkIndex,
    passages: Passages,
    config: RetrievalConfig,
) -> dict[tuple[int, int, int], float]:
    """Return the highest cosine per (document, item, word offset where the item would start)."""
    max_cosines = defaultdict(float)
    weights = np.square(space.idf)
    batch_size = max(_COSINES_AT_ONCE // max(len(items.vectors), 256), 64)
    for start in range(0, len(passages), batch_size):
        cosines = (
            space.embed(passages, start, min(start + batch_size, len(passages)))
            @ items.vectors.T
        )
        hits = np.flatnonzero(cosines >= config.min_cosine)
        doc_passages = start + hits // len(items.vectors)
        item_passages = hits % len(items.vectors)
        item_terms = items.passages.terms(item_passages)
        all_terms = np.sort(
            np.hstack([passages.terms(doc_passages), item_terms]), axis=1
        )
        overlap = np.vecdot(
            weights[all_terms[:, 1:]], all_terms[:, 1:] == all_terms[:, :-1]
        )
        has_overlap = (overlap > 0) & (
            overlap >= config.min_overlap * weights[item_terms].sum(axis=1)
        )
        doc_passages = doc_passages[has_overlap]
        item_passages = item_passages[has_overlap]
        starts = BLOCK_WORDS * (
            passages.place[doc_passages] - items.passages.place[item_passages]
        )
        doc_idx = passages.text[doc_passages]
        item_idx = items.passages.text[item_passages]
        keys = zip(doc_idx.tolist(), item_idx.tolist(), starts.tolist())
        for key, cosine in zip(keys, cosines.take(hits[has_overlap]).tolist()):
            max_cosines[key] = max(max_cosines[key], cosine)
    return max_cosines


def _find_ngram_candidates(
    space: LatentSpace, items: _BenchmarkIndex, passages: Passages
) -> Iterator[tuple[tuple[int, int, int], float]]:
    """Yield a candidate per matching n-gram, with the cosine of the two passages containing it."""
    for index in items.runs:
        for doc_words, item_words in index.matches(passages):
            doc_idx, doc_blocks, doc_passages = passages.locate(doc_words)
            item_idx, item_blocks, item_passages = items.passages.locate(item_words)
            starts = BLOCK_WORDS * (doc_blocks - item_blocks)
            cosines = np.vecdot(
                space.embed_each(passages, doc_passages), items.vectors[item_passages]
            )
            yield from zip(
                zip(doc_idx.tolist(), item_idx.tolist(), starts.tolist()),
                cosines.tolist(),
            )


def _align_item(
    items: _BenchmarkIndex,
    item_idx: int,
    words: np.ndarray,
    start: int,
    config: RetrievalConfig,
) -> tuple[float, bool] | None:
    """Return the LCS ratio and answered flag if the item leaked near word ``start``, else None."""
    item_words = items.passages.words_of(item_idx)
    if len(item_words) < config.min_words:
        return None
    answer = (
        explicit
        if len(explicit := items.answers.words_of(item_idx))
        else item_words[-CLOSING_WORDS:]
    )
    margin = BLOCK_WORDS + len(item_words) // 4
    context = words[
        max(start - margin, 0) : max(start + len(item_words) + len(answer) + margin, 0)
    ]
    lcs_ratio = lcs_length(item_words.tolist(), context.tolist()) / len(item_words)
    answered = answer.tobytes() in context.tobytes()
    threshold = config.min_lcs_answered if answered else config.min_lcs
    if lcs_ratio >= threshold or not _word_ngrams(item_words, config).isdisjoint(
        _word_ngrams(context, config)
    ):
        return lcs_ratio, answered
    return None


def _word_ngrams(words: np.ndarray, config: RetrievalConfig) -> set[bytes]:
    size = config.min_quoted_words
    return {
        words[start : start + size].tobytes() for start in range(len(words) - size + 1)
    }
