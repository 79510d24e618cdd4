"""Score document likelihood with a recurrent language model trained on the corpus.

Documents are tokenised into ASCII-lowercased words followed by an end token. The end token and the
most frequent words each have their own symbol. All other words are hashed into buckets, which the
network reads and predicts like words. A bucket's probability is split among its words by smoothed
count, so every word gets a context-dependent probability regardless of vocabulary size.

The word count table grows with the corpus, so only its head (the most frequent words) is broadcast.
The long tail is looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm import documents
from modelyard.llm.batches import (
    Columns,
    iter_chunks,
    list_array,
    map_partitions,
    lengths_to_offsets,
    row_sums,
)
from modelyard.llm.gru import END, Network, NetworkShape, Trainer
from modelyard.llm.words import Words
from modelyard.operators.blocks import KeyedSums, sum_by_key
from modelyard.operators.skew import salted_join
from modelyard.runtime import materialize

SMOOTHING = 0.5
# These limits cap the broadcast head at 8 MB.
MAX_HEAD_WORDS = 2**17
MAX_HEAD_WORD_BYTES = 48
# Head candidates need a relative frequency of at least 1 / _MAX_CONTENDERS, which caps their number.
_MAX_CONTENDERS = 2**22

_FIRST_WORD = END + 1


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent training words by descending count, plus corpus-wide totals."""

    words: pa.Array
    counts: np.ndarray
    n_documents: int
    n_tokens: int
    n_different: int

    @property
    def mass(self) -> float:
        """The sum of all smoothed counts, including one unknown token for unseen words."""
        return self.n_tokens + SMOOTHING * (self.n_different + 1)


@dataclass(frozen=True)
class Alphabet:
    """The network's symbols: the end token, the ``listed`` words, then hash buckets for the rest."""

    listed: pa.Array
    n_groups: int
    n_symbols: int

    @classmethod
    def of(cls, head: FrequentWords, n_symbols: int) -> "Alphabet":
        """Reserve half the symbols for hash buckets, unless the whole head plus one bucket fits."""
        head_fits = _FIRST_WORD + len(head.words) < n_symbols
        vocabulary = (
            head.words if head_fits else head.words[: n_symbols // 2 - _FIRST_WORD]
        )
        n_oov = head.n_different - 1 - len(vocabulary)
        n_buckets = max(min(n_oov, n_symbols - _FIRST_WORD - len(vocabulary)), 1)
        return cls(pa.concat_arrays([vocabulary]), n_buckets, n_symbols)

    def of_words(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Map words to symbols, given each word's rank in the head (-1 if absent)."""
        symbols = (ranks + _FIRST_WORD).astype(np.min_scalar_type(-self.n_symbols))
        oov_indices = np.flatnonzero((ranks < 0) | (ranks >= len(self.listed)))
        boundaries = words.edges.reshape(-1, 2).take(oov_indices, axis=0).ravel()
        hashes = Words(
            words.data, boundaries, lengths_to_offsets([len(oov_indices)])
        ).hashes()
        symbols[oov_indices] = _FIRST_WORD + len(self.listed) + hashes % self.n_groups
        return symbols

    def of_texts(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Map documents to symbols, appending an end token to each."""
        return np.insert(self.of_words(words, ranks), words.offsets[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the materialized table of each training ``word`` and its ``count``.

    ``shares`` holds each symbol's prior: the total unigram probability of its tokens.
    """

    network: Network
    head: FrequentWords
    counts: DataFrame
    alphabet: Alphabet
    shares: np.ndarray


def train_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    n_parts: int = 4,
    n_epochs: int = 1,
    learning_rate: float = 0.02,
) -> LanguageModel:
    """Count all words, then train the network on every token of every document.

    Each epoch is split into ``n_parts`` shards by id hash. For each shard, every task trains the
    current network on its own partition, and the parameters are averaged, weighted by token count.
    Null texts are treated as empty, and rows are not deduplicated. With an empty corpus, every
    token is unseen and has probability 1.
    """
    texts = documents.select_texts(docs)
    batch_counts = map_partitions(
        texts.select("text"), _count_words, "word binary, count bigint"
    )
    counts = materialize(
        batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    head = _collect_frequent_words(counts, texts.count())
    alphabet = Alphabet.of(head, shape.n_symbols)
    priors = _compute_symbol_priors(counts, head, alphabet)
    network = Network.untrained(shape, priors)
    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_parts))
    for step in range(n_epochs * n_parts):
        train_fn = partial(
            _train_partition,
            network,
            alphabet,
            learning_rate * (1 - step / (n_epochs * n_parts)),
        )
        shard_texts = texts.filter(shard_id == step % n_parts).select("text")
        if sums := sum_by_key(shard_texts, train_fn, 2 * network.weights.nbytes):
            network = Network(shape, (sums[0][:-1] / sums[0][-1]).astype(np.float32))
    return LanguageModel(network, head, counts, alphabet, priors)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's log10 probability: the model ``score`` and unigram ``base_score``.

    Also returns ``doc_id``, ``n_tokens`` and ``n_known``, the number of tokens seen in training. A
    null or empty text has only the end token. The output has one row per input row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    broadcast_head = docs.sparkSession.sparkContext.broadcast(model.head)
    score_fn = partial(_score_batch, model.network, model.alphabet, model.shares)
    partial_scores = map_partitions(
        documents.select_texts(docs),
        lambda batches: (
            score_fn(broadcast_head.value, batch) for batch in batches if len(batch)
        ),
        "doc_id bigint, gain double, n_tokens bigint, n_known bigint, base double, "
        "rare array<binary>",
    )
    scored = materialize(
        partial_scores.withColumn("line", F.monotonically_increasing_id())
    )
    # Words outside the head were scored as unseen. Join their counts to correct the scores.
    rare_words = _hash_long_words(
        scored.select("line", F.explode("rare").alias("word"))
    )
    counts = _hash_long_words(model.counts)
    matches_by_row = salted_join(
        rare_words, counts, "word", "line", n_keys=model.head.n_different
    ).groupBy("line")
    correction = F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("extra")
    joined = scored.join(
        matches_by_row.agg(F.count("*").alias("n_rare"), correction), "line", "left"
    )
    base_score = F.col("base") + F.coalesce("extra", F.lit(0.0))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _hash_long_words(rows: DataFrame) -> DataFrame:
    """Replace long words with their SHA-256 digest, space-prefixed to avoid matching real words."""
    digest = F.concat(F.lit(b" "), F.unhex(F.sha2("word", 256)))
    is_long = F.length("word") > MAX_HEAD_WORD_BYTES
    return rows.withColumn("word", F.when(is_long, digest).otherwise(F.col("word")))


def _split_words(chunk: pa.RecordBatch) -> Words:
    return Words.of(pc.ascii_lower(chunk["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in filter(len, batches):
        words = pa.chunked_array(
            [_split_words(chunk).spellings() for chunk in iter_chunks([batch])]
        )
        yield words.value_counts().flatten()


def _collect_frequent_words(counts: DataFrame, n_documents: int) -> FrequentWords:
    n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    short_words = counts.filter(F.length("word") <= MAX_HEAD_WORD_BYTES)
    candidates = short_words.filter(F.col("count") >= (n_words or 0) / _MAX_CONTENDERS)
    top_words = (
        candidates.orderBy(F.desc("count"), "word").limit(MAX_HEAD_WORDS).toArrow()
    )
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    totals = ((n_words or 0) + n_documents, n_distinct + (n_documents > 0))
    return FrequentWords(words, top_words["count"].to_numpy(), n_documents, *totals)


def _compute_symbol_priors(
    counts: DataFrame, head: FrequentWords, alphabet: Alphabet
) -> np.ndarray:
    """Compute smoothed symbol probabilities. Each bucket gets a pseudocount for unseen words."""

    def sum_symbol_counts(batches: Iterator[pa.RecordBatch]) -> KeyedSums:
        for chunk in iter_chunks(batches, "word"):
            words = Words.of(chunk["word"])
            symbols = alphabet.of_words(
                words, _lookup_ranks(words.spellings(), alphabet.listed)
            )
            yield 0, np.bincount(
                symbols, chunk["count"].to_numpy() + SMOOTHING, alphabet.n_symbols
            )

    smoothed_counts = np.zeros(alphabet.n_symbols)
    smoothed_counts += sum_by_key(
        counts, sum_symbol_counts, smoothed_counts.nbytes
    ).get(0, 0)
    smoothed_counts[END] = head.n_documents + SMOOTHING
    total = smoothed_counts.sum() + SMOOTHING
    first_bucket = _FIRST_WORD + len(alphabet.listed)
    smoothed_counts[first_bucket : first_bucket + alphabet.n_groups] += SMOOTHING
    return smoothed_counts / total


def _lookup_ranks(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()


def _train_partition(
    start: Network,
    alphabet: Alphabet,
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> KeyedSums:
    trainer = Trainer(start, learning_rate)
    n_tokens = 0
    for words in map(_split_words, iter_chunks(batches)):
        symbols = alphabet.of_texts(
            words, _lookup_ranks(words.spellings(), alphabet.listed)
        )
        trainer.learn(symbols)
        n_tokens += len(symbols)
    if n_tokens:
        yield 0, np.append(trainer.network.weights.astype(float), 1.0) * n_tokens


def _score_batch(
    network: Network,
    alphabet: Alphabet,
    priors: np.ndarray,
    head: FrequentWords,
    batch: pa.RecordBatch,
) -> Columns:
    """Compute the network's gain over the unigram model, and a base score from head counts only."""
    symbols, chunk_stats = [], []
    log_probs_by_rank = np.log10((np.append(head.counts, 0) + SMOOTHING) / head.mass)
    log_priors = np.log10(np.maximum(priors, np.finfo(float).tiny))
    for words in map(_split_words, iter_chunks([batch])):
        tokens = words.spellings()
        ranks = _lookup_ranks(tokens, head.words)
        symbols.append(alphabet.of_texts(words, ranks))
        n_rare = row_sums(ranks < 0, words.offsets)
        n_tokens = words.counts + 1
        columns = {
            "n_tokens": n_tokens,
            "n_known": words.counts - n_rare + (head.n_documents > 0),
            "base": row_sums(log_probs_by_rank[ranks], words.offsets)
            + math.log10((head.n_documents + SMOOTHING) / head.mass),
            "rare": list_array(tokens.filter(ranks < 0), lengths_to_offsets(n_rare)),
            "expected": row_sums(log_priors[symbols[-1]], lengths_to_offsets(n_tokens)),
        }
        chunk_stats.append(pa.record_batch(columns))
    *unigram_columns, prior_scores = pa.concat_batches(chunk_stats).columns
    log_likelihoods = network.log_likelihoods(
        np.concatenate(symbols), lengths_to_offsets(unigram_columns[0].to_numpy())
    )
    return (
        batch["doc_id"],
        log_likelihoods / math.log(10) - prior_scores.to_numpy(),
        *unigram_columns,
    )
