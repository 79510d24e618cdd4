"""Quality filtering by length and repetition rules and a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed n-grams (Xie et al., 2023), one fitted on trusted
documents and one on the whole corpus. The n-grams are word unigrams, word bigrams and two-character
word suffixes, which capture trailing markup regardless of the word. Fitting is a single aggregation
into a fixed number of buckets, and scoring is a single projection. Texts are shuffled only if there
are too many trusted ids to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm import documents
from modelyard.llm.expressions import integer_array_literal, let, total
from modelyard.operators.skew import HASHED_ROWS_PER_TASK
from modelyard.runtime import MAX_BROADCAST_BYTES, parallelism

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Text similar to the trusted set scores slightly above 0; out-of-distribution text scores below -1.
MIN_NATS_PER_NGRAM = -0.25

_NON_SPACE_WHITESPACE = "\t\n\x0b\x0c\r"
_SYMBOL = "[#*$%&|<>]"
_PSEUDO_COUNT = 5.0
# Log ratios are summed as fixed-point integers so that results do not depend on summation order.
_UNITS_PER_NAT = 10_000
_BYTES_PER_ID = 16


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratio of trusted text to the whole corpus for each n-gram hash bucket."""

    log_ratios: np.ndarray

    def score(self, ngrams: Column) -> Column:
        """Return the mean log-likelihood ratio in nats per n-gram, or 0 if there are none."""
        lookup = integer_array_literal(
            np.rint(self.log_ratios * _UNITS_PER_NAT).astype(int)
        )
        scaled_sum = total(
            ngrams, lambda ngram: lookup[ngram.bitwiseAND(len(self.log_ratios) - 1)]
        )
        return scaled_sum / F.greatest(F.size(ngrams), F.lit(1)) / _UNITS_PER_NAT


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, bucket_bits: int = 15
) -> QualityModel:
    """Fit the model from n-gram counts of the whole corpus and of the documents in ``trusted_ids``.

    Null and duplicate ``doc_id`` values in ``trusted_ids`` have no effect. Without any trusted text
    every log ratio is 0, so only the length and repetition rules reject documents.
    """
    labeled = _mark_trusted(documents.select_texts(docs), trusted_ids)
    ngrams = labeled.select(
        "trusted", F.explode(hashed_ngrams(F.col("text"))).alias("ngram")
    )
    by_bucket = ngrams.groupBy(F.col("ngram").bitwiseAND(2**bucket_bits - 1))
    counts = by_bucket.agg(F.count("*"), F.count("trusted"))
    corpus_counts, trusted_counts = np.zeros((2, 2**bucket_bits))
    for bucket, n_corpus, n_trusted in counts.collect():
        corpus_counts[bucket], trusted_counts[bucket] = n_corpus, n_trusted
    # Scale corpus counts to the trusted total so that both are smoothed equally and sparse buckets
    # get log ratios near 0.
    expected = corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
    return QualityModel(
        np.log((trusted_counts + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_NATS_PER_NGRAM
) -> DataFrame:
    """Return each document's counts, ``log_ratio``, and ``base_failed`` and ``kept`` flags.

    ``base_failed`` marks documents that are too short or too repetitive. The rest are kept if
    ``log_ratio >= min_score``. Returns one row per input row, including duplicates and rows with a
    null id. Null or empty texts have no words and fail. Texts are not truncated, and other columns
    are ignored.
    """
    metrics = _compute_quality_metrics(documents.text(), model).alias("measures")
    scored = docs.select(documents.doc_id(), metrics)
    base_failed = _fails_base_rules(F.col("measures.counts")).alias("base_failed")
    is_kept = _passes_quality_filter(F.col("measures"), min_score).alias("kept")
    return scored.select(
        "doc_id", "measures.counts.*", base_failed, is_kept, "measures.log_ratio"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_NATS_PER_NGRAM
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``kept``, preserving all columns."""
    metrics_expr = _compute_quality_metrics(documents.text(), model)
    return docs.filter(
        let(metrics_expr, lambda metrics: _passes_quality_filter(metrics, min_score))
    )


def hashed_ngrams(text: Column) -> Column:
    """Return the hashes of all n-grams in a text."""
    return _with_words(text, lambda words, ngrams, n_whitespace: ngrams)


def _mark_trusted(texts: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add a ``trusted`` column that is true or null.

    Both join strategies bound the number of ids held per task and avoid sorting the texts.
    """
    ids = trusted_ids.select(documents.doc_id()).dropna().distinct()
    n_ids = ids.count()
    flags = ids.withColumn("trusted", F.lit(True))
    if n_ids * _BYTES_PER_ID <= MAX_BROADCAST_BYTES:
        return texts.join(F.broadcast(flags), "doc_id", "left")
    n_partitions = max(
        parallelism(texts.sparkSession), n_ids // HASHED_ROWS_PER_TASK + 1
    )
    partitioned_flags = flags.repartition(n_partitions, "doc_id").hint("shuffle_hash")
    return texts.repartition(n_partitions, "doc_id").join(
        partitioned_flags, "doc_id", "left"
    )


def _with_words(
    text: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Split text on whitespace and return ``func(words, ngrams, n_whitespace)``.

    ``ngrams`` starts with the bigram hashes, in word order.
    """

    def replace_with_space(char: str, col: Column) -> Column:
        return F.when(
            col.contains(char), F.replace(col, F.lit(char), F.lit(" "))
        ).otherwise(col)

    def apply_with_ngrams(words: Column, n_whitespace: Column) -> Column:
        def build_ngrams(unigrams: Column) -> Column:
            next_hashes = F.slice(unigrams, 2, F.size(unigrams))
            bigrams = F.transform(
                next_hashes,
                lambda next_hash, i: F.hash(unigrams[i]).bitwiseXOR(next_hash),
            )
            suffixes = F.transform(
                words, lambda word: F.bitwise_not(F.hash(word.substr(-2, 2)))
            )
            return F.concat(bigrams, unigrams, suffixes)

        ngrams_expr = let(F.transform(words, lambda word: F.hash(word)), build_ngrams)
        return let(ngrams_expr, lambda ngrams: func(words, ngrams, n_whitespace))

    def apply_to_tokens(tokens: Column) -> Column:
        return let(
            F.array_remove(tokens, ""),
            lambda words: apply_with_ngrams(words, F.size(tokens) - 1),
        )

    # Splitting on a single character is several times faster than matching words with a regex.
    for char in _NON_SPACE_WHITESPACE:
        text = let(text, partial(replace_with_space, char))
    return let(F.split(text, " "), apply_to_tokens)


def _passes_quality_filter(metrics: Column, min_score: float) -> Column:
    return ~_fails_base_rules(metrics["counts"]) & (metrics["log_ratio"] >= min_score)


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _compute_quality_metrics(text: Column, model: QualityModel) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^ {_NON_SPACE_WHITESPACE}]")
    )

    def build_metrics(words: Column, ngrams: Column, n_whitespace: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - n_whitespace,
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, ngrams),
        }
        counts_struct = F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )
        return F.struct(
            counts_struct.alias("counts"), model.score(ngrams).alias("log_ratio")
        )

    return _with_words(text, build_metrics)


def _count_repeated_words(words: Column, bigrams: Column) -> Column:
    """Count the words covered by a ``REPEAT_WINDOW``-word window that occurs more than once."""

    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window_text.alias("words"), start.alias("start"))

    def hash_window(start: Column) -> Column:
        return F.xxhash64(
            *(bigrams[start + offset] for offset in range(0, REPEAT_WINDOW - 1, 3))
        )

    def find_candidates(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda window_hash, start: F.shiftleft(window_hash, 32) + start
        )
        duplicates = _filter_to_duplicate_keys(
            packed, lambda entry: F.shiftright(entry, 32)
        )
        return F.transform(
            duplicates, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int")
        )

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
            )
        )

    def count_repeats(hashes: Column) -> Column:
        # Only windows with matching hashes are built and compared as strings; most texts have none.
        repeated = _filter_to_duplicate_keys(
            F.transform(find_candidates(hashes), build_window), lambda w: w["words"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == n_windows
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(repeated["start"]), count_covered_words)
        )

    n_windows = F.size(words) - REPEAT_WINDOW + 1
    window_hashes = F.transform(F.sequence(F.lit(0), n_windows - 1), hash_window)
    return F.when(n_windows < 2, 0).otherwise(let(window_hashes, count_repeats))


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate key. Sorting the entries must also order them by key."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return let(F.sort_array(entries), filter_sorted)
