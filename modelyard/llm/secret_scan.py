"""Secrets: known formats by pattern, and any other token that looks random rather than written.

Two character Markov chains are trained from labelled samples, one on random strings and one on
ordinary identifiers. A token's score is their log-likelihood ratio per character. Training is one
aggregation and scanning one projection, both of built-in functions.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm import documents
from modelyard.llm.expressions import integer_array_literal, let, total
from modelyard.llm.spans import Rule, find_spans, mask_spans

MIN_NATS_PER_CHAR = 0.5

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_MIN_TOKEN_CHARS = 20
_MIN_DISTINCT_CHARS = 8
# State 0 is the start of a token, and any character outside the alphabet.
_N_STATES = len(_ALPHABET) + 1
# Each chain leaves this share to chance, so that no single unseen pair decides a token.
_CHANCE = 0.05
_UNITS_PER_NAT = 1000

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)


def _score_assignment(match: Column, context: Column) -> Column:
    return F.when(
        F.length(F.regexp_replace(match, f"^{_ASSIGNMENT_PATTERN}", "")) >= 8, 1.0
    )


def _score_known_format(match: Column, context: Column) -> Column:
    return F.lit(1.0)


KNOWN_FORMATS = (
    Rule(
        "assign",
        f"{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        _score_assignment,
        base=True,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", _score_known_format, base=True),
    Rule("hex", "[0-9a-f]{32,}", _score_known_format, base=True),
)


@dataclass(frozen=True)
class RandomnessModel:
    """For each character after another, the log of how much likelier it is in a random string."""

    log_ratios: np.ndarray

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio in nats per character, positive for a random-looking token."""
        table = integer_array_literal(
            np.rint(self.log_ratios.ravel() * _UNITS_PER_NAT).astype(int)
        )
        units = total(_transition_indices(token), lambda transition: table[transition])
        return F.try_divide(units, F.length(token)) / _UNITS_PER_NAT

    def rules(self) -> tuple[Rule, ...]:
        """The known formats, then long tokens that are neither plain numbers nor ruled lines."""

        def score(token: Column, context: Column) -> Column:
            is_varied = (
                F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARS
            )
            return F.when(is_varied & token.rlike("[A-Za-z]"), self.score(token))

        return *KNOWN_FORMATS, Rule(
            "random", f"{_TOKEN_CHAR}{{{_MIN_TOKEN_CHARS},}}", score
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both chains on rows of ``value`` and ``is_random``.

    Rows with a null or an empty value are ignored and repeated rows count again. A chain without
    samples is uniform, so an empty table gives a model that finds nothing random.
    """
    steps = samples.filter("is_random IS NOT NULL AND value != ''").select(
        F.col("is_random").cast("int"),
        F.explode(_transition_indices(F.col("value"))).alias("transition"),
    )
    counts = np.zeros((2, _N_STATES * _N_STATES))
    # At most one row per cell of ``counts``.
    for chain, transition, count in (
        steps.groupBy("is_random", "transition").count().collect()
    ):
        counts[chain, transition] = count
    smoothed = counts.reshape(2, _N_STATES, _N_STATES) + 0.5
    observed = smoothed / smoothed.sum(axis=2, keepdims=True)
    ordinary, random = np.log((1 - _CHANCE) * observed + _CHANCE / _N_STATES)
    return RandomnessModel(random - ordinary)


def generate_labelled_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Labelled samples for a corpus that has none, from about ``max_documents`` of its texts.

    Ordinary samples are runs of the corpus's own words, joined in the usual styles of identifiers.
    Random samples are their digests, spelt in the usual alphabets of keys.
    """
    chosen = documents.sample(
        documents.select_texts(docs), max_documents / max(docs.count(), 1)
    )
    three_words = F.lit(r"(?<![A-Za-z0-9])[A-Za-z]++ [A-Za-z]++ [A-Za-z]++(?![0-9])")
    phrases = chosen.select(
        F.explode(F.regexp_extract_all("text", three_words, 0)).alias("phrase")
    )
    phrase = F.col("phrase")
    camel_case = F.replace(F.initcap(phrase), F.lit(" "))
    identifiers = (
        camel_case,
        F.concat(camel_case, F.pmod(F.hash(phrase), F.lit(100)).cast("string")),
        F.translate(F.upper(phrase), " ", "_"),
        *(F.translate(phrase, " ", joint) for joint in ("", "_", "-", "/")),
    )
    digest = F.sha2(phrase, 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 40)
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    keys = (
        digest,
        F.upper(digest),
        base64,
        url_safe,
        base62,
        F.lower(base62),
        F.upper(base62),
    )

    def one_of(styles: tuple[Column, ...], is_random: bool) -> Column:
        value = F.array(*styles)[F.pmod(F.xxhash64(phrase), F.lit(len(styles)))]
        return F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))

    return phrases.select(
        F.inline(F.array(one_of(identifiers, False), one_of(keys, True)))
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = MIN_NATS_PER_CHAR
) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets in each whole text.

    Every input row gives one row, also if it is repeated or its id is null. A null or empty text
    has no spans. Spans with the same start follow the order of the rules. Other columns are
    ignored.
    """
    spans = find_spans(documents.text(), model.rules(), min_score)
    return docs.select(documents.doc_id(), spans.alias("spans"))


def mask_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = MIN_NATS_PER_CHAR
) -> DataFrame:
    """All rows and columns, with marks such as ``[HEX]`` in the text. A null text stays null."""
    spans = find_spans(documents.text(), model.rules(), min_score)
    return docs.withColumn("text", mask_spans(F.col("text").cast("string"), spans))


def _transition_indices(token: Column) -> Column:
    """For each character, the cell of the transition matrix that leads to it."""

    def cells(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _N_STATES
            + state,
        )

    return let(
        F.transform(F.split(token, ""), lambda c: F.instr(F.lit(_ALPHABET), c)), cells
    )
