"""Tests for polynomial expansion terms and the model dataclasses built on them."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.errors import TooLargeError
from modelyard.functions.polynomial import exponents, polynomial_sql, count_terms, terms
from modelyard.models import Classifier, FeatureModel, ScoringModel
from tests import brute_force
from tests.examples import FEATURE_MODEL


def test_term_counts_for_four_inputs():
    assert [count_terms(4, degree) for degree in (1, 2, 3, 4)] == [4, 14, 34, 69]


def test_terms_start_with_powers_of_first_input():
    term_exponents = [exponents(term, 2) for term in terms(2, 3)]
    assert term_exponents == [
        [1, 0],
        [2, 0],
        [3, 0],
        [0, 1],
        [1, 1],
        [2, 1],
        [0, 2],
        [1, 2],
        [0, 3],
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(n_inputs=st.integers(1, 5), degree=st.integers(1, 5), seed=st.integers(0, 100))
def test_batch_expansion_matches_brute_force(n_inputs, degree, seed):
    values = np.random.default_rng(seed).normal(size=(7, n_inputs))
    model = FeatureModel(
        tuple("abcde"[:n_inputs]), degree, (0.0,) * n_inputs, (1.0,) * n_inputs
    )
    np.testing.assert_allclose(model.expand(values), brute_force.expand(values, degree))


def test_polynomial_sql_omits_zero_weight_terms():
    assert (
        polynomial_sql({(): 1.0, (0,): 0.0, (1, 1): 2.0}, "ab")
        == "1.0D + b * (b * (2.0D))"
    )
    assert polynomial_sql({(): 0.0, (0,): 0.0}, "a") == "0.0D"


def test_rejects_invalid_or_oversized_expansions():
    with pytest.raises(ValueError, match="at least 1"):
        count_terms(4, 0)
    with pytest.raises(TooLargeError):
        count_terms(64, 4)


def test_models_reject_mismatched_dimensions():
    with pytest.raises(ValueError, match="per input"):
        FeatureModel(("a", "b"), 2, (0.0,), (1.0, 1.0))
    with pytest.raises(ValueError, match="equally many"):
        Classifier(("x", "y"), (0.0, 0.0), ((1.0,), (1.0, 2.0)))
    with pytest.raises(ValueError, match="34 features"):
        ScoringModel(FEATURE_MODEL, Classifier(("x",), (0.0,), ((1.0,),)))
