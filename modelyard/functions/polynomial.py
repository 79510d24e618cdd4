"""Generate polynomial expansion terms and evaluate them in SQL or on NumPy batches.

A term is a tuple of the indices of the inputs it multiplies, in ascending order: for inputs a and b,
``(0, 0, 1)`` is a^2*b.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import combinations_with_replacement

import numpy as np

from modelyard.errors import TooLargeError
from modelyard.functions.numbers import double_sql

Term = tuple[int, ...]

# Expansion multiplies the data size; at this limit, a single row takes 800 kB.
MAX_TERMS = 100_000


def count_terms(n_inputs: int, degree: int) -> int:
    """Count the monomials of total degree 1 to ``degree``. Raise if they exceed ``MAX_TERMS``."""
    if n_inputs < 1:
        raise ValueError("an expansion needs at least one input")
    if degree < 1:
        raise ValueError(f"the degree must be at least 1, not {degree}")
    count = math.comb(n_inputs + degree, degree) - 1
    if count > MAX_TERMS:
        raise TooLargeError(
            f"degree {degree} turns {n_inputs} inputs into {count:,} features"
        )
    return count


@cache
def terms(n_inputs: int, degree: int) -> tuple[Term, ...]:
    """All terms, ascending by the exponent of the last input, then of the one before, and so on.

    For inputs a, b, c and degree 3 they start a, a², a³, b, ab, a²b, b², ab², b³, c. This is also
    the order of Spark's ``PolynomialExpansion``.
    """
    count_terms(n_inputs, degree)
    unsorted_terms = (term for term in monomial_rows(n_inputs, degree) if term)
    return tuple(sorted(unsorted_terms, key=lambda term: term[::-1]))


@cache
def monomial_rows(n_inputs: int, degree: int) -> dict[Term, int]:
    """Map each term to its row index in ``monomials``, ordered by degree with the constant first."""
    terms_by_degree = (
        term
        for term_degree in range(degree + 1)
        for term in combinations_with_replacement(range(n_inputs), term_degree)
    )
    return {term: row for row, term in enumerate(terms_by_degree)}


def monomials(values: np.ndarray, degree: int) -> np.ndarray:
    """Evaluate all monomials of degree 0 to ``degree`` for a batch with one column per record."""
    n_inputs, n_records = values.shape
    result = np.empty((math.comb(n_inputs + degree, degree), n_records))
    result[0], end = 1.0, 1
    for lower_degree in range(degree):
        lower_terms = result[:end]
        for index, factor in enumerate(values):
            # The previous degree's terms that use no earlier input are at the end of lower_terms.
            count = math.comb(n_inputs - index + lower_degree - 1, lower_degree)
            np.multiply(lower_terms[-count:], factor, out=result[end : end + count])
            end += count
    return result


def exponents(term: Term, n_inputs: int) -> list[int]:
    return [term.count(index) for index in range(n_inputs)]


def monomial_sql(term: Term, inputs: Sequence[str]) -> str:
    return " * ".join(inputs[index] for index in term)


def polynomial_sql(coefficients: Mapping[Term, float], inputs: Sequence[str]) -> str:
    """Build SQL for a polynomial in Horner form. The empty term represents the constant.

    Terms with a zero coefficient are skipped; the others cost about one multiplication each.
    """
    by_first_factor = defaultdict(dict)
    for term, coefficient in coefficients.items():
        if term and coefficient:
            by_first_factor[term[0]][term[1:]] = coefficient
    summands = [
        f"{inputs[index]} * ({polynomial_sql(inner_coefficients, inputs)})"
        for index, inner_coefficients in by_first_factor.items()
    ]
    if coefficients.get(()) or not summands:
        summands.insert(0, double_sql(coefficients.get((), 0.0)))
    return " + ".join(summands)
