"""Synthetic text data for tests."""

import random
from collections import Counter
from collections.abc import Iterable

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "ni", "el", "ba", "ot")
_FUNCTION_WORDS = ("the", "of", "and", "to", "in")


def generate_text(n_words: int, seed: int) -> str:
    """Generate random text from pseudo-words and roughly one-third function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison with nulls and duplicates."""
    return Counter(repr(tuple(row)) for row in rows)


# Null IDs and texts, empty and whitespace-only texts, a duplicate row, a duplicate ID, non-BMP
# characters, a very long text and a very long word.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, generate_text(60, 1)),
    (None, None),
    *[(4, generate_text(50, 2))] * 2,
    (5, generate_text(40, 3)),
    (5, generate_text(45, 4)),
    (6, "Ünï 😀 ▁x y \x00 ~ <|endoftext|> A.'s #1, ΣΑΣ"),
    (7, generate_text(30_000, 5)),
    (8, "x" * 5_000),
]
