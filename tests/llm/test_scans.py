"""Tests for PII and secret scanning. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import string

import pytest

from modelyard.llm import personal_data, secret_scan
from modelyard.llm.spans import span_report
from tests.llm.examples import EDGE_CASE_DOCUMENTS, to_multiset, generate_text

CARD_NUMBER = "4111111111111111"


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def make_random_documents(fragments: list[str]) -> list[tuple[int, str]]:
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(100, 400)
    ]


def assert_base_spans(report_df, rows, patterns: dict) -> None:
    expected, entries_by_digest = [], {}
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(patterns.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        )
        entries = [span[2] for span in spans]
        rule_indices = [span[1] for span in spans]
        digest = hashlib.sha256(",".join(entries).encode()).hexdigest()
        expected.append(
            (doc_id, *map(rule_indices.count, range(len(patterns))), digest)
        )
        entries_by_digest[digest] = set(entries)
    actual = report_df.collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(expected)
    assert all(
        entries_by_digest[row.base_sha256] <= set(row.spans.split(","))
        for row in actual
    )
    assert all(
        sum(row[column + 1] for row in actual) > 10 for column in range(len(patterns))
    )


@pytest.fixture(scope="module")
def model(docs):
    corpus_df = docs((seed, generate_text(2000, seed)) for seed in range(10))
    return secret_scan.fit_randomness_model(
        secret_scan.generate_labelled_samples(corpus_df)
    )


def test_base_pii_spans_match_reference_regexes(docs):
    fragments = [
        *" .-_@+(😀é\n",
        "a@b.co",
        "10.0.0255.1",
        "1.2.3.256",
        CARD_NUMBER,
        "+1 (555) 555-0100",
        "7",
    ]
    rows = EDGE_CASE_DOCUMENTS + make_random_documents(fragments)
    findings_df = personal_data.find_personal_data(docs(rows))
    assert_base_spans(span_report(findings_df, personal_data.RULES), rows, PII_PATTERNS)


def test_pii_masking_validates_checksums_and_context(docs):
    cases = {
        "😀 pay GB82 WEST 1234 5698 7654 32 now": "😀 pay [IBAN] now",
        "pay GB83WEST12345698765432 now": None,
        "ssn 123-45-6789": "ssn [SSN]",
        "part 123-45-6789": None,
        "ssn 666-45-6789": None,
        "call (555) 555-0100": "call [PHONE]",
        "call about order 555-555-0100": None,
        "routing 123456780": "routing [ROUTING]",
        "routing 123456789": None,
        f"+1 (555) 555-0100 {CARD_NUMBER}": "[PHONE] [CARD]",
        f"﻿x.{CARD_NUMBER}@1.2.3.4 or version 1.2.3.4": "﻿[EMAIL] or version [IP]",
        "": None,
        None: None,
    }
    df = docs(enumerate(cases))
    masked_df = personal_data.mask_personal_data(df)
    assert masked_df.columns == df.columns
    expected = [masked_text or text for text, masked_text in cases.items()]
    assert [row.text for row in masked_df.sort("doc_id").collect()] == expected


def test_context_words_adjust_confidence_score(docs):
    df = docs(
        enumerate(f"{word} {CARD_NUMBER}" for word in ("Invoice", "plain", "VISA"))
    )
    findings = personal_data.find_personal_data(df).sort("doc_id").collect()
    assert [row.spans[0].score for row in findings] == [0.4, 0.7, 1.0]


def test_handles_long_runs_and_many_matches_without_truncation(docs):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "a@b.co é " * 10_000,
    ]
    masked_rows = (
        personal_data.mask_personal_data(docs(enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in masked_rows] == [
        *texts[:2],
        "[EMAIL]",
        "[EMAIL] é " * 10_000,
    ]


def test_base_secret_spans_match_reference_regexes(docs, model):
    fragments = [
        *" \"'=:😀\n",
        "ToKen",
        "api_key=",
        "toKen=",
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
    ]
    rows = EDGE_CASE_DOCUMENTS + make_random_documents(fragments)
    findings_df = secret_scan.find_secrets(docs(rows), model)
    assert_base_spans(span_report(findings_df, model.rules()), rows, SECRET_PATTERNS)


def test_distinguishes_unseen_random_tokens_from_identifiers(docs, model):
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    )
    random_tokens = ["".join(rng.choices(alphabets[i % 2], k=24)) for i in range(200)]
    phrases = [generate_text(8, seed).replace("é", "e") for seed in range(1000, 1100)]
    identifiers = [p.title().replace(" ", "") for p in phrases] + [
        p.replace(" ", "_") for p in phrases
    ]
    df = docs(
        enumerate(
            f"see {token}."
            for token in [*random_tokens, *identifiers, "-" * 40, "1234567890" * 3]
        )
    )
    masked_rows = secret_scan.mask_secrets(df, model).sort("doc_id").collect()
    flagged = [row.text == "see [RANDOM]." for row in masked_rows]
    assert sum(flagged[:200]) >= 196 and not any(flagged[200:])


def test_handles_empty_input_and_invalid_training_samples(docs, frame):
    assert personal_data.find_personal_data(docs([])).collect() == []
    invalid_df = frame(
        "value string, is_random boolean", [(None, True), ("", False), ("ab", None)]
    )
    empty_model = secret_scan.fit_randomness_model(
        invalid_df.union(secret_scan.generate_labelled_samples(docs([])))
    )
    assert not empty_model.log_ratios.any()
    assert secret_scan.find_secrets(docs([]), empty_model).collect() == []
