"""PII detection: regexes find candidates, checksums validate them and context adjusts the score.

Runs as a single projection of built-in functions, so it fuses with the scan and needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm import documents
from modelyard.llm.expressions import total
from modelyard.llm.spans import Rule, find_spans, mask_spans

MIN_SCORE = 0.5

_CONTEXT_WEIGHT = 0.3
# Context keywords suggesting that a nearby number is not PII.
_NON_PII_CUES = "version|release|build|order|invoice|serial|isbn|sku|tracking"


def passes_luhn(value: Column) -> Column:
    """Check whether a value's digits pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(F.transform(F.reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Check whether an IBAN passes the ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def passes_routing_check(value: Column) -> Column:
    """Check whether a US bank routing number passes the 3-7-1 weighted mod-10 checksum."""
    weights = F.lit([3, 7, 1])
    return (
        total(
            F.transform(_extract_digits(value), lambda digit, i: digit * weights[i % 3])
        )
        % 10
        == 0
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _is_card(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(10, 15)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _make_scorer(
    prior: float,
    cues: str,
    validator: Callable[[Column], Column] = lambda value: F.lit(True),
) -> Callable[[Column, Column], Column]:
    """Build a scorer that gives valid matches ``prior``, adjusted by context keywords.

    Nearby ``cues`` raise the score and non-PII cues lower it. Invalid matches score null.
    """

    def score(value: Column, context: Column) -> Column:
        def has_keyword(keywords: str) -> Column:
            return context.rlike(rf"(?iU)\b({keywords})\b").cast("int")

        adjusted = prior + _CONTEXT_WEIGHT * (
            has_keyword(cues) - has_keyword(_NON_PII_CUES)
        )
        return F.when(validator(value), F.round(F.least(adjusted, F.lit(1.0)), 2))

    return score


_EMAIL_SCORER = _make_scorer(0.9, "e-?mail|contact|courriel|correo")
_IP_ADDRESS_SCORER = _make_scorer(0.6, "ip|host|server|client|login", _is_ip_address)
_CARD_SCORER = _make_scorer(
    0.7, "card|credit|debit|visa|mastercard|karte|carte|tarjeta", _is_card
)
_PHONE_CUES = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_PHONE_SCORER = _make_scorer(0.7, _PHONE_CUES, _is_phone)

# The lookbehinds and possessive quantifiers do not change the matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_SCORER,
        base=True,
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _IP_ADDRESS_SCORER,
        base=True,
    ),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", _CARD_SCORER, base=True),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _PHONE_SCORER, base=True),
    # Bounded variants: the two greedy patterns above consume adjacent numbers and fail validation.
    Rule(
        "card",
        r"\b(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        _CARD_SCORER,
    ),
    Rule(
        "phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}\b",
        _PHONE_SCORER,
    ),
    Rule(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        _make_scorer(0.8, "iban|account|bank|konto|compte|cuenta", passes_mod97),
    ),
    # These formats are too common to flag without a context keyword.
    Rule(
        "phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        _make_scorer(0.4, _PHONE_CUES),
    ),
    Rule(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _make_scorer(0.4, "ssn|social security", _is_issued_ssn),
    ),
    Rule(
        "routing",
        r"\b[0-9]{9}\b",
        _make_scorer(0.3, "routing|aba|bank", passes_routing_check),
    ),
)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and the scored PII ``spans`` in each document's full text.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty
    texts have no spans. Spans with the same start follow the order of ``RULES``. Other columns are
    ignored.
    """
    return docs.select(documents.doc_id(), _find_pii_spans(min_score).alias("spans"))


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``.

    All rows and columns are preserved, and null texts stay null.
    """
    return docs.withColumn(
        "text", mask_spans(F.col("text").cast("string"), _find_pii_spans(min_score))
    )


def _find_pii_spans(min_score: float) -> Column:
    text = documents.text()
    # Every rule requires a digit or "@", so a single regex prefilter skips plain prose.
    return F.when(text.rlike("[0-9@]"), find_spans(text, RULES, min_score)).otherwise(
        F.array()
    )
