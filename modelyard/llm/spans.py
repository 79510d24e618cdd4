"""Rule-based detection, reporting and masking of text spans, using only built-in Spark functions.

A span is a struct of ``start``, ``rule``, ``end``, ``kind`` and ``score``. Offsets are zero-based
code point positions, ``end`` is exclusive, and ``rule`` is the index of the matching rule. All
steps run in near-linear time in the length of the text, regardless of the number of matches.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.expressions import let, running

CONTEXT_CHARS = 40

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """A regex that finds leftmost non-overlapping matches, and a function that scores them.

    ``score`` receives the match and its context, up to ``CONTEXT_CHARS`` on each side or to the
    rule's adjacent match, and returns null to drop the match. Spans from a ``base`` rule are
    always kept; others are dropped if they are contained in an earlier span.
    """

    kind: str
    pattern: str
    score: Callable[[Column, Column], Column]
    base: bool = False


def find_spans(text: Column, rules: Sequence[Rule], min_score: float) -> Column:
    """Return base-rule spans and spans scoring at least ``min_score``, sorted by start and rule."""
    rule_spans = [
        _find_rule_spans(text, rule, index, min_score)
        for index, rule in enumerate(rules)
    ]

    def drop_contained_spans(spans: Column) -> Column:
        return let(
            running(spans["end"], F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: _is_base(span, rules)
                | (span["end"] > _previous_span_end(max_ends, i)),
            ),
        )

    return let(F.sort_array(F.concat(*rule_spans)), drop_contained_spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans share the first span's placeholder."""

    def replace_spans(matches: Column, max_ends: Column, utf32: Column) -> Column:
        # A fixed-width encoding allows slicing without scanning from the start of the text.
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(
                utf32, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), slice_bytes), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            gap = slice_text(_previous_span_end(max_ends, i), span["start"])
            return F.when(
                span["start"] >= _previous_span_end(max_ends, i),
                F.concat(gap, placeholder),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(matches, render_segment), ""), tail)

    def apply_mask(matches: Column) -> Column:
        masked_text = let(
            running(matches["end"], F.greatest),
            lambda max_ends: let(
                F.encode(text, "UTF-32"),
                lambda utf32: replace_spans(matches, max_ends, utf32),
            ),
        )
        return F.when(F.size(matches) > 0, masked_text).otherwise(text)

    return let(spans, apply_mask)


def span_report(spans_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build an audit row from each ``doc_id`` and its ``spans``, without exposing matched text.

    Rows have a count per base rule, a digest of the base spans and all spans as ``kind:start:end``.
    """

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(rule_index: int) -> Column:
        return F.size(F.filter("spans", lambda span: span["rule"] == rule_index)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: _is_base(span, rules))
    return spans_df.select(
        "doc_id",
        *(
            count_spans(i).alias(f"n_{rule.kind}")
            for i, rule in enumerate(rules)
            if rule.base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _find_rule_spans(
    text: Column, rule: Rule, rule_index: int, min_score: float
) -> Column:
    # Spark does not return match offsets, so derive them from the lengths of the matches and gaps.
    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            width = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], width), F.left(gaps[i + 1], width)
            )
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rule_index).alias("rule"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
                rule.score(matches[i], context).cast("double").alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(running(segment_lengths, operator.add), build_span)

    def build_candidates(matches: Column) -> Column:
        candidates = let(
            F.split(text, rule.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return F.filter(
        let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_candidates),
        lambda span: (
            span["score"].isNotNull() if rule.base else span["score"] >= min_score
        ),
    )


def _is_base(span: Column, rules: Sequence[Rule]) -> Column:
    return span["rule"].isin([index for index, rule in enumerate(rules) if rule.base])


def _previous_span_end(max_ends: Column, i: Column) -> Column:
    """Return the maximum end offset of the spans before index ``i``, or 0 if there are none."""
    return F.coalesce(F.get(max_ends, i - 1), F.lit(0))
