"""Convert chat logs to training text: deduplicate conversation snapshots, then apply a template.

A service that logs the full history on every request stores each prefix of a conversation as a
separate conversation. Each turn gets a rolling 128-bit hash of the prefix ending at that turn, and
an anti-join removes conversations whose final hash matches a proper prefix of another.

Deduplication runs on digests only. Text is shuffled once, in blocks, so no single task has to hold
all of a very long conversation.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.expressions import running
from modelyard.operators.skew import salted_join
from modelyard.runtime import broadcast_if_small, materialize

TURNS_PER_BLOCK = 1024

_BLOCK = ["conv_id", "part"]
_ORDER = ["turn", "role", "digest"]
_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, ``separator``, text and ``closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def deduplicate_snapshots(log: DataFrame) -> DataFrame:
    """Drop conversations that are a duplicate or prefix of another and return the remaining turns.

    ``log`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The result
    has ``conv_id``, ``position`` (zero-based), ``role``, ``text``, ``n_copies`` and ``part``. Among
    identical conversations, the one with the smallest id is kept. ``part`` is the turn's block
    number for conversations with more than ``TURNS_PER_BLOCK`` rows, and 0 otherwise.

    Only the relative order of turn numbers matters. Nulls sort last, ties are broken by role and
    the text's MD5, and duplicate rows count once. A null role becomes ``unknown`` and null text an
    empty string. Rows with a null ``conv_id`` are dropped.
    """
    turns = _assign_turn_blocks(log)
    numbered = materialize(_number(turns.drop("text").distinct()))
    hashes = (
        F.xxhash64(F.lit(half), "position", "role", "digest").alias(half)
        for half in _HALVES
    )
    turn_hashes = numbered.select(*_BLOCK, "position", "is_last", *hashes)
    prefixes = _add_running_totals(
        turn_hashes, ["position"], _HALVES, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    join_keys = ["position", *_HALVES]
    # Aggregate position instead of grouping by it so Spark can't push the join below the dedup.
    aggs = (F.min("conv_id"), F.count("*"), F.max("position"))
    final_hashes = prefixes.filter("is_last").groupBy(*_HALVES).agg(*aggs)
    deduped = final_hashes.toDF(*_HALVES, "conv_id", "n_copies", "position")
    proper_prefixes = prefixes.filter("NOT is_last").select(*join_keys).distinct()
    maximal = deduped.join(proper_prefixes, join_keys, "left_anti").select(
        "conv_id", "n_copies"
    )
    blocks = numbered.groupBy(*_BLOCK).agg(F.min("position").alias("first"))
    retained_turns = turns.join(
        salted_join(blocks, maximal, "conv_id", spread_by="part"), _BLOCK
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy(*_BLOCK).orderBy(*_ORDER))
    position = (F.col("first") + row_number - 1).alias("position")
    return retained_turns.select(
        "conv_id", position, "role", "text", "n_copies", "part"
    )


def render_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the output of ``deduplicate_snapshots`` as training text with loss spans.

    Returns one row per conversation and ``part``; concatenating the parts in order gives the full
    conversation. ``loss_spans`` holds the code-point offsets of the trained role's messages, each
    including its closing delimiter.
    """
    grouped = turns.groupBy(*_BLOCK, "n_copies").agg(
        F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
            "turns"
        )
    )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.closing))

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), turn["role"], F.lit(template.separator)
        )
        return F.concat(header, render_body(turn))

    def loss_span(turn: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(render_body(turn))).alias("start"), end.alias("end")
        )
        return F.when(turn["role"] == template.trained_role, span)

    ends = running(
        F.transform("turns", lambda turn: F.length(render_turn(turn))), operator.add
    )
    return grouped.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.array_compact(F.zip_with("turns", ends, loss_span)).alias("loss_spans"),
    )


def _assign_turn_blocks(log: DataFrame) -> DataFrame:
    """Add ``part`` and ``digest`` to each turn, deduplicating oversized conversations up front."""
    turns = log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    row_counts = turns.groupBy("conv_id").count()
    oversized = broadcast_if_small(row_counts.filter(F.col("count") > TURNS_PER_BLOCK))
    part = F.floor(F.col("turn") / TURNS_PER_BLOCK)
    split_turns = (
        turns.join(oversized, "conv_id", "left_semi")
        .distinct()
        .withColumn("part", part)
    )
    unsplit_turns = turns.join(oversized, "conv_id", "left_anti").withColumn(
        "part", F.lit(0)
    )
    return split_turns.union(unsplit_turns).withColumn("digest", F.unhex(F.md5("text")))


def _number(turns: DataFrame) -> DataFrame:
    ones = turns.withColumn("number", F.lit(1))
    running_counts = _add_running_totals(ones, _ORDER, ("number",), F.sum, operator.add)
    position = (F.col("number") - 1).alias("position")
    is_last = (F.col("number") == F.col("number_overall")).alias("is_last")
    return running_counts.select(*_BLOCK, position, is_last, "role", "digest")


def _add_running_totals(
    turns: DataFrame,
    order: list[str],
    columns: tuple[str, ...],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``columns`` with per-conversation running totals and add ``NAME_overall`` for each.

    The running total within a turn's block is combined with the total of all preceding blocks.
    """
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*_BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_totals = turns.groupBy(*_BLOCK).agg(
        *(aggregate(name).alias(name) for name in columns)
    )
    block_offsets = block_totals.select(
        *_BLOCK,
        *(
            F.coalesce(aggregate(n).over(preceding_window), F.lit(0)).alias(
                f"{n}_carried"
            )
            for n in columns
        ),
        *(
            aggregate(name).over(conv_window).alias(f"{name}_overall")
            for name in columns
        ),
    )
    return turns.join(block_offsets, _BLOCK).withColumns(
        {
            name: combine(
                F.col(f"{name}_carried"), aggregate(name).over(running_window)
            )
            for name in columns
        }
    )
