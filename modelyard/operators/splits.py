"""Reproducible splits, folds and samples with exact stratification.

Each row is hashed on the seed and its key, and each class is cut at exact ranks in hash order.
Ranking a class with a window would send all of it to one task. Because hashes are uniform, the hash
at rank k falls within narrow bounds that follow from the class size (Meng, 2013). Hashes below the
lower bound are just counted, and only the roughly 16 * sqrt(k) within the bounds are ranked. Rows
are then compared with the hashes at the cut points, without being shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.errors import InvalidRowsError
from modelyard.functions.text import column, quoted
from modelyard.runtime import (
    broadcast_if_small,
    materialize,
    parallelism,
    try_broadcast,
)

TRAIN, TEST = "train", "test"

# Margin in rows on each side of a cut. By the Chernoff bound, it is exceeded once in 10**13 times.
_RANK_MARGIN_SQL = "(8 * sqrt(rank) + 64)"

_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Holdout:
    """Train/test split settings: the fraction of labelled data to hold out, and the seed."""

    test_share: float = 0.25
    seed: int = 0

    def split(
        self,
        df: DataFrame,
        label_col: str,
        key_col: str,
        class_counts: DataFrame | None = None,
    ) -> DataFrame:
        return stratified_split(
            df, label_col, [key_col], self.test_share, self.seed, class_counts
        )


def get_train_test_rows(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test rows of a DataFrame with a ``split`` column."""
    return split_df.filter(f"split = '{TRAIN}'"), split_df.filter(f"split = '{TEST}'")


def with_test_quotas(
    class_counts: DataFrame, label_col: str, count_col: str, test_share: float = 0.25
) -> DataFrame:
    """Add ``share`` and ``test_quota`` to a DataFrame with one row per class.

    Quotas sum to ``ceil(test_share * N)`` and use the largest remainder method: each class gets the
    floor of its proportional allocation, and those with the largest remainders get one more. Ties
    go to the smaller label. The null class is excluded from the allocation and gets nulls.
    """
    numerator, denominator = _exact_share(test_share).as_integer_ratio()
    # The product of two row counts can exceed 64 bits.
    size_sql = f"cast(if({quoted(label_col)} IS NULL, NULL, {quoted(count_col)}) AS decimal(19, 0))"
    rank_sql = f"row_number() OVER (ORDER BY _wanted * _size % _total DESC, {quoted(label_col)})"
    return (
        class_counts.selectExpr(
            "*", f"{size_sql} AS _size", f"nullif(sum({size_sql}) OVER (), 0) AS _total"
        )
        .selectExpr(
            "*",
            f"(_total * {numerator} + {denominator - 1}) div {denominator} AS _wanted",
        )
        .selectExpr("*", "_wanted * _size div _total AS _floor")
        .selectExpr(
            *map(quoted, class_counts.columns),
            "double(_size) / _total AS share",
            f"_floor + int({rank_sql} <= _wanted - sum(_floor) OVER ()) AS test_quota",
        )
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    test_share: float = 0.25,
    seed: int = 0,
    class_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``split``: test for exactly each class's quota of rows, else train; null if unlabelled.

    ``key_cols`` must uniquely identify a row. The result depends only on the keys, labels and seed.
    Pass precomputed ``class_counts`` (label, count) to save a scan.
    """
    class_counts = (
        _class_sizes(df, label_col)
        if class_counts is None
        else class_counts.toDF("_class", "_n_rows").dropna()
    )
    quotas = with_test_quotas(class_counts, "_class", "_n_rows", test_share)
    assigned_df = _assign_parts(
        df, label_col, _key_hash_sql(key_cols, seed), quotas, ["test_quota"]
    )
    return assigned_df.withColumn("split", F.get(F.lit([TEST, TRAIN]), "_part")).drop(
        "_part"
    )


def stratified_folds(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    n_folds: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"there must be at least two folds, not {n_folds}")
    # Assign remainder rows round-robin, continuing from the previous class, so that the folds
    # stay balanced overall even if most classes are tiny.
    offset_sql = "sum(_n_rows) OVER (ORDER BY _class) - _n_rows AS start"
    sizes = [
        f"(_n_rows + pmod(start - {k} - 1, {n_folds})) div {n_folds}"
        for k in range(n_folds)
    ]
    rank_exprs = [" + ".join(sizes[:cut]) for cut in range(1, n_folds)]
    class_counts = _class_sizes(df, label_col).selectExpr("*", offset_sql)
    return _assign_parts(
        df, label_col, _key_hash_sql(key_cols, seed), class_counts, rank_exprs
    ).withColumnRenamed("_part", "fold")


def stratified_sample(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    per_class: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``per_class`` rows of each class without replacement, or all if it has fewer.

    Adds ``class_size``, the number of rows in the class before sampling.
    """
    if per_class < 1:
        raise ValueError(f"a sample needs at least one row per class, not {per_class}")
    key_hash = F.expr(_key_hash_sql(key_cols, seed))
    bounds = _cut_hash_bounds(
        _class_sizes(df, label_col), [f"least(_n_rows, {per_class})"]
    ).selectExpr("_class", "_n_rows AS class_size", "rank AS _wanted", "high AS _high")
    candidates = df.join(
        bounds, (column(label_col) == F.col("_class")) & (key_hash <= F.col("_high"))
    )
    class_window = Window.partitionBy("_class")
    non_unique_error = F.raise_error(
        f"can't sample by {', '.join(key_cols)}, which doesn't identify a row"
    )
    sample_size = F.when(
        F.count("*").over(class_window) >= F.col("_wanted"), F.col("_wanted")
    )
    is_sampled = F.row_number().over(
        class_window.orderBy(key_hash)
    ) <= sample_size.otherwise(non_unique_error)
    return (
        candidates.withColumn("_is_drawn", is_sampled)
        .filter("_is_drawn")
        .drop("_class", "_wanted", "_high", "_is_drawn")
    )


def hash_split(
    key_cols: Sequence[str], test_share: float = 0.25, seed: int = 0
) -> Column:
    """Assign train or test by key hash. Proportions are approximate, but assignments are stable."""
    threshold = int(_exact_share(test_share) * 2**64) - 2**63
    return F.expr(
        f"if({_key_hash_sql(key_cols, seed)} < {threshold}L, '{TEST}', '{TRAIN}')"
    )


def number_duplicates(df: DataFrame, output_col: str = "copy") -> DataFrame:
    """Number identical rows from 0, forming a unique key independent of order and partitioning.

    ``df`` should be a stored table. Only row hashes are shuffled to find duplicates. If the
    duplicate hashes are few enough to broadcast, the remaining rows are not shuffled.
    """
    row_hash = F.xxhash64(*map(column, df.columns))
    duplicate_hashes = try_broadcast(
        df.groupBy(row_hash.alias("_hash")).count().filter("count > 1")
    )
    if duplicate_hashes is None:
        return materialize(_number_all_duplicates(df, output_col))
    is_duplicate = row_hash == F.col("_hash")
    unique_df, duplicates_df = (
        df.join(duplicate_hashes, is_duplicate, how) for how in ("anti", "semi")
    )
    return materialize(_number_all_duplicates(duplicates_df, output_col)).union(
        unique_df.withColumn(output_col, F.lit(0))
    )


def _number_all_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Count duplicates map-side, then explode them, spreading skewed rows across tasks."""
    cols = [column(name) for name in df.columns]
    counts = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    chunk_size = f"{_COPIES_PER_CHUNK}L"
    overflow_chunks = (
        counts.filter(f"_copies > {chunk_size}")
        .selectExpr(
            "*", f"explode(sequence({chunk_size}, _copies - 1, {chunk_size})) AS _first"
        )
        .repartition(parallelism(df.sparkSession), "_first", "_copies")
    )
    copy_indexes = F.expr(
        f"sequence(_first, least(_first + {chunk_size}, _copies) - 1)"
    )
    chunks = counts.selectExpr("*", "0L AS _first").union(overflow_chunks)
    return chunks.select(*cols, F.explode(copy_indexes).alias(output_col))


def _exact_share(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    return Fraction(test_share).limit_denominator(10**9)


def _key_hash_sql(key_cols: Sequence[str], seed: int) -> str:
    # For a single integer key this hash is one-to-one, so it never collides. With other keys, the
    # probability of a collision at a cut point is the number of rows divided by 2**64.
    return f"xxhash64({seed:d}L, {', '.join(map(quoted, key_cols))})"


def _class_sizes(df: DataFrame, label_col: str) -> DataFrame:
    labels = df.select(column(label_col).alias("_class")).filter("_class IS NOT NULL")
    return labels.groupBy("_class").agg(F.expr("count(*) AS _n_rows"))


def _cut_hash_bounds(class_counts: DataFrame, rank_exprs: Sequence[str]) -> DataFrame:
    """Return the rank and its ``low`` and ``high`` hash bounds for each class and cut point."""

    def estimate_hash_sql(rank_sql: str) -> str:
        return f"bigint(least(greatest(({rank_sql}) / _n_rows - 0.5, -0.5), 0.5) * pow(2, 64))"

    cuts = class_counts.selectExpr(
        "*", f"posexplode(array({', '.join(rank_exprs)})) AS (cut, rank)"
    )
    low = estimate_hash_sql(f"rank - {_RANK_MARGIN_SQL}")
    high = estimate_hash_sql(f"rank + {_RANK_MARGIN_SQL}")
    return broadcast_if_small(
        cuts.selectExpr(
            "_class", "_n_rows", "cut", "rank", f"{low} AS low", f"{high} AS high"
        )
    )


def _assign_parts(
    df: DataFrame,
    label_col: str,
    hash_sql: str,
    class_counts: DataFrame,
    rank_exprs: Sequence[str],
) -> DataFrame:
    """Add ``_part``, the number of cut points before the row in its class; null if unlabelled.

    ``rank_exprs`` are SQL expressions over ``class_counts`` for the number of rows before each cut.
    """
    hashes = df.selectExpr(f"{quoted(label_col)} AS _class", f"{hash_sql} AS ticket")
    cut_cols = [f"_cut{cut}" for cut in range(len(rank_exprs))]
    cuts = broadcast_if_small(
        _find_cut_hashes(hashes, _cut_hash_bounds(class_counts, rank_exprs), cut_cols)
    )
    if not cuts.filter("_is_inexact").isEmpty():
        raise InvalidRowsError(
            "can't cut the classes exactly: the key doesn't identify a row"
        )
    # A cut at rank 0 has a null hash, and every row comes after it.
    part_sql = " + ".join(
        f"int(coalesce({hash_sql} > {name}, true))" for name in cut_cols
    )
    return (
        df.join(cuts, F.expr(f"{quoted(label_col)} = _class"), "left")
        .selectExpr("*", f"if({quoted(label_col)} IS NULL, NULL, {part_sql}) AS _part")
        .drop(*cuts.columns)
    )


def _find_cut_hashes(
    hashes: DataFrame, bounds: DataFrame, cut_cols: Sequence[str]
) -> DataFrame:
    """Find the last hash before each cut point per class, and flag classes with an inexact cut."""
    # Clamp hashes to the bounds, so each task shuffles one count per bound for those out of range.
    clamped_hash = F.expr("least(greatest(ticket, low), high) AS ticket")
    running_count_sql = (
        "sum(count) OVER (PARTITION BY _class, cut ORDER BY ticket) AS through"
    )
    cut_hashes = (
        F.expr(f"max(if(cut = {cut} AND through = rank, ticket, NULL)) AS {name}")
        for cut, name in enumerate(cut_cols)
    )
    is_inexact = F.expr("any(through - count < rank AND rank < through) AS _is_inexact")
    return (
        hashes.join(bounds, "_class")
        .groupBy("_class", "cut", "rank", clamped_hash)
        .count()
        .repartition("_class")
        .selectExpr("*", running_count_sql)
        .groupBy("_class")
        .agg(*cut_hashes, is_inexact)
    )
