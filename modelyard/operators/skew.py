"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.runtime import parallelism

ROWS_PER_SALT = 256
MAX_SALTS = 4096
# Any key outside the 10,000 most frequent holds less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
HASHED_ROWS_PER_TASK = 250_000


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    n_keys: int | None = None,
) -> DataFrame:
    """Perform a many-to-one join, salting hot keys to distribute their rows across tasks.

    ``spread_by`` must vary among the rows of a key. Unless ``sizes`` provides the ``count`` of each
    key, ``many`` is scanned an extra time to compute it. Null join keys never match.

    If the rows of ``one`` are narrow, pass its row count as ``n_keys`` to use a shuffle hash join.
    Each task then builds a hash table of bounded size, and neither side is sorted.
    """
    sizes = many.groupBy(key).count() if sizes is None else sizes
    skewed_df = sizes.filter(F.col("count") > ROWS_PER_SALT).orderBy(
        F.desc("count"), key
    )
    n_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys_df = skewed_df.limit(MAX_HOT_KEYS).select(
        F.col(key).alias("_hot"), n_salts.alias("_salts")
    )
    salts_per_key = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.col(key).eqNullSafe(F.col("_hot")), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_df = add_salt(many, F.pmod(F.xxhash64(spread_by), salts_per_key))
    replicated_df = add_salt(one, F.explode(F.sequence(F.lit(0), salts_per_key - 1)))
    if n_keys is not None:
        n_partitions = max(
            parallelism(many.sparkSession), n_keys // HASHED_ROWS_PER_TASK + 1
        )
        salted_df = salted_df.repartition(n_partitions, key, "_salt")
        replicated_df = replicated_df.repartition(n_partitions, key, "_salt").hint(
            "shuffle_hash"
        )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
