"""Per-group classifier training, for groups from a single row to a large share of the table.

Rows are counted per group first. Each small group is trained in a single task. Large groups are
split into cached slices and optimized in lockstep: executors compute partial sums per slice, merge
them by group and solve for the group's next trial point. Partial sums and trial points are never
collected to the driver.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import all_finite
from modelyard.functions.text import column
from modelyard.models import FeatureModel
from modelyard.operators import blocks
from modelyard.operators.features import apply_feature_model
from modelyard.operators.newton import NewtonSearch, Settings, loss_sums, search_batch
from modelyard.operators.scoring import as_matrix, argmax_position
from modelyard.operators.skew import salted_join
from modelyard.operators.training import Fit
from modelyard.runtime import broadcast_if_small, cached, materialize, ship_package

# About 25 MB of input data and a few seconds of compute.
MAX_ROWS_IN_ONE_TASK = 500_000

_SLICES_PER_TASK = 4
_SLICE_KEYS = ["_number", "_slice"]
_SUMS_SCHEMA = "_number bigint, _slice bigint, sums binary"
_STATES_SCHEMA = "_number bigint, search binary, trial binary"
_FIT_COLUMNS = (
    "classes array<string>, class_rows array<bigint>, intercepts array<double>, "
    "weights array<array<double>>, objective double, n_iter int, converged boolean"
)


def train_per_group(
    df: DataFrame,
    group_col: str,
    label_col: str,
    features: FeatureModel,
    settings: Settings = Settings(),
    max_rows_per_task: int = MAX_ROWS_IN_ONE_TASK,
) -> DataFrame:
    """Train one classifier per group, using all of its labelled rows and only its own classes.

    Returns one row per group, including the null group, with classes, class_rows, intercepts,
    weights, objective, n_iter and converged. Group size only determines whether training runs in
    one task or is distributed; the algorithm is the same.
    """
    ship_package(df.sparkSession)
    examples = df.filter(column(label_col).isNotNull()).select(
        _group_key(group_col),
        column(label_col).cast("string").alias("_label"),
        *(column(name).cast("double").alias(name) for name in features.inputs),
    )
    tasks = _Tasks(features, settings)
    key_type = examples.schema["_group"].dataType
    schema = f"_group {key_type.simpleString()}, {_FIT_COLUMNS}"
    sizes = (
        examples.groupBy("_group").count().filter(F.col("count") > max_rows_per_task)
    )
    n_slices = F.ceil(F.col("count") * _SLICES_PER_TASK / max_rows_per_task).alias(
        "_n_slices"
    )
    group_id = F.monotonically_increasing_id().alias("_number")
    large_groups = broadcast_if_small(sizes.select("_group", n_slices, group_id))
    small_group_rows = examples.join(large_groups, "_group", "left_anti")
    fits = small_group_rows.groupBy("_group").applyInArrow(
        lambda t: tasks.train_whole(t), schema
    )
    if not large_groups.isEmpty():
        states = _optimize_large_groups(
            examples.join(large_groups, "_group").drop("_group"), large_groups, tasks
        )
        fits = fits.union(
            states.join(large_groups, "_number").mapInArrow(tasks.finish, schema)
        )
    return fits.select(F.col("_group.value").alias(group_col), *fits.columns[1:])


def predict_per_group(
    df: DataFrame, classifiers: DataFrame, group_col: str, features: FeatureModel
) -> DataFrame:
    """Add ``prediction`` using the classifier for each row's group.

    The prediction is null if the group has no classifier or an input is null or non-finite.

    ``classifiers`` should be a saved table because it is read twice. It grows with the number of
    groups, so it is joined rather than embedded in the plan. The join is salted to handle skew.
    """
    n_classes = classifiers.agg(F.max(F.size("classes"))).first()[0] or 1
    models = classifiers.select(
        _group_key(group_col),
        F.col("classes").alias("_classes"),
        F.col("intercepts").alias("_intercepts"),
        F.flatten("weights").alias("_weights"),
    )

    def margin(k: int) -> Column:
        width = features.n_features
        products = (
            f"get(_weights, {k * width + i}) * _features[{i}]" for i in range(width)
        )
        return F.expr(f"get(_intercepts, {k}) + {' + '.join(products)}")

    pred_index = argmax_position(
        list(map(margin, range(n_classes))), all_finite(features.inputs)
    )
    inputs = F.struct(*map(column, features.inputs))
    joined = salted_join(
        df.select("*", _group_key(group_col)), models, "_group", inputs, "left"
    )
    return (
        apply_feature_model(joined, features, "_features")
        .withColumn("prediction", F.get("_classes", pred_index))
        .drop("_features", *models.columns)
    )


def _group_key(group_col: str) -> Column:
    # Wrap the value in a struct to make the join key null-safe.
    return F.struct(column(group_col).alias("value")).alias("_group")


def _optimize_large_groups(
    examples: DataFrame, groups: DataFrame, tasks: "_Tasks"
) -> DataFrame:
    """Return each large group's final optimizer state, materializing the states every iteration."""
    # Round-robin balances slices even with duplicate rows. Materialize to keep assignments stable.
    slice_id = (F.monotonically_increasing_id() + F.spark_partition_id()) % F.col(
        "_n_slices"
    )
    sliced = materialize(examples.withColumn("_slice", slice_id).drop("_n_slices"))
    blocks_df = sliced.groupBy(*_SLICE_KEYS).applyInArrow(
        lambda t: tasks.pack(t), "_number bigint, _slice bigint, block binary"
    )
    class_counts = sliced.groupBy("_number", "_label").count().groupBy("_number")
    states = materialize(
        class_counts.applyInArrow(lambda t: tasks.begin(t), _STATES_SCHEMA)
    )
    slices = groups.select(
        "_number", F.expr("explode(sequence(0, _n_slices - 1)) AS _slice")
    )
    max_slices = groups.agg(F.max("_n_slices")).first()[0]
    with cached(blocks_df.repartition(*_SLICE_KEYS)) as cached_df:
        while not (active := states.filter("trial IS NOT NULL")).isEmpty():
            trials = slices.join(active.drop("search"), "_number").hint("shuffle_hash")
            sums = _tree_reduce_sums(
                cached_df.join(trials, _SLICE_KEYS).mapInArrow(tasks.sum, _SUMS_SCHEMA),
                max_slices,
            )
            cogrouped = states.groupBy("_number").cogroup(sums.groupBy("_number"))
            states = materialize(
                cogrouped.applyInArrow(_step_optimizer, _STATES_SCHEMA)
            )
    return states.drop("trial")


def _tree_reduce_sums(sums: DataFrame, n_partials: int) -> DataFrame:
    """Tree-reduce each group's partial sums until a single task can merge the rest."""

    def merge(table: pa.Table) -> pa.Table:
        return table.select(_SLICE_KEYS)[:1].append_column(
            "sums", [[_sum_partials(table).tobytes()]]
        )

    while n_partials > blocks.MAX_FAN_IN:
        n_partials = math.ceil(n_partials / blocks.MAX_FAN_IN)
        bucketed = sums.withColumn("_slice", F.col("_slice") % n_partials)
        sums = bucketed.groupBy(*_SLICE_KEYS).applyInArrow(merge, _SUMS_SCHEMA)
    return sums


@dataclass(frozen=True)
class _Tasks:
    """Executor-side functions. Optimizer states, trial points and blocks are passed as pickles."""

    features: FeatureModel
    settings: Settings

    def train_whole(self, group: pa.Table) -> pa.Table:
        classes = group["_label"].unique().sort()
        codes = pc.index_in(group["_label"], classes).to_numpy()
        solver = search_batch(
            self._scaled(group), self.features.degree, codes, self.settings
        )
        return _fits_to_table(
            group["_group"][:1], [Fit.from_search(classes.to_pylist(), solver)]
        )

    def pack(self, table: pa.Table) -> pa.Table:
        block = (
            table["_label"].combine_chunks().dictionary_encode(),
            self._scaled(table),
        )
        return table.select(_SLICE_KEYS)[:1].append_column(
            "block", [[pickle.dumps(block)]]
        )

    def begin(self, class_counts: pa.Table) -> pa.Table:
        ordered = class_counts.sort_by("_label")
        n_inputs = len(self.features.inputs)
        class_sizes = ordered["count"].to_numpy()
        solver = NewtonSearch(
            class_sizes, n_inputs, self.features.degree, self.settings
        )
        return _build_state_table(
            ordered["_number"], ordered["_label"].to_pylist(), solver
        )

    def sum(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, payloads in enumerate(zip(batch["block"], batch["trial"])):
                (labels, scaled), (classes, trial) = map(_unpickle, payloads)
                codes = pc.index_in(labels, pa.array(classes)).to_numpy()
                sums = loss_sums(scaled, self.features.degree, codes, [trial]).tobytes()
                yield batch.select(_SLICE_KEYS).slice(i, 1).append_column(
                    "sums", pa.array([sums])
                )

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [Fit.from_search(*_unpickle(payload)) for payload in batch["search"]]
            yield from _fits_to_table(batch["_group"], fits).to_batches()

    def _scaled(self, table: pa.Table) -> np.ndarray:
        return self.features.scale(
            as_matrix([table[name] for name in self.features.inputs])
        )


def _step_optimizer(state: pa.Table, sums: pa.Table) -> pa.Table:
    classes, solver = _unpickle(state["search"][0])
    if not solver.done:
        solver.advance(_sum_partials(sums))
    return _build_state_table(state["_number"], classes, solver)


def _build_state_table(
    group_ids: pa.ChunkedArray, classes: list[str], solver: NewtonSearch
) -> pa.Table:
    trial = pa.array(
        [None if solver.done else pickle.dumps((classes, solver.trial))], pa.binary()
    )
    pickled_state = [pickle.dumps((classes, solver))]
    return pa.table({"_number": group_ids[:1], "search": pickled_state, "trial": trial})


def _sum_partials(sums: pa.Table) -> np.ndarray:
    return sum(np.frombuffer(payload.as_buffer()) for payload in sums["sums"])


def _unpickle(payload: pa.BinaryScalar) -> tuple:
    return pickle.loads(payload.as_buffer())


def _fits_to_table(groups: pa.Array | pa.ChunkedArray, fits: list[Fit]) -> pa.Table:
    return pa.table(
        {
            "_group": groups,
            "classes": [fit.classifier.classes for fit in fits],
            "class_rows": [fit.class_rows for fit in fits],
            "intercepts": [fit.classifier.intercepts for fit in fits],
            "weights": [fit.classifier.weights for fit in fits],
            "objective": [fit.objective for fit in fits],
            "n_iter": pa.array([fit.n_iter for fit in fits], pa.int32()),
            "converged": [fit.converged for fit in fits],
        }
    )
