"""Tests for stratified splits, folds and samples."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.errors import InvalidRowsError
from modelyard.operators.splits import (
    number_duplicates,
    hash_split,
    stratified_folds,
    stratified_sample,
    stratified_split,
    with_test_quotas,
)
from tests import brute_force

CLASS_SIZES = {"common": 6001, "b": 502, "B": 7, "b ": 2, "é": 1, "": 1, None: 20}
LABELS = list(Counter(CLASS_SIZES).elements())
NON_NULL_LABELS = [label for label in LABELS if label is not None]


@pytest.fixture(scope="module")
def rows(frame):
    return frame("id bigint, class string", enumerate(LABELS))


@pytest.fixture(scope="module")
def shuffled(rows):
    """Return the IDs of each class, fully sorted by their hash with seed 0."""
    ids_by_class = defaultdict(list)
    for row in rows.orderBy(F.expr("xxhash64(0L, id)")).collect():
        ids_by_class[row["class"]].append(row.id)
    return ids_by_class


def held_out_ids(split_df):
    return {row.id for row in split_df.where("split = 'test'").collect()}


@pytest.mark.parametrize(
    "share", [Fraction(1, 4), Fraction(1, 10), Fraction(999, 1000)]
)
def test_split_fills_class_quotas_in_hash_order(rows, shuffled, share):
    quotas = brute_force.allocate_test_counts(NON_NULL_LABELS, share)
    expected = {
        key for label, quota in quotas.items() for key in shuffled[label][:quota]
    }
    assert (
        held_out_ids(stratified_split(rows, "class", ["id"], float(share))) == expected
    )


def test_split_preserves_all_rows_and_leaves_null_labels_unassigned(rows):
    split_counts = Counter(
        row.split for row in stratified_split(rows, "class", ["id"]).collect()
    )
    assert split_counts == {"test": 1629, "train": 4885, None: 20}


def test_split_depends_on_seed_but_not_row_order(rows):
    baseline_ids = held_out_ids(stratified_split(rows, "class", ["id"]))
    assert (
        held_out_ids(stratified_split(rows.orderBy(F.desc("id")), "class", ["id"]))
        == baseline_ids
    )
    assert (
        len(
            held_out_ids(stratified_split(rows, "class", ["id"], seed=-1))
            & baseline_ids
        )
        < 500
    )


def test_split_is_unchanged_when_classes_exceed_broadcast_limit(rows, monkeypatch):
    expected = held_out_ids(stratified_split(rows, "class", ["id"]))
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 2)
    assert held_out_ids(stratified_split(rows, "class", ["id"])) == expected


def test_split_rejects_non_unique_key(rows):
    with pytest.raises(InvalidRowsError, match="key"):
        stratified_split(rows.withColumn("id", F.lit(1)), "class", ["id"])


def test_split_of_empty_input_is_empty(rows):
    assert stratified_split(rows.where("id < 0"), "class", ["id"]).collect() == []


@pytest.mark.parametrize("share", [0, 1, -0.5])
def test_split_rejects_out_of_range_test_fraction(rows, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_split(rows, "class", ["id"], share)


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ({"a": 50, "b": 50, "c": 50}, {"a": 13, "b": 13, "c": 12}),
        ({"é": 1, "z": 1, "Z": 1, None: 9}, {"é": 0, "z": 0, "Z": 1, None: None}),
        ({"a": 8 * 10**12, "b": 4 * 10**12 + 1}, {"a": 2 * 10**12, "b": 10**12 + 1}),
        ({"a": 0, None: 3}, {"a": None, None: None}),
    ],
)
def test_quotas_use_largest_remainder_method(frame, sizes, expected):
    quotas_df = with_test_quotas(
        frame("class string, n bigint", sizes.items()), "class", "n"
    )
    assert dict(quotas_df.select("class", "test_quota").collect()) == expected


@pytest.mark.parametrize("n_folds", [2, 5])
def test_folds_are_balanced_per_class_and_overall(rows, n_folds):
    folds_pdf = stratified_folds(rows.dropna(), "class", ["id"], n_folds).toPandas()
    sizes = folds_pdf.value_counts(["class", "fold"]).unstack(fill_value=0)
    assert list(sizes.columns) == list(range(n_folds))
    assert sizes.sum(axis=1).to_dict() == Counter(NON_NULL_LABELS)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert sizes.sum().max() - sizes.sum().min() <= 1


def test_sample_takes_first_rows_per_class_in_hash_order(rows, shuffled):
    sampled_rows = stratified_sample(rows, "class", ["id"], per_class=100).collect()
    expected = [
        (key, label, CLASS_SIZES[label])
        for label in set(NON_NULL_LABELS)
        for key in shuffled[label][:100]
    ]
    assert sorted(sampled_rows) == sorted(expected)


def test_hash_split_assignment_is_independent_of_other_rows(rows):
    split_expr = hash_split(["id"])
    all_test_ids = held_out_ids(rows.withColumn("split", split_expr))
    subset_test_ids = held_out_ids(
        rows.where("id < 3000").withColumn("split", split_expr)
    )
    assert subset_test_ids == {key for key in all_test_ids if key < 3000}
    assert abs(len(all_test_ids) - len(LABELS) / 4) < 2.5 * len(LABELS) ** 0.5


@pytest.mark.parametrize("limit", [1, 100])
def test_number_duplicates_handles_heavy_skew(spark, monkeypatch, limit):
    monkeypatch.setattr("modelyard.runtime.MAX_BROADCAST_ROWS", limit)
    value_expr = "CASE WHEN id > 3 THEN 'flood' WHEN id = 3 THEN 'single' END AS value"
    skewed_df = spark.range(30_004).selectExpr(value_expr)
    groups = (
        number_duplicates(skewed_df).toPandas().groupby("value", dropna=False)["copy"]
    )
    assert [sorted(indices) for _, indices in groups] == [
        list(range(30_000)),
        [0],
        [0, 1, 2],
    ]
