"""Tests for named datasets, versioned tables and file trees."""

import json
from pathlib import Path

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from modelyard.errors import DatasetExistsError, MissingDatasetError
from modelyard.flowers import FLOWERS
from modelyard.sources.datasets import Dataset
from modelyard.sources.file_tree import read_files, write_files
from modelyard.sources.files import Location
from modelyard.sources.table import Table
from tests.examples import INF, NAN

MONTHLY_SCHEMA = "id int, month string"


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, str(tmp_path))


def inject_failure(df):
    return df.withColumn("id", F.expr("if(id = 2, raise_error('stopped midway'), id)"))


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_dataset_round_trip_preserves_values(frame, root, file_format):
    values = [
        (2**63 - 1, 0.1 + 0.2, " é\n"),
        (2, NAN, ""),
        (3, -INF, None),
        (4, 5e-324, '"'),
    ]
    values += [(5, -0.0, "null"), (None, None, None)]
    dataset = Dataset(root, "interim/odd/1", file_format)
    dataset.write(frame("id bigint, x double, label string", values))
    assert sorted(map(repr, map(tuple, dataset.read().collect()))) == sorted(
        map(repr, values)
    )


def test_json_round_trip_preserves_dense_and_sparse_vectors(spark, root):
    vectors = [
        (0, Vectors.dense(1.0, 0.0)),
        (1, Vectors.sparse(3, [2], [5.0])),
        (2, None),
    ]
    dataset = Dataset(root, "interim/vectors/3")
    dataset.write(spark.createDataFrame(vectors, ["id", "features"]))
    assert dataset.read().orderBy("id").collect() == vectors


def test_dataset_uses_plain_directory_layout_and_omits_null_fields(
    frame, root, tmp_path
):
    dataset = Dataset(root, "interim/rows/3")
    dataset.save_schema(FLOWERS.raw_schema)
    dataset.write(frame(MONTHLY_SCHEMA, [(1, None)], partitions=1))
    (part_file,) = tmp_path.glob("data/interim/rows/3/part-*")
    schema = json.loads(
        (tmp_path / "schema/interim/rows/3/spark_sql_schema.json").read_text()
    )
    assert part_file.read_text() == '{"id":1}\n'
    assert [field["name"] for field in schema["fields"]] == ["id", "month"]


def test_second_write_fails_and_leaves_dataset_unchanged(frame, root):
    dataset = Dataset(root, "processed/rows/3")
    dataset.write(frame(MONTHLY_SCHEMA, [(1, "a")]))
    with pytest.raises(DatasetExistsError):
        dataset.write(frame("other double", [(2.0,)]))
    assert dataset.read().collect() == [(1, "a")]


def test_schema_is_never_inferred(root, tmp_path):
    (tmp_path / "data/raw/flowers").mkdir(parents=True)
    (tmp_path / "data/raw/flowers/delivered.data").write_bytes(b"1,2,3,4,a\r\n\r\n")
    (tmp_path / "data/raw/flowers/_SUCCESS").touch()
    dataset = Dataset(root, "raw/flowers", "csv")
    with pytest.raises(MissingDatasetError, match="schema"):
        dataset.read()
    dataset.save_schema(FLOWERS.raw_schema)
    assert dataset.read().collect() == [(1.0, 2.0, 3.0, 4.0, "a")]


def test_embedded_carriage_return_does_not_split_line(lines, root):
    dataset = Dataset(root, "raw/flowers", "csv")
    dataset.write_lines(lines(["1,2,3,4,a\rb"]), FLOWERS.raw_schema)
    assert dataset.read().collect() == [(1.0, 2.0, 3.0, 4.0, "a\rb")]


def test_read_rejects_partially_written_dataset(frame, root):
    dataset = Dataset(root, "interim/rows/3")
    with pytest.raises(Exception, match="stopped midway"):
        dataset.write(inject_failure(frame(MONTHLY_SCHEMA, [(1, "a"), (2, "a")])))
    with pytest.raises(MissingDatasetError, match="marker"):
        dataset.read()


@pytest.mark.parametrize("name", ["../elsewhere", "/absolute", "raw//flowers"])
def test_dataset_name_cannot_escape_root(root, name):
    with pytest.raises(ValueError, match="relative"):
        Dataset(root, name)


def test_table_retains_version_history_and_progress(frame, root):
    table = Table(root / "table")
    with pytest.raises(MissingDatasetError):
        table.read()
    for batch_id in range(1, 6):
        table.append(frame(MONTHLY_SCHEMA, [(batch_id, "a")]), last=batch_id)
    table.replace(table.read().filter("id > 3"))
    assert sorted(table.read().collect()) == [(4, "a"), (5, "a")]
    assert sorted(table.read(version=2).collect()) == [(1, "a"), (2, "a")]
    assert (table.latest().version, table.latest().progress) == (6, {"last": 5})


def test_compaction_limits_folders_per_commit(frame, root, monkeypatch):
    monkeypatch.setattr("modelyard.sources.table.MERGED_AT_ONCE", 3)
    table, n_folders = Table(root / "table"), []
    for batch_id in range(10):
        table.append_merging(frame(MONTHLY_SCHEMA, [(batch_id, "a")], partitions=1))
        n_folders.append(len(table.latest().folders))
    assert n_folders == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(row.id for row in table.read().collect()) == list(range(10))


def test_replace_partitions_overwrites_only_affected_partitions(frame, root):
    table = Table(root / "table", partition_by="month")
    table.append(frame(MONTHLY_SCHEMA, []))
    assert table.read().collect() == []
    table.append(
        frame(MONTHLY_SCHEMA, [(1, "01"), (2, "02"), (3, None), (4, "a/b: [c]*")])
    )
    table.replace_partitions(frame(MONTHLY_SCHEMA, [(5, "02")]))
    assert sorted(table.read().collect()) == [
        (1, "01"),
        (3, None),
        (4, "a/b: [c]*"),
        (5, "02"),
    ]


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_failure_before_commit_leaves_table_unchanged(
    frame, root, monkeypatch, partition_by
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = Table(root / "table", partition_by)
    replacement_df = frame(MONTHLY_SCHEMA, [(2, "a"), (3, "b")])
    table.append(frame(MONTHLY_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(inject_failure(replacement_df))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "publish", raise_interrupt)
        table.replace(replacement_df)
    table.append(frame(MONTHLY_SCHEMA, [(4, "a")]))
    assert sorted(table.read().collect()) == [(1, "a"), (4, "a")]


def test_file_tree_round_trip_preserves_empty_hidden_and_binary_files(frame, root):
    contents = {
        "top": b"text",
        "a/_SUCCESS": b"",
        "a/b/.hidden": b"x",
        "a/b/c/d/é 100%.gz": b"\xff\x00\x80",
        "a/b/key=value/[x]:*": b"y" * 200_000,
    }
    folder = root / "a tree"
    files_df = frame("target string, content binary", contents.items())
    sizes_df = write_files(files_df.withColumn("name", F.col("target")), folder)
    assert dict(sizes_df.collect()) == {
        name: len(content) for name, content in contents.items()
    }
    assert (
        dict(read_files(folder).selectExpr("path", "binary(content)").collect())
        == contents
    )


def test_write_files_prevents_path_traversal(frame, root, tmp_path):
    files_df = frame(
        "id int, target string, content string", [(1, "../out", "x"), (2, "/abs", "y")]
    )
    write_files(files_df, root / "tree")
    assert [path.name for path in tmp_path.iterdir()] == ["tree"]
    assert len(list(filter(Path.is_file, tmp_path.rglob("*")))) == 2


def test_write_files_reports_file_directory_conflict(frame, root):
    files_df = frame(
        "id int, target string, content string", [(1, "a/m", "x"), (2, "a/m/b/c", "yy")]
    )
    assert dict(write_files(files_df, root / "tree").collect()) == {1: None, 2: 2}
