"""List, read and write whole files on the executors, with one row per file.

Spark's built-in file sources skip empty files and names that start with an underscore or a dot.
Both are common in saved models and tracking folders.
"""

import posixpath
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame

from modelyard.runtime import local_table, materialize, parallelism, ship_package
from modelyard.sources.files import Location

_ENTRIES = "path string, is_file boolean"

# Path segments that an object store treats literally but a file system would resolve or drop.
_ESCAPED_SEGMENTS = {"": "%2F", ".": "%2E", "..": "%2E%2E"}

# Captures a path's scheme, authority and remainder. The first two are optional.
_PATH_PARTS = re.compile(r"(?:([A-Za-z][\w+.-]*):)?(?://([^/]*))?(.*)", re.DOTALL)
_BYTES_PER_CHECKSUM = 512

Batches = Iterator[pa.RecordBatch]


def read_files(folder: Location, fanout_levels: int = 2) -> DataFrame:
    """Return a snapshot of all files under a folder, as relative ``path`` and ``content``.

    The top levels are listed one at a time and repartitioned, so their subtrees are traversed in
    parallel. ``content`` is a string column that preserves every byte, even for binary files.
    """
    spark = folder.spark
    n_partitions = parallelism(folder.spark)
    if not folder.exists():
        raise FileNotFoundError(folder.path)
    ship_package(spark)
    entries_df = local_table(spark, [{"path": "", "is_file": False}], _ENTRIES)
    for level in range(fanout_levels + 1):
        list_batches = partial(_list_entry_batches, folder.uri, level == fanout_levels)
        entries_df = entries_df.mapInArrow(list_batches, _ENTRIES).repartition(
            n_partitions, "path"
        )
    read_batches = partial(_read_file_batches, folder.uri)
    files_df = entries_df.filter("is_file").mapInArrow(
        read_batches, "path string, content binary"
    )
    return materialize(files_df.selectExpr("path", "string(content) AS content"))


def write_files(files_df: DataFrame, folder: Location) -> DataFrame:
    """Write each row's ``content`` to the relative path ``target``, which can't escape the folder.

    Returns the remaining columns plus ``n_bytes``, the size written. Task retries are idempotent:
    when rows share a target, the one that sorts last by the remaining columns is always written
    last. A target that is also a parent folder of another target is skipped and has a null size.
    """
    ship_package(folder.spark)
    passthrough_df = files_df.drop("target", "content")
    n_partitions = parallelism(folder.spark)
    depths_df = files_df.selectExpr(
        "target", "explode(sequence(0, regexp_count(target, '/'))) AS depth"
    )
    folders_df = depths_df.selectExpr(
        "substring_index(target, '/', depth) target", "true is_folder"
    )
    # A bare scheme such as s3a:// refers to a whole object store and is not a valid Hadoop path.
    root = folder.path if folder.path.endswith("://") else folder.uri
    return materialize(
        files_df.withColumn("content", files_df["content"].cast("binary"))
        .repartition(n_partitions, "target")
        .join(folders_df.distinct().hint("shuffle_hash"), "target", "left")
        .sortWithinPartitions("target", *passthrough_df.columns)
        .mapInArrow(
            partial(_write, root), f"{passthrough_df.schema.toDDL()}, n_bytes bigint"
        )
    )


def update_files(files_df: DataFrame) -> int:
    """Write each row's ``content`` to its full ``path`` and return the number of files written.

    The paths may be on different file systems. Files whose content is unchanged are skipped.
    """
    spark = files_df.sparkSession
    ship_package(spark)
    return (
        files_df.selectExpr("path", "binary(content) AS content")
        .repartition(parallelism(spark), "path")
        .mapInArrow(
            partial(_update_file_batches, Location(spark, ".").absolute), "path string"
        )
        .count()
    )


def with_content(df: DataFrame, name: str) -> DataFrame:
    """Replace each full path in column ``name`` with the file's bytes, or null if it is missing."""
    spark = df.sparkSession
    ship_package(spark)
    schema = df.withColumn(name, df[name].cast("binary")).schema
    fetch_batches = partial(_fetch_content_batches, Location(spark, ".").absolute, name)
    return df.repartition(parallelism(spark)).mapInArrow(fetch_batches, schema)


def sanitize_relative_path(path: str) -> str:
    """Escape empty, ``.`` and ``..`` segments in a relative path to prevent path traversal."""
    return "/".join(
        _ESCAPED_SEGMENTS.get(segment, segment) for segment in path.split("/")
    )


def _connect(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow have different schemes for S3.
    file_system, root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return file_system, root and f"{root.rstrip('/')}/"


def _make_path_resolver(working_dir: str) -> Callable[[str], tuple[FileSystem, str]]:
    """Return a function that resolves paths as Hadoop does and caches file system connections."""
    default_scheme, default_authority, base_path = _PATH_PARTS.fullmatch(
        working_dir
    ).groups("")
    connect = cache(_connect)

    def resolve(path: str) -> tuple[FileSystem, str]:
        scheme, authority, rest = _PATH_PARTS.fullmatch(path).groups("")
        if scheme in ("", default_scheme):
            scheme = default_scheme
            authority = authority or default_authority
        file_system, root = connect(f"{scheme}://{authority}/")
        return file_system, root + posixpath.normpath(
            posixpath.join(base_path, rest)
        ).lstrip("/")

    return resolve


def _read_content(file_system: FileSystem, path: str) -> bytes | None:
    if not file_system.get_file_info(path).is_file:
        return None
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _fetch_content_batches(working_dir: str, name: str, batches: Batches) -> Batches:
    resolve = _make_path_resolver(working_dir)
    for batch in batches:
        for i, path in enumerate(batch[name].to_pylist()):
            content = pa.array(
                [_read_content(*resolve(path)) if path else None], pa.binary()
            )
            yield batch.slice(i, 1).set_column(
                batch.schema.get_field_index(name), name, content
            )


def _update_file_batches(working_dir: str, batches: Batches) -> Batches:
    resolve = _make_path_resolver(working_dir)
    for batch in batches:
        updated_paths = []
        for file in batch.to_pylist():
            file_system, path = resolve(file["path"])
            if _read_content(file_system, path) != file["content"]:
                _replace(file_system, path, file["content"])
                updated_paths.append(file["path"])
        yield pa.record_batch({"path": pa.array(updated_paths, pa.string())})


def _replace(file_system: FileSystem, path: str, content: bytes) -> None:
    folder, name = posixpath.split(path)
    file_system.create_dir(folder)
    with file_system.open_output_stream(path, compression=None) as stream:
        stream.write(content)
    # Hadoop writes a .crc sidecar for each local file and fails reads on a checksum mismatch.
    if file_system.get_file_info(crc_path := f"{folder}/.{name}.crc").is_file:
        size = _BYTES_PER_CHECKSUM
        crcs = [
            zlib.crc32(content[start : start + size])
            for start in range(0, len(content), size)
        ]
        with file_system.open_output_stream(crc_path, compression=None) as stream:
            stream.write(struct.pack(f">4sI{len(crcs)}I", b"crc", size, *crcs))


def _list_entry_batches(uri: str, recursive: bool, batches: Batches) -> Batches:
    file_system, root = _connect(uri)
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for parent in (
            entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
        ):
            children = [
                {"path": child.path.removeprefix(root), "is_file": child.is_file}
                for child in file_system.get_file_info(
                    FileSelector(root + parent, True, recursive)
                )
                if child.type in (FileType.File, FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(children, batch.schema)


def _read_file_batches(uri: str, batches: Batches) -> Batches:
    file_system, root = _connect(uri)
    for batch in batches:
        for path in batch["path"].to_pylist():
            with file_system.open_input_stream(root + path, compression=None) as stream:
                yield pa.record_batch({"path": [path], "content": [stream.read()]})


def _write(uri: str, batches: Batches) -> Batches:
    file_system, root = _connect(uri)
    last_folder = None
    for batch in batches:
        sizes = []
        targets = batch["target"].to_pylist()
        folder_flags = batch["is_folder"].to_pylist()
        for target, is_folder, content in zip(targets, folder_flags, batch["content"]):
            if is_folder:
                sizes.append(None)
                continue
            path = root + sanitize_relative_path(target)
            if (folder := posixpath.dirname(path)) != last_folder:
                file_system.create_dir(last_folder := folder)
            with file_system.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_buffer())
                sizes.append(stream.tell())
        passthrough_batch = batch.drop_columns(["target", "content", "is_folder"])
        yield passthrough_batch.append_column("n_bytes", pa.array(sizes, pa.int64()))
