"""Resolve artifact URIs and publish staged files to their runs' artifact locations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.text import strip_trailing_slashes
from modelyard.sources.file_tree import write_files
from modelyard.sources.files import Location
from modelyard.sources.tracking_folder import filter_section_files, parse_run_records
from modelyard.tracking.runs import get_run_info
from modelyard.tracking.store import RunStore

RUN_SCHEME = "runs:/"

_DESTINATION = r"^s3://([^/]+)/(.*)$"


@dataclass(frozen=True)
class PublishResult:
    """Published files, runs with no destination, and files whose key conflicts with a directory."""

    published: DataFrame
    skipped_runs: DataFrame
    clashes: DataFrame


def find_artifact(store: RunStore, uri: str) -> Location:
    """Resolve ``runs:/RUN_ID/PATH``, or a regular path or URI, to a storage location."""
    if not uri.startswith(RUN_SCHEME):
        return store.locate(uri)
    run_id, _, path = uri.removeprefix(RUN_SCHEME).partition("/")
    return store.locate(get_run_info(store, run_id)["artifact_uri"]) / path


def publish_artifacts(store: RunStore, files: DataFrame) -> PublishResult:
    """Copy staged files to the object store, preserving their relative paths.

    The destination is the ``s3://BUCKET/PREFIX`` in the run record; runs without one are
    quarantined. Executors write the files, partitioned by destination rather than by run.
    If two files map to the same key, the one with the greater path is written. Keys ``m`` and
    ``m/a`` can't both be files in a file system, so ``m`` is also quarantined.
    """
    uri = F.col("artifact_uri")
    destinations = parse_run_records(files).select(
        "run_folder",
        uri,
        F.regexp_extract(uri, _DESTINATION, 1).alias("bucket"),
        strip_trailing_slashes(F.regexp_extract(uri, _DESTINATION, 2)).alias("prefix"),
    )
    staged_files = filter_section_files(files, "staged").join(
        destinations, "run_folder", "left"
    )
    objects = (
        staged_files.filter("bucket != ''")
        .selectExpr(
            "path",
            "run_id",
            "bucket",
            "concat(prefix, '/', key) AS object_key",
            "content",
        )
        .selectExpr("*", "concat(bucket, '/', object_key) AS target")
    )
    skipped_runs = (
        staged_files.filter("coalesce(bucket, '') = ''")
        .groupBy("run_id", "artifact_uri")
        .agg(F.count("*").alias("n_files"))
    )
    write_results = write_files(objects, store.object_store)
    return PublishResult(
        write_results.filter("n_bytes IS NOT NULL"),
        store.quarantine("artifacts", skipped_runs),
        store.quarantine(
            "artifact_clashes", write_results.filter("n_bytes IS NULL").drop("n_bytes")
        ),
    )
