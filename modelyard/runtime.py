"""Spark runtime utilities: shared scratch space, caching and size-limited collect and broadcast."""

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.errors import ModelyardError, TooLargeError
from modelyard.sources.files import Location

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20

_ARCHIVE_NAME = "modelyard.zip"
_PROCESS_FOLDER = f"modelyard-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path accessible to all executors. It is removed when the application ends."""
    return _application_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write rows to shared storage and read them back to avoid recomputation on executor loss.

    The upstream shuffle files are no longer needed after the write, so Spark cleans them up.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows").path
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilise the cluster.

    With dynamic allocation a cluster starts with few executors, so outside local mode the number
    of shuffle partitions is used as a lower bound.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return n_cores
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to parallelise expensive per-row work.

    Large inputs have more partitions than the cluster has cores and are never shuffled.
    """
    n_tasks = parallelism(df.sparkSession)
    return df.repartition(n_tasks) if df.rdd.getNumPartitions() * 2 <= n_tasks else df


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Spark pushes an ordinary filter below its input projection, re-evaluating a parser or model for
    every reference to its result. A generator that emits zero or one rows is not pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(0))))
    ).drop("_kept")


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooLargeError`` rather than truncating beyond ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooLargeError(f"there are more than {limit:,} {description}")
    return collected


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate a join input and broadcast it if small, or materialize it for a shuffle join."""
    broadcast_df = try_broadcast(df)
    return materialize(df) if broadcast_df is None else broadcast_df


def try_broadcast(df: DataFrame) -> DataFrame | None:
    """Evaluate a join input and return it with a broadcast hint, or None if it is too large."""
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


@cache
def parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def arrow_table(records: Iterable[Mapping], ddl: str) -> pa.Table:
    """Convert records to an Arrow table using a Spark DDL schema. Missing fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(parse_schema(ddl)))


def local_table(spark: SparkSession, records: Iterable[Mapping], ddl: str) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    return spark.createDataFrame(arrow_table(records, ddl), parse_schema(ddl))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application."""
    sc = spark.sparkContext
    if any(name.endswith(f"/{_ARCHIVE_NAME}") for name in sc.listFiles):
        return
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which --py-files has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_file = scratch_folder(spark, "code") / _ARCHIVE_NAME
    archive_file.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_file.uri)


def _application_folder(spark: SparkSession) -> Location:
    """This process's own folder inside the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may go without that setting: on a cluster, a temporary folder would be
    invisible to the other machines.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not _is_local(spark):
        raise ModelyardError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    app_dir = Location(spark, root or tempfile.gettempdir()) / _PROCESS_FOLDER
    if not app_dir.exists():
        app_dir.create_temporary()
    return app_dir


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
