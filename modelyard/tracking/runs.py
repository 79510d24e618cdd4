"""Start runs, log their data and look them up by id."""

import json
import sys
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import (
    DeletedExperimentError,
    ParameterConflictError,
    UnknownRunError,
)
from modelyard.models import Classifier, FeatureModel, ScoringModel
from modelyard.runtime import collect_at_most
from modelyard.sources.files import Location
from modelyard.tracking.experiments import get_or_create_experiment
from modelyard.tracking.metrics import latest_points
from modelyard.tracking.store import ACTIVE, RunStore

MAX_KEYS_PER_RUN = 100_000
MODEL_FILE = "model.json"


class Status(IntEnum):
    """Codes for the ``status`` column of the runs table."""

    RUNNING = 1
    SCHEDULED = 2
    FINISHED = 3
    FAILED = 4
    KILLED = 5


class SourceType(IntEnum):
    """Codes for the ``source_type`` column of the runs table."""

    NOTEBOOK = 1
    JOB = 2
    LOCAL = 4


@dataclass(frozen=True)
class Run:
    """A run in progress. Logged data is persisted immediately, so it survives a crash."""

    store: RunStore
    run_id: str
    artifact_uri: str
    params: dict[str, str]
    tags: dict[str, str]

    def log_params(self, params: Mapping[str, object]) -> None:
        """Log parameters as strings. A key may be logged again only with the same value."""
        self._log_texts("run_params", self.params, _as_text(params))

    def log_tags(self, tags: Mapping[str, object]) -> None:
        """Log tags as strings. A key may be logged again only with the same value."""
        self._log_texts("run_tags", self.tags, _as_text(tags))

    def log_metrics(self, metrics: Mapping[str, float], step: int = 0) -> None:
        self._log_points((key, value, step) for key, value in metrics.items())

    def log_series(self, key: str, values: Iterable[float]) -> None:
        """Log one metric at steps 0, 1, 2 and so on."""
        self._log_points((key, value, step) for step, value in enumerate(values))

    def artifact(self, path: str) -> Location:
        """Resolve a path relative to the run's artifact location."""
        return self.store.locate(self.artifact_uri) / path

    def log_artifacts(self, source: str, path: str) -> None:
        """Copy a file or directory tree, including empty files, to a new artifact ``path``."""
        Location(self.store.spark, source).copy_to(self.artifact(path))

    def save_feature_model(self, model: FeatureModel) -> None:
        self._save("feature_models", "feature_model", asdict(model))

    def save_classifier(
        self, classifier: Classifier, feature_run_id: str | None
    ) -> None:
        """Save a classifier, naming the run whose feature model feeds it if that is known."""
        record = {"feature_run_id": feature_run_id, **asdict(classifier)}
        self._save("classifier_models", "classifier", record)

    def save_scoring_model(self, model: ScoringModel) -> None:
        """Save a classifier and its feature model, both under this run."""
        self.save_feature_model(model.features)
        self.save_classifier(model.classifier, self.run_id)

    def _save(self, table: str, artifact: str, record: dict) -> None:
        # The table row is loaded by run id; the JSON copy is loaded by location or without Spark.
        self._log(table, [record], claim=self.run_id)
        self.artifact(f"{artifact}/{MODEL_FILE}").write_bytes(
            json.dumps(record).encode()
        )

    def _log_texts(
        self, table: str, existing: dict[str, str], entries: dict[str, str]
    ) -> None:
        for key, value in entries.items():
            if existing.get(key, value) != value:
                raise ParameterConflictError(
                    f"{key} is already {existing[key]!r}, not {value!r}"
                )
        self.store.log(table, _to_entry_records(self, entries))
        existing.update(entries)

    def _log_points(self, points: Iterable[tuple[str, float, int]]) -> None:
        now = _now_ms()
        records = (
            {"key": k, "ts_ms": now, "value": float(v), "step": s} for k, v, s in points
        )
        self._log("run_metrics", records)

    def _log(
        self, table: str, records: Iterable[dict], claim: str | None = None
    ) -> None:
        self.store.log(
            table, ({"run_id": self.run_id, **record} for record in records), claim
        )


@dataclass(frozen=True)
class RunRecord:
    """A run's row in the runs table, its parameters and tags, and each metric's latest value."""

    info: dict
    params: dict[str, str]
    tags: dict[str, str]
    metrics: dict[str, float]


@contextmanager
def start_run(
    store: RunStore, experiment_name: str, params: Mapping | None = None
) -> Iterator[Run]:
    """Track a ``with`` block as a run: FINISHED on success, FAILED on error, KILLED on interrupt."""
    with start_runs(store, experiment_name, [params or {}]) as (run,):
        yield run


@contextmanager
def start_runs(
    store: RunStore, experiment_name: str, param_sets: Sequence[Mapping]
) -> Iterator[list[Run]]:
    """Track a ``with`` block as one run per parameter set, for models that are trained together."""
    experiment = get_or_create_experiment(store, experiment_name)
    if experiment.outcome == "refused":
        raise DeletedExperimentError(f"experiment {experiment_name} is deleted")
    artifact_root = experiment.artifact_location.rstrip("/")
    user = store.spark.sparkContext.sparkUser()
    tags = {
        "user": user,
        "source.name": sys.argv[0],
        "source.type": SourceType.JOB.name,
    }
    runs = [
        Run(
            store,
            run_id,
            f"{artifact_root}/{run_id}/artifacts",
            _as_text(params),
            dict(tags),
        )
        for run_id, params in ((uuid.uuid4().hex, params) for params in param_sets)
    ]
    common_fields = {
        "experiment_id": experiment.experiment_id,
        "start_time": _now_ms(),
        "lifecycle_stage": ACTIVE,
        "user_id": user,
        "source_type": SourceType.JOB,
    }
    records = [
        {"run_id": run.run_id, "artifact_uri": run.artifact_uri, **common_fields}
        for run in runs
    ]
    store.log("runs", (record | {"status": Status.RUNNING} for record in records))
    status = Status.KILLED
    try:
        store.log(
            "run_tags",
            (entry for run in runs for entry in _to_entry_records(run, run.tags)),
        )
        store.log(
            "run_params",
            (entry for run in runs for entry in _to_entry_records(run, run.params)),
        )
        yield runs
        status = Status.FINISHED
    except Exception:
        status = Status.FAILED
        raise
    finally:
        final_state = {"status": status, "end_time": _now_ms()}
        store.log("runs", (record | final_state for record in records))


def get_run(store: RunStore, run_id: str) -> RunRecord:
    """Look up a run by id.

    The id filter is pushed down to every scan, and metric series are aggregated on the executors.
    """

    def collect_as_dict(entries: DataFrame) -> dict:
        return dict(
            collect_at_most(entries.select("key", "value"), MAX_KEYS_PER_RUN, "keys")
        )

    return RunRecord(
        get_run_info(store, run_id),
        params=collect_as_dict(_get_run_rows(store, "run_params", run_id).distinct()),
        tags=collect_as_dict(_get_run_rows(store, "run_tags", run_id).distinct()),
        metrics=collect_as_dict(
            latest_points(_get_run_rows(store, "run_metrics", run_id))
        ),
    )


def get_run_info(store: RunStore, run_id: str) -> dict:
    """Return a run's row from the runs table as a dict."""
    info = _get_run_rows(store, "runs", run_id).first()
    if info is None:
        raise UnknownRunError(f"there is no run {run_id}")
    return info.asDict()


def get_param(store: RunStore, run_id: str, key: str) -> str:
    """Return the logged string value of a run parameter."""
    entry = (
        _get_run_rows(store, "run_params", run_id).filter(F.col("key") == key).first()
    )
    if entry is None:
        raise UnknownRunError(f"there is no run {run_id} with a parameter {key}")
    return entry.value


def _get_run_rows(store: RunStore, table: str, run_id: str) -> DataFrame:
    return store.table(table).filter(F.col("run_id") == run_id)


def _as_text(params: Mapping[str, object]) -> dict[str, str]:
    return {key: str(value) for key, value in params.items()}


def _to_entry_records(run: Run, entries: Mapping[str, str]) -> list[dict]:
    return [
        {"run_id": run.run_id, "key": key, "value": value}
        for key, value in entries.items()
    ]


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
