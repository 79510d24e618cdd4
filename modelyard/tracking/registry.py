"""Load saved models by run id or artifact location.

A location is a path, a URI or ``runs:/RUN_ID/PATH``. Unlike a run id, it contains a slash.
"""

import json
from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import UnknownRunError
from modelyard.models import Classifier, FeatureModel, ScoringModel
from modelyard.runtime import materialize, parse_schema
from modelyard.sources.catalog import SCHEMAS
from modelyard.sources.file_tree import with_content
from modelyard.tracking.artifacts import RUN_SCHEME, find_artifact
from modelyard.tracking.runs import MODEL_FILE
from modelyard.tracking.store import RunStore


def load_feature_model(store: RunStore, source: str) -> FeatureModel:
    return _feature_model_from_record(
        store, _load_model_record(store, "feature_models", source)
    )


def load_classifier(store: RunStore, source: str) -> Classifier:
    return _classifier_from_record(
        _load_model_record(store, "classifier_models", source)
    )


def get_feature_run_id(store: RunStore, source: str) -> str | None:
    """The run whose feature model feeds a saved classifier, if it names one."""
    return _load_model_record(store, "classifier_models", source)["feature_run_id"]


def load_scoring_model(
    store: RunStore, source: str, features: str | None = None
) -> ScoringModel:
    """A saved classifier with the feature model ``features``, by default the one that it names."""
    record = _load_model_record(store, "classifier_models", source)
    features = _resolve_feature_source(source, record, features)
    return ScoringModel(
        load_feature_model(store, features), _classifier_from_record(record)
    )


def iter_feature_models(store: RunStore) -> Iterator[tuple[str, FeatureModel]]:
    """All feature models with their run ids, fetched a partition at a time."""
    for row in store.table("feature_models").toLocalIterator():
        yield row.run_id, _feature_model_from_record(store, row)


def iter_scoring_models(
    store: RunStore, run_ids: Collection[str] | None = None
) -> Iterator[tuple[str, ScoringModel | None]]:
    """The given or else all classifiers by ascending run id; None if one names no feature model.

    They are fetched a partition at a time, so there may be any number of them.
    """
    classifiers = store.table("classifier_models")
    missing = set(run_ids or ())
    if run_ids is not None:
        classifiers = classifiers.filter(F.col("run_id").isin(list(run_ids)))
    feature_models = store.table("feature_models").select(
        F.col("run_id").alias("feature_run_id"), F.struct("*").alias("features")
    )
    joined = classifiers.join(feature_models, "feature_run_id", "left")
    for row in joined.orderBy("run_id").toLocalIterator():
        missing.discard(row.run_id)
        feature_model = row.features and _feature_model_from_record(store, row.features)
        yield row.run_id, feature_model and ScoringModel(
            feature_model, _classifier_from_record(row)
        )
    if missing:
        raise UnknownRunError(
            f"classifier_models has no run {', '.join(sorted(missing))}"
        )


def iter_published_models(
    store: RunStore, locations: DataFrame
) -> Iterator[tuple[str, ScoringModel]]:
    """Yield each ``run_id`` and its model from ``classifier_location`` and ``feature_location``.

    Executors read the files at paths and URIs, and the models are fetched one partition at a time.
    Any other source is resolved or rejected as in ``load_scoring_model``.
    """
    files = locations.select("run_id", "classifier_location", "feature_location")
    for kind in ("classifier", "feature"):
        source = F.col(f"{kind}_location")
        uri = F.when(source.contains("/") & ~source.startswith(RUN_SCHEME), source)
        files = with_content(
            files.withColumn(kind, store.locate_each(uri, MODEL_FILE)), kind
        )
    for row in materialize(files).toLocalIterator():
        classifier_record = _load_model_record(
            store, "classifier_models", row.classifier_location, row.classifier
        )
        source = _resolve_feature_source(
            row.classifier_location, classifier_record, row.feature_location
        )
        feature_record = _load_model_record(
            store, "feature_models", source, row.feature
        )
        yield row.run_id, ScoringModel(
            _feature_model_from_record(store, feature_record),
            _classifier_from_record(classifier_record),
        )


def _resolve_feature_source(
    source: str, classifier_record: Mapping, override: str | None
) -> str:
    if not (feature_source := override or classifier_record["feature_run_id"]):
        raise UnknownRunError(
            f"classifier {source} names no feature model, and none was given"
        )
    return feature_source


def _load_model_record(
    store: RunStore, table: str, source: str, content: bytes | str | None = None
) -> Mapping:
    """Load a saved model's record. Pass ``content`` if the model file has already been read."""
    if "/" in source:
        if content is None:
            if not (file := find_artifact(store, source) / MODEL_FILE).exists():
                raise UnknownRunError(f"there is no saved model at {source}")
            content = file.read_text()
        record = json.loads(content)
        if not record.keys() >= set(parse_schema(SCHEMAS[table]).names) - {"run_id"}:
            raise UnknownRunError(f"the model at {source} is not one of the {table}")
        return record
    if not (rows := store.table(table).filter(F.col("run_id") == source).collect()):
        raise UnknownRunError(f"{table} has no run {source}")
    return rows[0]


def _feature_model_from_record(store: RunStore, record: Mapping) -> FeatureModel:
    inputs = tuple(record["inputs"] or store.default_inputs)
    moments = (record["means"], record["stds"])
    return FeatureModel(
        inputs, record["degree"], *map(tuple, moments), record["n_rows"]
    )


def _classifier_from_record(record: Mapping) -> Classifier:
    return Classifier.from_lists(
        record["classes"], record["intercepts"], record["weights"]
    )
