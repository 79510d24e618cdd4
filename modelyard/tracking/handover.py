"""Publish saved models as files for workspaces without access to the tracking tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.text import strip_trailing_slashes
from modelyard.runtime import materialize
from modelyard.sources.file_tree import update_files
from modelyard.tracking.runs import MODEL_FILE
from modelyard.tracking.store import RunStore


@dataclass(frozen=True)
class PublishedModels:
    """Each model's ``run_id``, ``kind`` and ``address``, plus a ``reason`` for rejected models."""

    published: DataFrame
    refused: DataFrame

    def pairs(self) -> DataFrame:
        """Each classifier that was published along with its feature model, with both addresses."""
        feature_models = self.published.filter("kind = 'feature_model'").selectExpr(
            "run_id AS feature_run_id", "address AS feature_location"
        )
        return self.published.join(feature_models, "feature_run_id").selectExpr(
            "run_id", "address AS classifier_location", "feature_location"
        )


def publish_models(store: RunStore) -> PublishedModels:
    """Write every saved model under its run's artifact location, regardless of run state.

    Rejected models are quarantined with reason ``unknown_run`` or ``shared_address``. Up-to-date
    files are not rewritten, so publishing is idempotent. Executors compare and write the files, so
    they all need access to the artifact locations.
    """
    models = _as_files(store, "classifier_models", "classifier").unionByName(
        _as_files(store, "feature_models", "feature_model"), allowMissingColumns=True
    )
    # A left outer join can't broadcast its small left side, so prefilter runs with a semi join.
    runs = (
        store.table("runs")
        .join(models, "run_id", "semi")
        .select("run_id", "artifact_uri")
    )
    model_uri = F.concat(strip_trailing_slashes("artifact_uri"), F.lit("/"), "kind")
    is_duplicate = F.count("*").over(Window.partitionBy("address")) > 1
    reason = F.when(F.col("address").isNull(), "unknown_run").when(
        is_duplicate, "shared_address"
    )
    models_with_uri = models.join(runs, "run_id", "left").withColumn(
        "address", model_uri
    )
    validated = materialize(
        models_with_uri.withColumn("reason", reason).drop("artifact_uri")
    )
    accepted = validated.filter("reason IS NULL").drop("reason")
    path = store.locate_each(F.col("address"), MODEL_FILE)
    update_files(accepted.select(path.alias("path"), "content"))
    rejected = validated.filter("reason IS NOT NULL").select(
        "run_id", "kind", "address", "reason"
    )
    return PublishedModels(
        accepted.drop("content"), store.quarantine("models", rejected)
    )


def _as_files(store: RunStore, table: str, kind: str) -> DataFrame:
    models = store.table(table)
    content = F.to_json(
        F.struct(*models.drop("run_id").columns), {"ignoreNullFields": "false"}
    )
    id_cols = [name for name in ("run_id", "feature_run_id") if name in models.columns]
    return models.select(*id_cols, F.lit(kind).alias("kind"), content.alias("content"))
