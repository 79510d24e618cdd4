"""Build the raw, interim and processed layers in order, skipping those already complete."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from modelyard.errors import MissingDatasetError
from modelyard.plans.feature_jobs import (
    build_features,
    logged_degree,
    require_same_features,
)
from modelyard.plans.ingest import ingest_raw
from modelyard.plans.scoring_jobs import batch_score
from modelyard.plans.workspace import Workspace
from modelyard.sources.datasets import Dataset
from modelyard.tracking.registry import get_feature_run_id

LAYERS = ("raw", "interim", "processed")


@dataclass(frozen=True)
class LayerOutcome:
    """The build result for one layer: built or skipped."""

    layer: str
    action: str
    dataset: Dataset


def build_layers(
    workspace: Workspace,
    lines: DataFrame | None,
    feature_run_id: str,
    classifier_run_id: str,
    target: str = "processed",
) -> list[LayerOutcome]:
    """Build every layer up to ``target`` that lacks its completion marker, from the one before it.

    Marked layers are not touched. Whatever a stopped build left of an unmarked layer is moved to
    ``set_aside/leftovers`` first, where it can't mix with the new files and can still be inspected.
    ``lines`` are the delivered CSV lines, needed only while the raw layer is missing. The
    classifier and a marked interim layer must both belong to the feature run.
    """
    if target not in LAYERS:
        raise ValueError(
            f"the target layer is one of {', '.join(LAYERS)}, not {target!r}"
        )
    if lines is None and not workspace.raw.is_complete():
        raise MissingDatasetError(
            "the raw layer is missing, and no lines were given to build it"
        )
    degree, trained_on = logged_degree(workspace, feature_run_id), None
    if target != "raw" and workspace.interim(degree).is_complete():
        require_same_features(
            workspace, feature_run_id, workspace.interim(degree).built_by()
        )
    if target == "processed" and not workspace.processed(degree).is_complete():
        trained_on = get_feature_run_id(workspace.runs, classifier_run_id)
        require_same_features(workspace, feature_run_id, trained_on)
    build_steps = {
        "raw": (workspace.raw, lambda: ingest_raw(workspace, lines)),
        "interim": (
            workspace.interim(degree),
            lambda: build_features(workspace, feature_run_id, degree=degree),
        ),
        "processed": (
            workspace.processed(degree),
            lambda: batch_score(
                workspace, classifier_run_id, degree, trained_on=trained_on
            ),
        ),
    }
    outcomes = []
    for layer in LAYERS[: LAYERS.index(target) + 1]:
        dataset, build = build_steps[layer]
        is_missing = not dataset.is_complete()
        if is_missing:
            if dataset.folder.exists():
                dataset.folder.move_to(
                    workspace.aside_folder(f"leftovers/{dataset.name}")
                )
            build()
        outcomes.append(
            LayerOutcome(layer, "built" if is_missing else "skipped", dataset)
        )
    return outcomes
